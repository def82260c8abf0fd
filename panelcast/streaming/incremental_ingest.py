"""Incremental ingest: keep the panel current as delivered files arrive.

File records (path, size, header line, delivery time) arrive as Parquet
files in a landing folder and are read as a stream. Each micro-batch judges
its files by the ingest rules, parses their lines and merges them into the
panel table by path:

* panel rows are written partitioned by ``file_path`` with dynamic partition
  overwrite, so a path delivered again replaces its earlier rows and a
  replayed batch rewrites the same rows;
* one status row per delivered file is written into the batch's own
  partition of the status log;
* the current panel is the stored rows whose batch is the latest delivery of
  their path, so a path re-delivered as a rejected file no longer shows.

Progress lives in the stream's checkpoint: after a stop, a restart reads only
the record files not yet processed, and no file is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.sizing import broadcast_checked
from panelcast.operators import ingest

FILE_SCHEMA = "file_path string, file_size bigint, header_line string, delivered_at timestamp_ntz"
BATCH = "batch"


def merge_files(files: DataFrame, lines: DataFrame, batch_id: int, panel_dir: str, status_dir: str) -> None:
    """Merge one batch of delivered file records (and their lines) into the panel and status tables."""
    latest = F.row_number().over(Window.partitionBy("file_path").orderBy(F.desc("delivered_at")))
    files = files.withColumn("_r", latest).filter(F.col("_r") == 1).drop("_r")
    batch_lines = lines.join(broadcast_checked(files.select("file_path")), "file_path", "left_semi")
    tag = F.lit(int(batch_id)).cast("bigint")
    panel = ingest.build_panel(files, batch_lines).withColumn(BATCH, tag)
    (
        panel.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_path").parquet(panel_dir)
    )
    status = ingest.file_status(files, batch_lines).withColumn(BATCH, tag)
    status.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(status_dir)


def start_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    lines: DataFrame,
    panel_dir: str,
    status_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start ingesting file records arriving in ``landing_dir``; runs until all present are read."""
    stream = spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: merge_files(df, lines, batch_id, panel_dir, status_dir))
        .trigger(availableNow=True)
        .start()
    )


def file_status_log(spark: SparkSession, status_dir: str) -> DataFrame:
    """Every status row written so far, one per delivered file and batch."""
    return spark.read.parquet(status_dir)


def current_panel(spark: SparkSession, panel_dir: str, status_dir: str) -> DataFrame:
    """The panel as of the latest delivery of every path."""
    status = spark.read.parquet(status_dir)
    newest = status.groupBy("file_path").agg(F.max(BATCH).alias(BATCH))
    rows = spark.read.parquet(panel_dir)
    return rows.join(newest, ["file_path", BATCH], "left_semi").select(*ingest.PANEL_COLUMNS)
