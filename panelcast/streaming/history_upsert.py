"""The current training history per (run, model, trial), merged from a stream of stored histories.

The stream's state holds, per key, the newest history (latest written_at,
ties by larger id) and how many histories arrived for the key; each
micro-batch writes the updated keys into a ``KeyedTable``. Restarts resume
from the checkpoint without counting a history twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.streaming.keyed_table import KeyedTable

KEYS = ["run_id", "model", "trial"]
HISTORY_SCHEMA = (
    "history_id bigint, run_id bigint, model string, trial int, written_at timestamp_ntz, "
    "loss array<double>, val_loss array<double>, mae array<double>, val_mae array<double>"
)


def newest_per_key(stream: DataFrame) -> DataFrame:
    newest = F.max_by(
        F.struct("history_id", "written_at", F.size("loss").alias("epochs"), "loss", "val_loss", "mae", "val_mae"),
        F.struct("written_at", "history_id"),
    )
    return stream.groupBy(*KEYS).agg(newest.alias("current"), F.count(F.lit(1)).alias("arrived"))


def start_history_upsert(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Start merging history files arriving in ``landing_dir``; runs until all are read."""
    stream = spark.readStream.schema(HISTORY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    table = KeyedTable(table_dir, KEYS)
    return (
        newest_per_key(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: table.write_batch(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def current_histories(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged table: current history per key and how many others it replaced."""
    t = KeyedTable(table_dir, KEYS).read(spark)
    return t.select(
        *KEYS, F.col("current.history_id").alias("history_id"), F.col("current.written_at").alias("written_at"),
        F.col("current.epochs").cast("int").alias("epochs"), (F.col("arrived") - 1).cast("bigint").alias("replaced"),
    )
