"""Running forecast error totals per run, model and split, as forecasts arrive.

The stream keeps, per key, the count, the sums of squared and absolute
errors and the largest forecast id counted, in Spark's checkpointed state
store; each micro-batch emits the updated keys (update mode) into a
``KeyedTable``. A restart resumes from the checkpoint: files already counted
are not read again and no counted row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.evaluation import KEYS
from panelcast.streaming.keyed_table import KeyedTable

PREDICTION_SCHEMA = (
    "pred_id bigint, run_id bigint, model string, split string, ticker string, target_date date, "
    "y_true double, y_pred double"
)


def running_totals(stream: DataFrame) -> DataFrame:
    """Per-key running sums of a stream of forecasts (null or NaN forecasts ignored)."""
    rows = stream.filter(F.col("y_pred").isNotNull() & ~F.isnan("y_pred")).withColumn("model", F.lower("model"))
    e = F.col("y_true") - F.col("y_pred")
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.sum(F.abs(e)).alias("sae"),
        F.max("pred_id").alias("last_pred_id"),
    )


def start_error_monitor(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Start the monitor over Parquet forecast files arriving in ``landing_dir``; runs until all are read."""
    stream = spark.readStream.schema(PREDICTION_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    table = KeyedTable(table_dir, KEYS)
    return (
        running_totals(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: table.write_batch(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def error_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current totals table with MSE, RMSE and MAE per key."""
    t = KeyedTable(table_dir, KEYS).read(spark)
    return t.select(
        *KEYS, "n", (F.col("sse") / F.col("n")).alias("MSE"), F.sqrt(F.col("sse") / F.col("n")).alias("RMSE"),
        (F.col("sae") / F.col("n")).alias("MAE"), "last_pred_id",
    )
