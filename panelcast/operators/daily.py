"""True daily bars from a panel that may hold intraday bars and overlapping deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_bars(panel: DataFrame, files: DataFrame) -> DataFrame:
    """One bar per ticker and day.

    Of rows with the same ticker and time only the one delivered last counts,
    on ties that of the later file name and line. ``bars`` says how many rows
    a day is made of, ``replaced`` how many gave way to a later delivery.
    """
    delivered = panel.join(files.select("file_path", "delivered_at"), "file_path")
    newest = F.max_by(F.struct("Open", "High", "Low", "Close"), F.struct("delivered_at", "file_path", "line_no"))
    bars = delivered.groupBy("ticker", "Date").agg(newest.alias("bar"), F.count("*").alias("rows"))
    days = bars.groupBy("ticker", F.to_date("Date").alias("day")).agg(
        F.min_by("bar.Open", "Date").alias("Open"), F.max("bar.High").alias("High"), F.min("bar.Low").alias("Low"), F.max_by("bar.Close", "Date").alias("Close"),
        F.lit(0).cast("bigint").alias("Volume"), F.count("*").alias("bars"), (F.sum("rows") - F.count("*")).alias("replaced"),
    )
    return days.withColumnRenamed("day", "Date")
