"""Price-like bars built from other tables, as stand-in panels.

A bar is the open, high, low, close and count of a value per key and time
bucket. Open and close are the values of the first and last row under a
stated total order, taken with ``min_by`` / ``max_by`` so the aggregation is
partial before the shuffle and a hot key costs no more than its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_COLUMNS = ["ticker", "Date", "Open", "High", "Low", "Close", "Volume"]


def bars(rows: DataFrame, ticker: Column, bucket: Column, price: Column, order: Column) -> DataFrame:
    """OHLC and count of ``price`` per (ticker, bucket); open/close first/last by ``order``."""
    d = rows.select(ticker.alias("ticker"), bucket.alias("Date"), price.alias("_p"), order.alias("_o"))
    return d.groupBy("ticker", "Date").agg(
        F.min_by("_p", "_o").alias("Open"),
        F.max("_p").alias("High"),
        F.min("_p").alias("Low"),
        F.max_by("_p", "_o").alias("Close"),
        F.count(F.lit(1)).alias("Volume"),
    )


def orders_priority_bars(orders: DataFrame) -> DataFrame:
    """Daily bars of order totals per order priority (open/close by order key)."""
    o = orders.filter(
        F.col("o_orderpriority").isNotNull() & F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull()
    )
    return bars(o, F.col("o_orderpriority"), F.to_date("o_orderdate"), F.col("o_totalprice"), F.col("o_orderkey"))


def events_hourly_bars(events: DataFrame) -> DataFrame:
    """Hourly bars of event value per event type (open/close by time, id, value)."""
    e = events.filter(
        F.col("ts").isNotNull() & F.col("event_type").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    )
    order = F.struct("ts", "event_id", "value")
    return bars(e, F.col("event_type"), F.date_trunc("hour", "ts"), F.col("value"), order)


def supplier_price_bars(lineitem: DataFrame) -> DataFrame:
    """Daily unit-price bars per supplier (price = extended price / quantity)."""
    li = lineitem.filter(
        F.col("l_suppkey").isNotNull() & F.col("l_shipdate").isNotNull() & F.col("l_extendedprice").isNotNull()
        & F.col("l_quantity").isNotNull() & (F.col("l_quantity") != 0)
    ).withColumn("_price", F.col("l_extendedprice") / F.col("l_quantity"))
    order = F.struct("l_orderkey", "l_linenumber", "_price", "l_partkey", "l_quantity")
    return bars(li, F.col("l_suppkey").cast("string"), F.to_date("l_shipdate"), F.col("_price"), order)


def as_panel(bar_rows: DataFrame) -> DataFrame:
    """Bars in the panel layout (no source file or line: (ticker, Date) is already unique)."""
    return bar_rows.select(
        "ticker", "Date", "Open", "High", "Low", "Close", F.col("Volume").cast("bigint"),
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("int").alias("line_no"),
    )
