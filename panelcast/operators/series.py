"""Ordered series over many keys, computed without putting a whole key in one task.

A panel holds one ordered series per key (a ticker, or a run, split and
ticker). Rolling windows, lags and exponential recurrences need the rows of a
series in order, but a single hot key may hold a large share of all rows, so
``Window.partitionBy(key)`` would load it into one task. The series here are
instead cut into blocks of ``block_rows`` consecutive rows:

1. ``number_rows`` gives every row its 1-based position ``_rn`` in its series
   and the series length ``_n``. Rows are ranked and counted within (key, month
   of the time column) chunks in one window pass, chunk sizes are prefix-summed
   over a table of one row per chunk (bounded by the calendar per key, not by
   the data), and the chunk offsets are joined back. Both branches read the
   same shuffle, so the input is computed once. Series with more rows a month
   than a task should sort take a shorter ``chunk_unit``.
2. ``with_blocks`` sends each row to block ``(_rn - 1) div block_rows`` and
   also copies the last ``halo_rows`` rows of every block into the next one,
   so a window frame reaching back up to ``halo_rows`` rows finds its rows in
   the same partition. The halo copies are marked ``_halo`` and removed by
   ``drop_halo`` after the windows are computed.
3. Windows over ``block_window(keys)`` then run on partitions of at most
   ``block_rows + halo_rows`` rows, whatever the skew between keys.

``in_blocks`` does steps 1 and 2 with a single shuffle of the rows. It cuts
series between months only, which indicators don't mind. Its tasks hold about
``TASK_ROWS`` rows, however long the panel is: the windows sort their rows
several times, and what a task can't hold in memory is written to disk each time.

Exponential recurrences ``y_r = a*x_r + (1-a)*y_(r-1)`` (``ema_column``) are
evaluated as a blocked linear scan inside each block: within sub-blocks of S
rows a running sum of ``x * q^-t`` (q = 1 - a, t the position in the
sub-block) is rescaled by ``q^t``, and each sub-block adds the end value of
the one before it times ``q^(t+1)``. S is chosen so that ``q^-S`` stays far
below the double range while ``q^S`` is below 1e-26: terms older than one
sub-block, and anything before a block's halo, then weigh less than the
rounding of the recurrence itself, so the result equals the sequential
recurrence to double precision for any series length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sizing import broadcast_checked
from panelcast.sources.stored import stage_table

DEFAULT_BLOCK_ROWS = 32768
DEFAULT_HALO_ROWS = 2048
# Sub-block length shared by every recurrence whose smoothing factor allows it;
# all windows of a block sort by (sub-block, position), so they share one sort.
SUB_BLOCK = 1024
TASK_ROWS = 250_000
RN = "_rn"
SB = "_sb"
N = "_n"
BLOCK = "_block"
HALO = "_halo"


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    chunk_unit: str = "month",
) -> DataFrame:
    """Add ``_rn`` (1-based position by ``order`` within ``keys``) and ``_n`` (series length).

    ``order`` must start with ``time_col`` and be a total order within a key;
    keys and the time column must not be null.
    """
    keys = list(keys)
    chunk = "_chunk"
    d = df.withColumn(chunk, F.date_trunc(chunk_unit, F.col(time_col)))
    # position and size of every chunk from one window pass, so the input is evaluated once
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(*order)
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumn("_pos", F.row_number().over(in_chunk)).withColumn("_cnt", F.count(F.lit(1)).over(whole_chunk))
    # one row per chunk (bounded by the calendar per key, not by the data) carries the prefix sums
    firsts = d.filter(F.col("_pos") == 1).select(*keys, chunk, "_cnt")
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(
        *keys,
        chunk,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias(N),
    )
    return (
        d.join(offsets, [*keys, chunk])
        .withColumn(RN, (F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop(chunk, "_pos", "_off", "_cnt")
    )


WINDOW_BUFFER_CONF = "spark.sql.windowExec.buffer.in.memory.threshold"


def fit_window_buffer(spark, rows: int) -> None:
    """Let window operators hold ``rows`` rows per partition in their in-memory buffer.

    A window partition of the block layout never exceeds one block plus its
    halo. Spark's default buffer holds 4,096 rows and switches to a slower
    external row array beyond that; raising it to the block bound keeps every
    window of the layout on the in-memory path. The setting is only raised,
    never lowered.
    """
    current = int(spark.conf.get(WINDOW_BUFFER_CONF, "4096"))
    if current < rows:
        spark.conf.set(WINDOW_BUFFER_CONF, str(rows))


def with_blocks(
    df: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    halo_rows: int = DEFAULT_HALO_ROWS,
) -> DataFrame:
    """Assign numbered rows to blocks and copy each block's tail into the next block."""
    if not 0 <= halo_rows <= block_rows:
        raise ValueError("halo_rows must lie between 0 and block_rows")
    fit_window_buffer(df.sparkSession, block_rows + halo_rows)
    own = F.floor((F.col(RN) - 1) / F.lit(block_rows)).cast("bigint")
    tail = ((F.col(RN) - 1) % F.lit(block_rows)) >= F.lit(block_rows - halo_rows)
    has_next = F.col(N) > (own + 1) * F.lit(block_rows)
    targets = F.when(tail & has_next & F.lit(halo_rows > 0), F.array(own, own + 1)).otherwise(F.array(own))
    return (
        df.withColumn("_own", own)
        .withColumn(BLOCK, F.explode(targets))
        .withColumn(HALO, F.col(BLOCK) != F.col("_own"))
        .withColumn("_pstart", F.when(F.col(BLOCK) == 0, F.lit(1)).otherwise(F.col(BLOCK) * block_rows + 1 - halo_rows))
        .withColumn(SB, F.floor((F.col(RN) - F.col("_pstart")) / F.lit(SUB_BLOCK)).cast("bigint"))
        .drop("_own")
    )


def in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    halo_rows: int = DEFAULT_HALO_ROWS,
    chunk_unit: str = "month",
) -> tuple[DataFrame, bool]:
    """The rows of ``df`` in the block layout, numbered, and whether any series takes several blocks.

    Rows are shuffled once, straight to their block. A series of at most
    ``block_rows`` rows is one block, whose ``_block`` is null. For the others,
    rows are counted by chunk of time beforehand, and a block holds whole
    chunks: those that start within its ``block_rows`` rows of the series, and
    as its halo those with any of the ``halo_rows`` rows before them. So ``df``
    is read twice, and a block may be longer by a chunk at either end.
    """
    keys, chunk = list(keys), F.date_trunc(chunk_unit, F.col(time_col)).alias("_chunk")
    series = Window.partitionBy(*keys)
    before = F.sum("_cnt").over(series.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    chunks = df.select(*keys, chunk).groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_cnt"))
    chunks = chunks.select("*", F.coalesce(before, F.lit(0)).alias("_off"), F.sum("_cnt").over(series).alias(N))
    chunks = stage_table(chunks.withColumn("_own", F.floor(F.col("_off") / block_rows)), "chunks")
    total, longest = chunks.agg(F.sum("_cnt"), F.max(N)).first()
    several = (longest or 0) > block_rows
    chunks = chunks.where(F.col(N) > block_rows)

    one = F.struct(F.lit(None).cast("bigint").alias(BLOCK), F.lit(False).alias(HALO), F.lit(0).cast("bigint").alias("_start"))
    if several:
        end = F.col("_off") + F.col("_cnt")
        blocks = chunks.groupBy(*keys, F.col("_own").alias(BLOCK)).agg(F.min("_off").alias("_first"))
        reached = F.sequence("_own", F.greatest("_own", F.floor((end - 1 + halo_rows) / block_rows)))
        placed = chunks.withColumn(BLOCK, F.explode(reached)).join(blocks, [*keys, BLOCK])
        placed = placed.where((F.col(BLOCK) == F.col("_own")) | (end > F.col("_first") - halo_rows))
        placed = placed.withColumn("_start", F.min("_off").over(Window.partitionBy(*keys, BLOCK)))
        place = F.struct(F.col(BLOCK), (F.col(BLOCK) != F.col("_own")).alias(HALO), "_start")
        places = stage_table(placed.groupBy(*keys, "_chunk").agg(F.collect_list(place).alias("_places")), "blocks")
        d = df.withColumn("_chunk", chunk).join(broadcast_checked(places), [*keys, "_chunk"], "left")
        d = d.withColumn("_place", F.explode(F.coalesce("_places", F.array(one)))).select(*df.columns, "_place.*")
        fit_window_buffer(df.sparkSession, 2 * block_rows + halo_rows)
    else:
        d = df.select("*", one.alias("_place")).select(*df.columns, "_place.*")
        fit_window_buffer(df.sparkSession, block_rows)
    if (total or 0) > TASK_ROWS:
        tasks = max(math.ceil(total / TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)
        d = d.repartition(tasks, *keys, BLOCK)
    place = F.row_number().over(Window.partitionBy(*keys, BLOCK).orderBy(*order))
    d = d.withColumn("_at", place).withColumns({
        RN: (F.col("_start") + F.col("_at")).cast("bigint"),
        "_pstart": F.col("_start") + 1,
        SB: F.floor((F.col("_at") - 1) / F.lit(SUB_BLOCK)).cast("bigint"),
    })
    return d.drop("_at", "_start"), several


def block_window(keys: Sequence[str]) -> Window:
    """Window over the rows of one block of one series, in series order.

    Ordering by (sub-block, position) is the series order; it is spelled out
    so that the sub-block windows of ``ema_column`` need no second sort.
    """
    return Window.partitionBy(*keys, BLOCK).orderBy(SB, RN)


def drop_halo(df: DataFrame) -> DataFrame:
    """Remove halo copies and the helper columns of the block layout."""
    return df.filter(~F.col(HALO)).drop(BLOCK, HALO, "_pstart", SB)


def rolling(agg: Column, keys: Sequence[str], rows: int) -> Column:
    """An aggregate over the current row and the ``rows - 1`` rows before it."""
    return agg.over(block_window(keys).rowsBetween(-(rows - 1), 0))


def lag_in_series(c: str | Column, keys: Sequence[str], k: int) -> Column:
    """The value ``k`` rows earlier in the same series (null before the start)."""
    return F.lag(c, k).over(block_window(keys))


def ema_sub_block(alpha: float) -> int:
    """Sub-block length of the blocked scan for smoothing factor ``alpha``."""
    if not 0.0 < alpha < 1.0:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = -math.log1p(-alpha)
    if 60.0 <= SUB_BLOCK * decay <= 600.0:
        return SUB_BLOCK
    return 1 << max(0, int(math.floor(math.log2(300.0 / decay))))


def ema_halo(alpha: float) -> int:
    """Halo rows a block needs so that history before it no longer matters."""
    decay = -math.log1p(-alpha)
    return max(ema_sub_block(alpha), int(math.ceil(60.0 / decay)))


def ema_column(
    df: DataFrame,
    keys: Sequence[str],
    x: str | Column,
    alpha: float,
    out: str,
    seed_rn: int = 1,
    min_periods: int = 1,
) -> DataFrame:
    """Add ``out`` = the recurrence ``y = alpha*x + (1-alpha)*y_prev`` seeded with x at row ``seed_rn``.

    Rows before ``seed_rn`` are ignored; the result is null before row
    ``seed_rn + min_periods - 1``. ``x`` must be non-null from ``seed_rn`` on.
    """
    keys = list(keys)
    q = 1.0 - alpha
    s = ema_sub_block(alpha)
    xc = F.col(x) if isinstance(x, str) else x
    pos = F.col(RN) - F.col("_pstart")
    sb, t = (SB if s == SUB_BLOCK else f"_{out}_sb"), f"_{out}_t"
    weight = F.when(F.col(RN) == seed_rn, F.lit(1.0)).when(F.col(RN) > seed_rn, F.lit(alpha)).otherwise(F.lit(0.0))
    term = F.when(weight > 0, xc * weight).otherwise(F.lit(0.0))
    d = df if sb == SB else df.withColumn(sb, F.floor(pos / F.lit(s)).cast("bigint"))
    d = d.withColumn(t, (pos % F.lit(s)).cast("int"))
    local_w = Window.partitionBy(*keys, BLOCK, sb).orderBy(RN).rowsBetween(Window.unboundedPreceding, 0)
    loc = f"_{out}_loc"
    d = d.withColumn(loc, F.sum(term * F.pow(F.lit(q), -F.col(t))).over(local_w) * F.pow(F.lit(q), F.col(t)))
    ends = F.when(F.col(t) == s - 1, F.col(loc))
    before = block_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    carry = F.last(ends, ignorenulls=True).over(before)
    y = F.col(loc) + F.pow(F.lit(q), F.col(t) + 1) * F.coalesce(carry, F.lit(0.0))
    d = d.withColumn(out, F.when(F.col(RN) >= seed_rn + min_periods - 1, y)).drop(t, loc)
    return d if sb == SB else d.drop(sb)


def add_recurrences(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple]) -> DataFrame:
    """Add several exponential recurrences at once; see ``ema_column`` for one.

    ``specs`` holds ``(out, x, alpha, seed_rn, min_periods)`` tuples. All
    recurrences whose smoothing factor uses the shared sub-block length are
    evaluated together: one window pass computes every sub-block sum and one
    more pass every carry, so adding a recurrence adds expressions, not
    window operators. Others fall back to ``ema_column`` one by one.
    """
    keys = list(keys)
    shared = [s for s in specs if ema_sub_block(s[2]) == SUB_BLOCK]
    d = df
    for out, x, alpha, seed_rn, min_periods in specs:
        if ema_sub_block(alpha) != SUB_BLOCK:
            d = ema_column(d, keys, x, alpha, out, seed_rn=seed_rn, min_periods=min_periods)
    if not shared:
        return d
    t = "_rec_t"
    d = d.withColumn(t, ((F.col(RN) - F.col("_pstart")) % F.lit(SUB_BLOCK)).cast("int"))
    local_w = Window.partitionBy(*keys, BLOCK, SB).orderBy(RN).rowsBetween(Window.unboundedPreceding, 0)
    before = block_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    locals_, carries, outs = [], [], []
    for out, x, alpha, seed_rn, min_periods in shared:
        q = 1.0 - alpha
        xc = F.col(x) if isinstance(x, str) else x
        weight = F.when(F.col(RN) == seed_rn, F.lit(1.0)).when(F.col(RN) > seed_rn, F.lit(alpha)).otherwise(F.lit(0.0))
        term = F.when(weight > 0, xc * weight).otherwise(F.lit(0.0))
        loc, carry = f"_{out}_loc", f"_{out}_carry"
        locals_.append((F.sum(term * F.pow(F.lit(q), -F.col(t))).over(local_w) * F.pow(F.lit(q), F.col(t))).alias(loc))
        carries.append(F.last(F.when(F.col(t) == SUB_BLOCK - 1, F.col(loc)), ignorenulls=True).over(before).alias(carry))
        y = F.col(loc) + F.pow(F.lit(q), F.col(t) + 1) * F.coalesce(F.col(carry), F.lit(0.0))
        outs.append(F.when(F.col(RN) >= seed_rn + min_periods - 1, y).alias(out))
    d = d.select("*", *locals_)
    d = d.select("*", *carries)
    temps = {t, *[f"_{s[0]}_loc" for s in shared], *[f"_{s[0]}_carry" for s in shared]}
    return d.select(*[c for c in d.columns if c not in temps], *outs)
