"""Lookback windows with a horizon target, one training sample per feature row.

Within each (run, split, ticker) series of feature rows numbered 1..n, with
L = lookback and H = horizon of the run: a series with n <= L + H gives no
sample; otherwise each row r >= L + H gives the sample
X = feature vectors of rows r-L-H+1 .. r-H (oldest first, as float),
y = Close of row r (as float), keyed by row r. A series gives n - L - H + 1.

Each series is packed into short arrays of consecutive rows, each with the
L + H - 1 rows before it, and the windows are slices of these arrays. So no row
is gathered more than twice, and no run pays for another one's lookback.
Series are packed block by block, in the tasks that computed their features.
Only the rows next to where a series is cut are stored and brought together,
for the windows that reach across.

Whoever reads the samples many times, as learners do, should store the packs
(``store_packs``) and cut the windows anew each time: they hold a row about once,
the windows once for each of their L rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sizing import broadcast_checked
from panelcast.operators import series as S
from panelcast.operators.features import SERIES_KEYS, feature_columns_expr, with_positions
from panelcast.operators.indicators import ALL_INDICATOR_COLUMNS, ORDER, PRICE_FEATURES
from panelcast.sources.stored import stage_table

SAMPLE_COLUMNS = ["run_id", "split", "ticker", "Date", "X", "y", "file_path", "line_no"]
PACK_ROWS = 256
# Packs in a stored file.
FILE_PACKS = 80
CLOSE_INDEX = 3  # 0-based position of Close in every feature vector


VALUES = [*PRICE_FEATURES, *ALL_INDICATOR_COLUMNS]  # every feature there is, in the order of all feature vectors


def run_shapes(run_config: DataFrame) -> DataFrame:
    """Per run: lookback L, horizon H, the ordered feature names, and which of all features these are."""
    shapes = run_config.select(
        "run_id", F.col("lookback").alias("L"), F.col("horizon").alias("H"),
        feature_columns_expr(F.col("indicators")).alias("feature_cols"),
    )
    return shapes.withColumn("used", F.array(*(F.array_contains("feature_cols", c) for c in VALUES)))


def feature_vector(used: Column) -> Column:
    """The row's values of the used features, in order, as floats."""
    return F.filter(F.array(*(F.col(c).cast("float") for c in VALUES)), lambda _, i: F.get(used, i))


def numbered_features(features: DataFrame, run_config: DataFrame) -> DataFrame:
    """Feature rows with their run shape, series position ``_rn`` and series length ``_n``."""
    shapes = broadcast_checked(run_shapes(run_config))
    return with_positions(features).join(shapes, "run_id")


def near_cut() -> Column:
    """Whether a window may hold the row and one of another block of its series."""
    reach = F.col("L") + F.col("H")
    return F.col(S.BLOCK).isNotNull() & ((F.col("_place") <= reach) | (F.col("_place") > F.col("_placed") - reach))


def build_sequences(features: DataFrame, run_config: DataFrame, pack_rows: int = PACK_ROWS) -> DataFrame:
    """One sample per feature row r >= L + H of every series with n > L + H."""
    return cut_windows(pack_series(features, run_config, pack_rows))


def pack_series(features: DataFrame, run_config: DataFrame, pack_rows: int = PACK_ROWS) -> DataFrame:
    """All series with a sample as packs of consecutive rows, which ``cut_windows`` turns into the samples."""
    reach = F.col("L") + F.col("H")
    rows = features.join(broadcast_checked(run_shapes(run_config)), "run_id")
    cuts = stage_table(rows.where(near_cut()).withColumn("_wanted", F.col("_place") < reach), "cuts")
    across = with_positions(cuts)
    lengths = across.groupBy(*SERIES_KEYS).agg(F.max(S.N).alias("_length"))  # of the series that are cut
    rows = rows.join(F.broadcast(lengths), SERIES_KEYS, "left").where(F.coalesce("_length", "_placed") > reach)
    rows = rows.withColumns({S.RN: F.col("_place").cast("bigint"), S.N: F.col("_placed").cast("bigint"), "_wanted": F.lit(True)})
    # Grouped by what spreads blocks over tasks, among others, the rows stay where they are.
    packs = _packed(rows, ["_sched", *SERIES_KEYS, S.BLOCK], pack_rows)
    return packs.union(_packed(across.where(F.col(S.N) > reach), SERIES_KEYS, pack_rows))


def _packed(numbered: DataFrame, keys: list[str], pack_rows: int) -> DataFrame:
    """Numbered rows, which are grouped by ``keys``, in packs; numbers may be missing between them."""
    frame, own = F.col("L") + F.col("H") - 1, F.greatest(F.lit(pack_rows), F.col("L") + F.col("H"))
    place = F.col(S.RN) - 1
    pack = F.floor(place / own)
    # The last rows of a pack are also the first ones that the samples of the next pack need.
    shared = (place % own >= own - frame) & (F.col(S.N) > (pack + 1) * own)
    packs = F.explode(F.when(shared, F.array(pack, pack + 1)).otherwise(F.array(pack))).alias("_pack")
    row = F.struct(S.RN, feature_vector(F.col("used")).alias("values"), "Date", "Close", "file_path", "line_no", "_wanted")
    d = numbered.select(*keys, "L", "H", packs, row.alias("_row")).groupBy(*keys, "L", "H", "_pack").agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    return d.where(F.size("_rows") > frame).select(*SERIES_KEYS, "L", "H", "_rows")


def store_packs(packs: DataFrame) -> DataFrame:
    """Packs stored by run and split, always in the same order, since learners draw rows by their place.

    Files are small, so that the windows of those read by one task fit in its memory.
    """
    ordered = packs.sortWithinPartitions(*SERIES_KEYS, "_rows")
    return stage_table(ordered, "packs", ["run_id", "split"], rows_per_file=FILE_PACKS)


def _targets(item: Callable[[Column], Column]) -> Column:
    """A row for each possible sample of a pack: its target row, the number of its first row, and an ``item`` by its place."""
    targets = F.slice("_rows", F.col("L") + F.col("H"), F.size("_rows"))
    return F.explode(F.transform(targets, lambda r, i: F.struct(r.alias("target"), F.get("_rows", i)[S.RN].alias("first"), item(i).alias("item")))).alias("s")


def _whole_and_wanted() -> Column:
    """Whether a row of ``_targets`` is a sample: no row of its window is missing, and no other pack has it."""
    return F.col("s.target._wanted") & (F.col(f"s.target.{S.RN}") - F.col("s.first") == F.col("L") + F.col("H") - 1)


def cut_windows(packs: DataFrame) -> DataFrame:
    """The samples of the ``_wanted`` rows of all packs."""
    d = packs.withColumn("_values", F.transform("_rows", lambda r: r["values"]))
    d = d.select(*SERIES_KEYS, "L", "H", _targets(lambda i: F.slice("_values", i + 1, F.col("L")))).where(_whole_and_wanted())
    return d.select(
        *SERIES_KEYS, F.col("s.target.Date").alias("Date"), F.col("s.item").alias("X"), F.col("s.target.Close").cast("float").alias("y"),
        F.col("s.target.file_path").alias("file_path"), F.col("s.target.line_no").alias("line_no"),
    )


def cut_flat_windows(packs: DataFrame) -> DataFrame:
    """The samples of ``cut_windows`` with their window flattened row by row: doubles in ``flat`` in place of ``X``.

    A window is one stretch of its pack's values, so it is copied at once and not put together from rows.
    """
    width = F.size(F.col("_rows")[0]["values"])
    values = F.flatten(F.transform("_rows", lambda r: r["values"])).cast("array<double>")
    d = packs.select(*SERIES_KEYS, "L", "H", "_rows", width.alias("_width"), values.alias("_values"))
    d = d.select(*SERIES_KEYS, "L", "H", "_width", "_values", _targets(lambda i: i)).where(_whole_and_wanted())
    return d.select(
        *SERIES_KEYS, F.col("s.target.Date").alias("Date"), F.slice("_values", F.col("s.item") * F.col("_width") + 1, F.col("L") * F.col("_width")).alias("flat"),
        F.col("s.target.Close").cast("float").alias("y"), F.col("s.target.file_path").alias("file_path"), F.col("s.target.line_no").alias("line_no"),
    )


def newest_windows(features: DataFrame, run_config: DataFrame) -> DataFrame:
    """The last L test rows of every run and ticker as a window ``X``, keyed by the newest of them; ``y`` is its close.

    The target lies in the future, so no row is set aside for it. Tickers with fewer rows have no window.
    """
    longest = run_config.agg(F.max("lookback")).first()[0] or 1
    shapes = broadcast_checked(run_shapes(run_config))
    newest = Window.partitionBy("run_id", "ticker").orderBy(*(F.desc(c) for c in ORDER))
    rows = features.where("split = 'test'").withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= longest)
    rows = rows.join(shapes, "run_id").where(F.col("_back") <= F.col("L"))
    row = F.struct((-F.col("_back")).alias("place"), feature_vector(F.col("used")).alias("values"), "Date", "Close", "file_path", "line_no")
    windows = rows.groupBy("run_id", "ticker", "L", "H").agg(F.sort_array(F.collect_list(row)).alias("_rows")).where(F.size("_rows") == F.col("L"))
    last = F.element_at("_rows", -1)
    return windows.select(
        "run_id", F.lit("test").alias("split"), "ticker", last["Date"].alias("Date"), F.transform("_rows", lambda r: r["values"]).alias("X"),
        last["Close"].cast("float").alias("y"), last["file_path"].alias("file_path"), last["line_no"].alias("line_no"),
        last["Close"].alias("last_close"), F.col("H").alias("horizon"),
    )


def sequence_eligibility(features: DataFrame, run_config: DataFrame) -> DataFrame:
    """Per series: feature rows n, whether a window fits (n > L + H) and samples it gives."""
    shapes = broadcast_checked(run_config.select("run_id", F.col("lookback").alias("L"), F.col("horizon").alias("H")))
    counts = features.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n")).join(shapes, "run_id")
    ok = F.col("n") > F.col("L") + F.col("H")
    return counts.select(
        *SERIES_KEYS, "n", ok.alias("eligible"),
        F.when(ok, F.col("n") - F.col("L") - F.col("H") + 1).otherwise(F.lit(0)).cast("bigint").alias("samples"),
    )


def window_mean_pool(samples: DataFrame) -> DataFrame:
    """Per sample, the mean of each feature position over its lookback window."""
    width = F.size(F.col("X")[0])
    pooled = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda j: F.aggregate("X", F.lit(0.0), lambda acc, row: acc + row[j].cast("double")) / F.size("X"),
    )
    return samples.select("run_id", "split", "ticker", "Date", "file_path", "line_no", pooled.alias("pooled"))


def run_metadata(samples: DataFrame, run_config: DataFrame) -> DataFrame:
    """Per run: feature names, window shape and sample counts per split, beside its settings."""
    counts = samples.groupBy("run_id").agg(
        *[F.count_if(F.col("split") == s).alias(f"{s}_samples") for s in ("train", "val", "test")]
    )
    meta = run_config.select(
        "run_id", feature_columns_expr(F.col("indicators")).alias("feature_cols"), "lookback", "horizon", "train_end", "val_end"
    )
    out = meta.join(counts, "run_id", "left")
    return out.select(
        "run_id", "feature_cols",
        F.array(F.col("lookback").cast("int"), F.size("feature_cols").cast("int")).alias("input_shape"),
        *[F.coalesce(f"{s}_samples", F.lit(0)).cast("bigint").alias(f"{s}_samples") for s in ("train", "val", "test")],
        F.col("lookback").cast("int"), F.col("horizon").cast("int"), "train_end", "val_end",
    )
