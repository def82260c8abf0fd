"""The shared stages of the workload, each built lazily from a data folder.

``panel`` -> ``splits`` -> ``features`` -> ``samples`` -> ``scalers`` ->
``scaled``: every job composes these. The panel is stored as a table before
features are built from it, so the raw lines are parsed once; the other stages
are lazy. Features and windows take far more room than the panel, and computing
them again takes less time than storing them. The pipeline in
``plans.pipeline`` writes every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import ingest, runs, scaling, sequences
from panelcast.sources.stored import stage_table
from panelcast.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return ingest.build_panel(t.quote_files, t.quote_lines)


def _checksum(df: DataFrame) -> str:
    row = F.shiftrightunsigned(F.xxhash64(F.to_json(F.struct(*df.columns))), 16)
    return f"{int(df.agg(F.sum(row.cast('decimal(38,0)'))).first()[0] or 0):x}"


def delivered_version(spark: SparkSession, data_dir: str) -> str:
    """A short name for the state of the delivered files, which changes when one of them does."""
    delivered = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("quote_files", "quote_lines")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(delivered)
    return _checksum(files.select("path", "modificationTime", "length"))


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A short name for the state of the run settings and the delivered files, which changes when one of them does."""
    return f"{_checksum(tables(spark, data_dir).run_config)}-{delivered_version(spark, data_dir)}"


def splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.materialize_splits(panel(spark, data_dir), tables(spark, data_dir).run_config)


def features(spark: SparkSession, data_dir: str, panel_rows: DataFrame | None = None) -> DataFrame:
    rows = stage_table(panel(spark, data_dir), "panel") if panel_rows is None else panel_rows
    return feat.build_features(rows, tables(spark, data_dir).run_config)


def samples(spark: SparkSession, data_dir: str, feature_rows: DataFrame | None = None) -> DataFrame:
    f = features(spark, data_dir) if feature_rows is None else feature_rows
    return sequences.build_sequences(f, tables(spark, data_dir).run_config)


def scalers(spark: SparkSession, data_dir: str, feature_rows: DataFrame | None = None) -> DataFrame:
    f = features(spark, data_dir) if feature_rows is None else feature_rows
    return scaling.fit_scalers(f, tables(spark, data_dir).run_config)


def scaled(spark: SparkSession, data_dir: str, feature_rows: DataFrame | None = None, fitted: DataFrame | None = None) -> DataFrame:
    """All scaled samples; ``fitted`` are the stored parameters of the scalers, which are fitted and stored if not given."""
    rc = tables(spark, data_dir).run_config
    f = features(spark, data_dir) if feature_rows is None else feature_rows
    fitted = stage_table(scalers(spark, data_dir, f), "scalers") if fitted is None else fitted
    return sequences.cut_windows(scaling.scale_sequences(sequences.pack_series(f, rc), fitted, rc))


def learning_samples(feature_rows: DataFrame, fitted: DataFrame, run_config: DataFrame) -> DataFrame:
    """Scaled samples with flat windows, for learners, which read them many times.

    They are cut from stored packs of scaled rows whenever they are read. A run's fit reads only its own files.
    """
    packs = scaling.scale_sequences(sequences.pack_series(feature_rows, run_config), fitted, run_config)
    return sequences.cut_flat_windows(sequences.store_packs(packs))
