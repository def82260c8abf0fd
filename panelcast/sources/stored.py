"""Writers and readers of the tables a job stores between its stages.

No writer replaces anything: a path that exists already is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import fresh_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()).exists(place)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned, or with at most ``rows_per_file``) and return the stored table read back.

    The read-back table has the written schema and column order; partition
    columns keep their types instead of being inferred from folder names.
    """
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, partitionBy=partition_by)
    return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_once(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """The table that an earlier call completed in ``folder``; without one, ``df`` is written there.

    Every attempt has a folder of its own below ``folder``, so what a lost
    job left behind is neither read nor in the way.
    """
    sc = df.sparkSession.sparkContext
    done = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = done.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(done)
    if found:
        return _read_back(df, found[0].getPath().getParent().toString())
    return write_table(df, f"{folder}/{uuid.uuid4().hex}", partition_by)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row and read it back with nested fields intact."""
    df.write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV table with a header line."""
    df.write.csv(path, header=True)


def write_run_lists(df: DataFrame, column: str, order: str, path: str) -> None:
    """Write one value per line, sorted by ``order``, in a folder for each run; a long list goes on in the next file by name."""
    rows = df.repartitionByRange("run_id", order).sortWithinPartitions("run_id", order)
    rows.select("run_id", column).write.partitionBy("run_id").text(path)


def stage_table(df: DataFrame, name: str, partition_by: list[str] | None = None, rows_per_file: int = 0) -> DataFrame:
    """Store an intermediate result in a new folder under the shared work folder and read it back.

    Used where a result feeds more than one branch of a later plan: the
    stored table is computed once, and its lineage ends at the write, so a
    lost executor recomputes from the table, not from the raw inputs.
    """
    return write_table(df, f"{fresh_dir(df.sparkSession, name)}/rows", partition_by, rows_per_file)
