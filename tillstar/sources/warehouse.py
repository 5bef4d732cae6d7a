"""Warehouse tables stored as Parquet folders under a warehouse root."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import new_run_id

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def table_path(warehouse_dir: str, name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    return f"{warehouse_dir.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, warehouse_dir: str, name: str) -> bool:
    """Whether the warehouse holds a completely written table of that name."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path(warehouse_dir, name)}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def switch_tables(spark: SparkSession, staging: str, warehouse_dir: str, names: Iterable[str]) -> str:
    """Move complete tables from ``staging`` into the place of the warehouse's own.

    The data are not written again. What a table replaces is kept in
    ``_replaced``, in a folder for each switch, so that it can be restored;
    that folder is returned.
    """
    kept = f"{warehouse_dir.rstrip('/')}/_replaced/{new_run_id()}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(kept).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = list(names)
    incomplete = [n for n in names if not fs.exists(path(f"{table_path(staging, n)}/_SUCCESS"))]
    if incomplete:
        raise FileNotFoundError(f"not completely written: {incomplete}")
    for name in names:
        target = path(table_path(warehouse_dir, name))
        if fs.exists(target):
            fs.mkdirs(path(kept))
            if not fs.rename(target, path(f"{kept}/{name}")):
                raise OSError(f"cannot move {target}")
        if not fs.rename(path(table_path(staging, name)), target):
            raise OSError(f"cannot put a new version in place of {target}; the old one is in {kept}")
    return kept


def replace_table(df: DataFrame, warehouse_dir: str, name: str) -> DataFrame:
    """Replace the table ``name`` with the rows of ``df`` and return it as read back.

    The rows are written aside first, so a failure leaves the earlier table as
    it was, and a table may be replaced by rows read from itself. A second run
    leaves one copy; DataFrames carry no index column, so none is written.
    """
    spark = df.sparkSession
    staging = f"{warehouse_dir.rstrip('/')}/_staging_{new_run_id()}"
    try:
        df.write.parquet(table_path(staging, name))
        switch_tables(spark, staging, warehouse_dir, [name])
    finally:
        remove_own_folder(spark, staging)
    return read_table(spark, warehouse_dir, name)


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse_dir, name))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging area), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
