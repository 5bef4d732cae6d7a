"""Landed raw tables: one Parquet table per source, in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("legacy_users", "card_pages", "store_responses", "product_catalog",
              "orders_table", "date_times")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
