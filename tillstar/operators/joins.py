"""Joins between the fact and its dimensions.

None of them forces a broadcast: Spark ships a dimension whole only if its
size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``, and otherwise
shuffles both sides, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join the fact to one dimension on ``key``; null keys never match.

    A fact row counts once for each dimension row that has its key.
    """
    return fact.join(dim, on=key, how=how)


def keep_matching(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Keep fact rows whose key exists in the dimension, using none of its columns."""
    return fact.join(dim.select(key), on=key, how="left_semi")


def add_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Join the fact to one dimension and keep every fact row; without a match the dimension's columns are null.

    Rows without a key match nothing, so they are spread by a hash of their
    other columns instead of meeting in one task.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(*(c for c in fact.columns if c != key))).otherwise(0)
    left = fact.withColumn("_spread", spread)
    right = dim.withColumnRenamed(key, "_key").withColumn("_none", F.when(F.col("_key").isNotNull(), F.lit(0).cast("bigint")))
    return left.join(right, (F.col(key) == F.col("_key")) & (F.col("_spread") == F.col("_none")), "left").drop("_spread", "_none", "_key")
