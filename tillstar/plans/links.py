"""Customers linked by shared payment cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.operators.graph import bipartite_components
from tillstar.plans.star import StarSchema


def shared_card_user_groups(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Group customers linked, directly or through others, by paying with the same card.

    One row per user in a group of two or more users: the group's smallest
    user_uuid as its id, its number of users and of distinct cards.
    """
    fact = StarSchema(spark, raw_folder).orders
    edges = (fact.filter(F.col("user_uuid").isNotNull() & F.col("card_number").isNotNull())
             .select("user_uuid", "card_number"))
    groups = bipartite_components(edges, "user_uuid", "card_number").withColumnRenamed(
        "component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    cards = (edges.distinct().join(groups, "user_uuid")
             .groupBy("group_id").agg(F.countDistinct("card_number").alias("n_cards")))
    return (groups.join(sizes, "group_id").filter(F.col("group_size") >= 2)
            .join(cards, "group_id")
            .select("user_uuid", "group_id", "group_size", "n_cards"))
