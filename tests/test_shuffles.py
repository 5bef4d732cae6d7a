"""Queries over all sale lines read them once and shuffle them no more often than they need."""

import re

import pytest

from tillstar.plans import catalogue, customers, learning, mart


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_cube_multiplies_lines_only_after_their_shuffle(spark, small_dir):
    after = re.split("Expand|Generate", plan(mart.sales_cube(spark, small_dir)))
    assert len(after) == 2
    assert not [line for line in after[0].splitlines() if "Exchange" in line and "user_uuid" in line]


def test_the_cube_keeps_no_list_of_buyers_for_each_grouping(spark, small_dir):
    assert "user_uuid" not in re.split("Expand|Generate", plan(mart.sales_cube(spark, small_dir)))[0]


def test_churn_is_learned_and_scored_from_stored_sums(spark, medium_dir):
    assert "parquet" not in plan(learning.customer_churn_risk(spark, medium_dir))


def test_scores_are_not_joined_back_to_customers(spark, small_dir):
    assert "hashpartitioning(user_uuid" not in plan(customers.customer_rfm_segments(spark, small_dir))


def test_more_purchases_are_learned_in_more_blocks(spark, medium_dir, monkeypatch):
    from pyspark.ml.recommendation import ALS
    blocks, fit = [], ALS.fit

    def noted(als, purchases):
        blocks.append((als.getNumUserBlocks(), als.getNumItemBlocks(), purchases.count()))
        return fit(als, purchases)

    monkeypatch.setattr(ALS, "fit", noted)
    monkeypatch.setattr(catalogue, "PURCHASES_PER_BLOCK", 400)
    assert catalogue.recommend_products(spark, medium_dir).count()
    users, items, n = blocks[0]
    assert users == items > 10 and n <= 400 * users
