"""Samples draw every row on its own, copies too."""

from tillstar.plans.approximate import stratified_sample


def test_copies_are_drawn_independently(spark):
    rows = spark.range(4000).selectExpr("id div 5 AS k", "'s' AS store")
    drawn = stratified_sample(rows, "store", 0.3, 1)
    counts = [r["count"] for r in drawn.groupBy("k").count().collect()]
    assert abs(sum(counts) - 1200) < 4 * (4000 * 0.3 * 0.7) ** 0.5 + 1
    assert set(counts) >= {1, 2, 3}  # not all five copies, or none
    assert sorted(map(tuple, drawn.collect())) == sorted(map(tuple, stratified_sample(rows.repartition(7), "store", 0.3, 1).collect()))
