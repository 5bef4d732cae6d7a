"""Queries on buying behaviour, products and stores agree with their reference SQL, on clean tables and on odd ones."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F
from tillstar.functions.geo import great_circle_km
from tillstar.operators.ordering import running_total, with_previous
from tillstar.plans import catalogue, mart
from tillstar.sources.raw import RAW_TABLES, read_raw
NAMES = ["mart", "cube", "sessions", "cohorts", "travel", "abc", "nearest", "together", "baskets", "history", "dated", "repeated"]


@pytest.fixture(scope="module")
def odd_dir(spark, small_dir, tmp_path_factory) -> str:
    """The small tables with made-up oddities: keys in several dimension rows, missing and unknown keys, close sales by one customer."""
    folder = str(tmp_path_factory.mktemp("odd"))
    raw = {name: read_raw(spark, small_dir, name) for name in (*RAW_TABLES, "product_revisions")}
    some = lambda c, n: F.crc32(F.col(c).cast("string").cast("binary")) % n == 0
    dearer = raw["product_catalog"].filter(some("product_code", 3)).withColumns({"product_price": F.lit("£3.005"), "category": F.lit("other")})
    raw["product_catalog"] = raw["product_catalog"].union(dearer.withColumn("index", F.col("index") + 100_000))
    same_start = raw["product_revisions"].filter(some("revision", 2)).withColumns({"revision": F.col("revision") + 100_000, "category": F.lit("revised")})
    raw["product_revisions"] = raw["product_revisions"].union(same_start)
    raw["legacy_users"] = raw["legacy_users"].union(raw["legacy_users"].filter(some("user_uuid", 4)).withColumn("country_code", F.lit("US")))
    lines = raw["orders_table"].withColumns({c: F.when(~some("level_0", n), F.col(c)) for c, n in (("user_uuid", 7), ("store_code", 5), ("card_number", 11), ("date_uuid", 13), ("product_quantity", 6))})
    lines = lines.withColumn("product_code", F.when(some("level_0", 9), "unknown").otherwise(F.col("product_code")))
    busy = lines.filter("date_uuid is not null").agg(F.min("user_uuid").alias("u"), F.min("card_number").alias("c")).first()
    near = some("level_0", 3)  # one customer and card with a third of all sales
    raw["orders_table"] = lines.withColumns({"user_uuid": F.when(near, busy.u).otherwise(F.col("user_uuid")), "card_number": F.when(near, busy.c).otherwise(F.col("card_number"))})
    times = raw["date_times"]
    close = times.filter("timestamp like '%:%'").withColumns({"year": F.lit("2020"), "month": F.lit("2"), "day": (F.crc32(F.col("date_uuid").cast("binary")) % 3 + 28).cast("string")})
    raw["date_times"] = times.filter("not coalesce(timestamp like '%:%', false)").unionByName(close.filter("cast(day as int) < 30"))
    for name, table in raw.items():
        table.coalesce(1).write.parquet(f"{folder}/parts/{name}.parquet")
    return f"{folder}/parts"


def test_recommendations_hold_what_customers_lack(spark, medium_dir):
    rows = catalogue.recommend_products(spark, medium_dir).collect()
    lists = {}
    for r in rows:
        lists.setdefault(r.user_uuid, []).append(r)
    hits = 0
    for found in lists.values():
        found.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert len({r.product_code for r in found}) == 10 and all(a.score >= b.score for a, b in zip(found, found[1:]))
        hits += any(r.is_hit for r in found)
    assert len(lists) > 100 and hits / len(lists) > 0.2


def test_running_totals_and_previous_rows_match_plain_ones(spark):
    rows = [(k % 3 and "hot" or f"k{k % 5}", k * 7919 % 101, k, None if k % 10 == 0 else k % 17 - 3) for k in range(500)]
    df = spark.createDataFrame(rows, "key string, t int, id int, v int")
    total, want = 0, {}
    for position, (_, t, k, v) in enumerate(sorted(rows, key=lambda r: (r[1], r[2])), 1):
        want[k] = position, total
        total += v or 0
    assert {r.id: (r.p, int(r.b)) for r in running_total(df, ["t", "id"], "v", "p", "b", 7).collect()} == want
    ordered = sorted(rows, key=lambda r: r[:3])
    before = {b[2]: a[2] if a[0] == b[0] else None for a, b in zip([(None,) * 3, *ordered], ordered)}
    assert {r.id: r.was and r.was.id for r in with_previous(df, "key", ["t", "id"], "was", 7).collect()} == before


def test_distances(spark):
    km = lambda *at: spark.range(1).select(great_circle_km(*map(F.lit, at))).first()[0]
    assert km(0.0, 0.0, 0.0, 180.0) == pytest.approx(6371.0 * 3.141592653589793)
    assert km(51.5, -0.1, 51.5, -0.1) == 0 and km(0.0, 179.5, 0.0, -179.5) == pytest.approx(111.19, abs=0.01)


def test_the_cube_counts_missing_values_as_groups_and_missing_buyers_not_at_all(spark, monkeypatch):
    from datetime import datetime
    from itertools import combinations

    from tillstar.functions.measures import money

    some = lambda i, values: values[i * i % 7 % len(values)]
    lines = [(some(i, ["u", None, "v", "w"]), some(i + 1, ["DE", None, "GB"]), some(i // 2, [None, "Mall"]), some(i // 3, ["toys", None, "pets"]),
              some(i // 5, [datetime(2020, 1, 1), None, datetime(2021, 1, 1)]), some(i, [3, None])) for i in range(60)]
    frame = spark.createDataFrame(lines, "user_uuid string, country_code string, store_type string, category string, date_time timestamp_ntz, amount int")
    monkeypatch.setattr(mart.StarSchema, "sale_lines", lambda *_, **__: frame.withColumn("amount", money("amount")))
    expected = set()
    for chosen in (c for n in range(5) for c in combinations(range(4), n)):
        groups = {}
        for user, *values, time, amount in lines:
            values = [*values, time and time.year]
            groups.setdefault(tuple(v if i in chosen else None for i, v in enumerate(values)), []).append((user, amount))
        name = "+".join(mart.CUBE_DIMENSIONS[i] for i in chosen)
        expected |= {(name, *key, len(rows), len({u for u, _ in rows} - {None}), sum(a for _, a in rows if a) if any(a for _, a in rows) else None) for key, rows in groups.items()}
    found = mart.sales_cube(spark, "").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
