"""Readers and writers that must not lose rows, on answers, files and tables made up here."""

from __future__ import annotations

import pytest

from tillstar.plans import warehouse
from tillstar.sources import warehouse as wh


class FlakyClient:
    """Record k fails k times with different statuses, then answers; multiples of seven never do."""

    def __init__(self):
        self.asked = {}

    def get(self, url, headers):
        k = int(url.rsplit("/", 1)[1])
        self.asked[k] = self.asked.get(k, 0) + 1
        if self.asked[k] <= k:
            return (500, 404, 429, 0)[self.asked[k] % 4], ""
        return None if k % 7 == 0 else (200, f'{{"name": "n{k}"}}')


def test_a_failed_write_leaves_the_table_and_a_table_can_replace_itself(spark, tmp_path):
    wh.replace_table(spark.range(5).toDF("n"), str(tmp_path), "t")
    with pytest.raises(Exception, match="made up"):
        wh.replace_table(spark.range(9).selectExpr("if(id = 8, raise_error('made up'), id) AS n"), str(tmp_path), "t")
    assert wh.read_table(spark, str(tmp_path), "t").count() == 5
    table = wh.read_table(spark, str(tmp_path), "t")
    assert {r.n for r in wh.replace_table(table.filter("n > 2"), str(tmp_path), "t").collect()} == {3, 4}
    assert not list(tmp_path.glob("_staging*"))


def test_a_violated_key_leaves_all_tables(spark, small_dir, tmp_path):
    class Broken(warehouse.StarSchema):
        @property
        def users(self):  # one customer is missing, another is there twice
            users = super().users.orderBy("user_uuid")
            return users.filter(users.user_uuid != users.first().user_uuid).union(users.orderBy(users.user_uuid.desc()).limit(1))

    before = {r.table_name: r.n_rows for r in warehouse.build_star_schema(spark, small_dir, str(tmp_path)).collect()}
    files = {p for p in tmp_path.rglob("*.parquet")}
    with pytest.raises(warehouse.KeyViolationError, match="dim_user_details.user_uuid: 1 keys in 2 rows"):
        warehouse.build_star_schema(spark, small_dir, str(tmp_path), Broken(spark, small_dir))
    assert {p for p in tmp_path.rglob("*.parquet")} == files
    assert before == {r.table_name: r.n_rows for r in warehouse.build_star_schema(spark, small_dir, str(tmp_path)).collect()}
