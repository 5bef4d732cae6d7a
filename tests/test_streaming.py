"""Streams over landed files and folders, in several deliveries."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_rows
from tillstar.sources.raw import RAW_TABLES, read_raw
from tillstar.streaming import jobs, streams_sql as sql

JOBS = [(jobs.stream_orders_to_fact, sql.ORDERS_TO_FACT_SQL), (jobs.stream_date_times_upsert, sql.DATE_TIMES_UPSERT_SQL),
        (jobs.stream_hourly_sales, sql.HOURLY_SALES_SQL), (jobs.stream_late_rows_report, sql.LATE_ROWS_REPORT_SQL),
        (jobs.stream_store_running_totals, sql.STORE_RUNNING_TOTALS_SQL)]


@pytest.mark.parametrize("job,reference", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_all_landed_rows_count_over_several_deliveries(spark, small_dir, tmp_path, job, reference):
    """Rows land in three deliveries by time, one of them out of order; made-up rows land late, early, twice and without a quantity."""
    raw = {name: read_raw(spark, small_dir, name) for name in RAW_TABLES}
    some = lambda c, n: F.crc32(F.col(c).cast("string").cast("binary")) % n
    moved = F.make_interval(hours=F.when(some("date_uuid", 5) == 0, 49).when(some("date_uuid", 5) == 1, -30).otherwise(0))
    times = raw["date_times"].withColumn("received_at", F.col("received_at") + moved)
    again = times.filter(some("date_uuid", 7) == 0).withColumns({"received_at": F.col("received_at") + F.make_interval(hours=F.lit(1)), "day": F.lit("3")})
    lines = raw["orders_table"].withColumn("product_quantity", F.when(some("level_0", 6) > 0, F.col("product_quantity")))
    raw |= {"date_times": times.union(again), "orders_table": lines.union(lines.filter(some("level_0", 3) == 0))}
    for name in set(raw) - {"date_times", "orders_table"}:
        raw[name].write.parquet(f"{tmp_path}/land/{name}.parquet")
    streamed = "orders_table" if job in (jobs.stream_orders_to_fact, jobs.stream_store_running_totals) else "date_times"
    other = ({"orders_table", "date_times"} - {streamed}).pop()
    raw[other].write.parquet(f"{tmp_path}/land/{other}.parquet")
    part = F.year("received_at") % 3 if streamed == "date_times" else F.col("level_0") % 3
    for delivery in (0, 2, 1):
        raw[streamed].filter(part == delivery).write.mode("append").parquet(f"{tmp_path}/land/{streamed}.parquet")
        found = job(spark, f"{tmp_path}/land", output_dir=f"{tmp_path}/table", checkpoint_dir=f"{tmp_path}/progress").collect()
        assert_same_rows(found, duck_rows(f"{tmp_path}/land", reference))
    assert found
    assert_same_rows(job(spark, f"{tmp_path}/land", output_dir=f"{tmp_path}/table", checkpoint_dir=f"{tmp_path}/progress").collect(), found)


def test_a_stream_does_not_hide_the_rows_of_a_loaded_table(spark, small_dir, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/orders_table")
    with pytest.raises(FileExistsError):
        jobs.stream_orders_to_fact(spark, small_dir, f"{tmp_path}/orders_table", f"{tmp_path}/progress")


@pytest.mark.parametrize("as_folder", [False, True])
def test_sale_lines_arrive_from_files_and_folders(spark, small_dir, tmp_path, as_folder):
    landing = small_dir
    expected = spark.read.parquet(f"{landing}/orders_table.parquet").count()
    if as_folder:
        spark.read.parquet(f"{landing}/orders_table.parquet").repartition(3).write.parquet(f"{tmp_path}/land/orders_table.parquet")
        landing = f"{tmp_path}/land"
    found = jobs.stream_orders_to_fact(spark, landing, f"{tmp_path}/out", f"{tmp_path}/progress")
    assert found.count() == expected


def test_an_older_customer_row_that_arrives_later_changes_nothing(spark, small_dir, tmp_path):
    users = (spark.read.parquet(f"{small_dir}/legacy_users.parquet")
             .filter(F.col("user_uuid").rlike("^[0-9a-f]{8}-") & (F.length("first_name") < 10)).orderBy("index").limit(20))
    rows = users.withColumn("index", F.col("index") + 1000).checkpoint()
    job = lambda: jobs.stream_user_upsert(spark, f"{tmp_path}/land", f"{tmp_path}/out", f"{tmp_path}/progress")
    rows.write.parquet(f"{tmp_path}/land/legacy_users.parquet")
    before = {r.user_uuid: r.first_name for r in job().collect()}
    assert before
    # Invented older and newer versions of the same customers.
    rows.withColumns({"index": F.col("index") - 5000, "first_name": F.lit("Older")}).write.mode("append").parquet(f"{tmp_path}/land/legacy_users.parquet")
    assert {r.user_uuid: r.first_name for r in job().collect()} == before
    rows.withColumns({"index": F.col("index") + 5000, "first_name": F.lit("Newer")}).write.mode("append").parquet(f"{tmp_path}/land/legacy_users.parquet")
    assert {r.first_name for r in job().collect()} == {"Newer"}


def test_a_table_that_cannot_be_read_fails_the_upsert(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-0.parquet").write_text("not Parquet, made up for the test")
    batch = spark.createDataFrame([("a", 1)], "k string, n int")
    with pytest.raises(Exception):
        jobs._upsert_batches(spark, f"{tmp_path}/out", "k", ("n",))(batch, 0)
    assert (tmp_path / "out" / "part-0.parquet").exists()


def test_a_stop_in_the_middle_of_an_upsert_loses_nothing(spark, tmp_path):
    merge = jobs._upsert_batches(spark, f"{tmp_path}/table", "k", ("n",))
    rows = lambda *values: spark.createDataFrame(list(values), "k string, n int")
    merge(rows(("a", 1), ("b", 1), ("b", 3)), 0)
    broken = rows(("a", 2), ("c", 1)).selectExpr("k", "if(k = 'c', raise_error('made up'), n) AS n")
    with pytest.raises(Exception, match="made up"):
        merge(broken, 1)
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/table").collect())) == [("a", 1), ("b", 3)]
    for _ in range(2):  # the batch comes again
        merge(rows(("a", 2), ("c", 1), ("b", 2)), 1)
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/table").collect())) == [("a", 2), ("b", 3), ("c", 1)]
