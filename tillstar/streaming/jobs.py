"""Streaming jobs over arriving raw rows.

Sources are file streams over the landing folders (new Parquet files are
new rows). Every query keeps its progress and state in a checkpoint folder
on the shared file system, so a restarted job resumes where it stopped and
the file sink commits each micro-batch exactly once. State lives in the
RocksDB state store, which spills to local disk and snapshots to the
checkpoint, so large key spaces do not have to fit in executor memory.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillstar.functions.measures import line_amount, money
from tillstar.plans import conform
from tillstar.plans.star import StarSchema
from tillstar.session import new_run_id, shared_path
from tillstar.sources import warehouse as wh

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def raw_stream(spark: SparkSession, landing_dir: str, table: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Arriving rows of one raw table: Parquet files, or folders of them, named ``<table>*.parquet``."""
    schema = spark.read.parquet(f"{landing_dir.rstrip('/')}/{table}.parquet").schema
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(f"{landing_dir.rstrip('/')}/{table}*.parquet")


def _run(query_writer, checkpoint: str):
    query = query_writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()
    return query


def _paths(spark: SparkSession, table: str, landing_dir: str, output_dir: str | None,
           checkpoint_dir: str | None) -> tuple[str, str]:
    """The folder of the table that a job maintains, and that of its progress.

    By default, all streams over one landing folder keep one warehouse.
    """
    source = hashlib.sha1(landing_dir.encode("utf-8")).hexdigest()[:12]
    out = output_dir or wh.table_path(shared_path(spark, "streams", source, "warehouse"), table)
    chk = checkpoint_dir or shared_path(spark, "streams", source, "progress", table)
    return out, chk


def _append(rows: DataFrame, out: str, chk: str) -> DataFrame:
    """Append arriving rows to the table in ``out`` and return it.

    Spark reads such a table by the stream's own list of complete files. A table
    that a load has written has no list, and its rows would vanish behind the
    new one, so the job refuses it.
    """
    spark = rows.sparkSession
    if wh.table_exists(spark, *out.rsplit("/", 1)):
        raise FileExistsError(f"{out} was written by a load; a stream appends to a table of its own")
    _run(rows.writeStream.format("parquet").outputMode("append").option("path", out), chk)
    return spark.read.parquet(out)


def _keep_result(totals: DataFrame, out: str, chk: str) -> DataFrame:
    """Replace the table in ``out`` by the whole result so far after each micro-batch, and return it.

    The sums are the stream's state, which a restart takes up where the last
    complete batch left it: a batch that comes again gives the same table.
    """
    folder, name = out.rsplit("/", 1)
    _run(totals.writeStream.outputMode("complete").foreachBatch(lambda batch, _: wh.replace_table(batch, folder, name) and None), chk)
    return totals.sparkSession.read.parquet(out)


# ---------------------------------------------------------------- fact appends

def stream_orders_to_fact(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                          checkpoint_dir: str | None = None) -> DataFrame:
    """Append newly arriving source sale lines, conformed, to the fact table.

    Conforming is a projection, so each micro-batch is appended as it comes;
    the checkpoint records which files were committed, so a restart neither
    loses nor repeats rows. Returns the fact table as written so far.
    """
    _prepare(spark)
    out, chk = _paths(spark, "orders_table", landing_dir, output_dir, checkpoint_dir)
    return _append(conform.conform_orders(raw_stream(spark, landing_dir, "orders_table")), out, chk)


def stream_dedup_orders(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Drop re-delivered source sale lines (same ``level_0``) before they reach the fact.

    The first delivery of each ``level_0`` passes; later copies, in the same
    or any later micro-batch, are dropped using keyed state.
    """
    _prepare(spark)
    out, chk = _paths(spark, "distinct_orders", landing_dir, output_dir, checkpoint_dir)
    raw = raw_stream(spark, landing_dir, "orders_table").dropDuplicates(["level_0"])
    return _append(conform.conform_orders(raw, keep=("level_0",)), out, chk)


# ---------------------------------------------------------------- dimension upserts

def _upsert_batches(spark: SparkSession, out: str, key: str, newest_by: tuple[str, ...]):
    """A ``foreachBatch`` function merging a batch into a Parquet table.

    Of all rows with one key, those already in the table included, the one with
    the greatest ``newest_by`` columns stays, so an older row that arrives later,
    or a batch that is repeated after a stop, changes nothing. The new version is
    written aside and takes the old one's place when complete. Rows that a load
    wrote, without the ``newest_by`` columns, count as the oldest. A table that
    cannot be read fails the job; only the first batch may find none.
    """
    folder, name = out.rsplit("/", 1)
    earlier = []  # whether this run wrote the version that is replaced

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        try:
            rows = rows.unionByName(spark.read.parquet(out), allowMissingColumns=True)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND" or batch_id > 0:
                raise
        newest = F.max_by(F.struct(*rows.columns), F.struct(*newest_by)).alias("newest")
        staging = f"{folder}/_staging_{new_run_id()}"
        try:
            rows.groupBy(key).agg(newest).select("newest.*").write.parquet(wh.table_path(staging, name))
            replaced = wh.switch_tables(spark, staging, folder, [name])
        finally:
            wh.remove_own_folder(spark, staging)
        if earlier:
            wh.remove_own_folder(spark, replaced)
        earlier.append(batch_id)

    return merge


def stream_date_times_upsert(spark: SparkSession, landing_dir: str,
                             output_dir: str | None = None,
                             checkpoint_dir: str | None = None) -> DataFrame:
    """Merge arriving sale-time rows into the date dimension by ``date_uuid``."""
    _prepare(spark)
    out, chk = _paths(spark, "dim_date_times", landing_dir, output_dir, checkpoint_dir)
    raw = raw_stream(spark, landing_dir, "date_times")
    dims = conform.conform_date_times(raw, keep=("received_at",))
    _run(dims.writeStream.foreachBatch(_upsert_batches(spark, out, "date_uuid", ("received_at", "date_time"))),
         chk)
    return spark.read.parquet(out).select("date_uuid", "date_time", "time_period")


def stream_user_upsert(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Merge arriving customer rows into the user dimension by ``user_uuid``, newest winning.

    The newest row is the one with the highest source ``index`` (rows are
    numbered as the source database emits them).
    """
    _prepare(spark)
    out, chk = _paths(spark, "dim_user_details", landing_dir, output_dir, checkpoint_dir)
    raw = raw_stream(spark, landing_dir, "legacy_users")
    users = conform.conform_users(raw, keep=("index",))
    _run(users.writeStream.foreachBatch(_upsert_batches(spark, out, "user_uuid", ("index",))), chk)
    return spark.read.parquet(out).select(*conform.USER_COLUMNS)


# ---------------------------------------------------------------- running aggregates

def _is_late(allowed_lateness_hours: int) -> Column:
    return F.col("received_at") > F.col("date_time") + F.make_interval(hours=F.lit(allowed_lateness_hours))


def _hour_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start").agg(F.sum("n_lines").alias("n_lines"), F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"))


def stream_hourly_sales(spark: SparkSession, landing_dir: str, allowed_lateness_hours: int = 48,
                        output_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Sales per hour of sale time from arriving sale-time rows, discarding late rows.

    A row is late when it lands more than ``allowed_lateness_hours`` after its
    sale time. The others meet the sale lines and products of their time, and
    are summed per hour. Each micro-batch writes one step: hours that can no
    longer change, because rows have landed that long after their end, are
    final, and the rest are carried to the next step. So a batch works on its
    own rows and the open hours only. A row that still comes for a final hour,
    landed in time but delivered out of order, adds a second part to it.

    A step appears as a whole, and a batch that comes again after a stop finds
    it done. Returns all hours, final and open.
    """
    _prepare(spark)
    out, chk = _paths(spark, "hourly_sales", landing_dir, output_dir, checkpoint_dir)
    star = StarSchema(spark, landing_dir)
    lines = star.sale_lines(product_cols=["product_price"]).select("date_uuid", "amount")
    times = conform.conform_date_times(raw_stream(spark, landing_dir, "date_times"), keep=("received_at",))
    columns = "window_start timestamp_ntz, n_lines bigint, total_sales decimal(38,2), is_final boolean, step bigint"

    def add(batch: DataFrame, batch_id: int) -> None:
        name = f"step_{batch_id}"
        if wh.table_exists(spark, out, name):
            return
        parts = (batch.filter(~_is_late(allowed_lateness_hours)).join(lines, "date_uuid")
                 .select(F.date_trunc("hour", "date_time").cast("timestamp_ntz").alias("window_start"), F.lit(1).alias("n_lines"), F.col("amount").alias("total_sales")))
        if batch_id > 0:
            before = spark.read.schema(columns).parquet(wh.table_path(out, f"step_{batch_id - 1}"))
            parts = parts.unionByName(before.filter("not is_final").drop("is_final", "step"))
        latest = batch.agg(F.max("received_at").cast("string")).first()[0]
        closed = F.col("window_start") + F.make_interval(hours=F.lit(allowed_lateness_hours + 1)) <= F.lit(latest).cast("timestamp_ntz")
        wh.replace_table(_hour_totals(parts).withColumns({"is_final": F.coalesce(closed, F.lit(False)), "step": F.lit(batch_id)}), out, name)

    _run(times.writeStream.foreachBatch(add), chk)
    steps = spark.read.schema(columns).parquet(f"{out}/step_*")
    last = steps.agg(F.max("step")).first()[0]
    return _hour_totals(steps.filter(F.col("is_final") | (F.col("step") == last))).select(
        "window_start", (F.col("window_start") + F.make_interval(hours=F.lit(1))).alias("window_end"), "n_lines", money("total_sales").alias("total_sales"))


def stream_late_rows_report(spark: SparkSession, landing_dir: str,
                            allowed_lateness_hours: int = 48, output_dir: str | None = None,
                            checkpoint_dir: str | None = None) -> DataFrame:
    """Per landing day, how many sale-time rows arrived, how many too late, and the longest delay.

    The delay is negative if every row of a day landed before its sale time.
    The state holds one row for each day.
    """
    _prepare(spark)
    out, chk = _paths(spark, "late_rows_report", landing_dir, output_dir, checkpoint_dir)
    rows = conform.conform_date_times(raw_stream(spark, landing_dir, "date_times"), keep=("received_at",))
    delay = F.timestamp_diff("MICROSECOND", F.col("date_time"), F.col("received_at").cast("timestamp_ntz"))
    report = rows.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(_is_late(allowed_lateness_hours)).alias("n_late"),
        F.floor(F.max(delay) / 1_000_000).cast("bigint").alias("max_delay_seconds"))
    return _keep_result(report, out, chk)


def stream_store_running_totals(spark: SparkSession, landing_dir: str,
                                output_dir: str | None = None,
                                checkpoint_dir: str | None = None) -> DataFrame:
    """Running sale lines, units and sales per store, updated as sale lines arrive.

    A line delivered again (same ``level_0``) counts once, and only lines of
    known stores and products count. The state holds the numbers of the lines
    seen and one row for each store.
    """
    _prepare(spark)
    out, chk = _paths(spark, "store_running_totals", landing_dir, output_dir, checkpoint_dir)
    star = StarSchema(spark, landing_dir)
    raw = raw_stream(spark, landing_dir, "orders_table").dropDuplicates(["level_0"])
    lines = conform.conform_orders(raw).join(star.products.select("product_code", "product_price"), "product_code")
    lines = lines.join(star.stores.select("store_code"), "store_code")
    totals = lines.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("product_quantity").cast("bigint").alias("units"),
        money(F.sum(line_amount("product_price", "product_quantity"))).alias("total_sales"))
    return _keep_result(totals, out, chk)
