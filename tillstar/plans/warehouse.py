"""The warehouse build: load jobs per table, key checks, profiling and the full build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstar.functions import measures
from tillstar.operators import integrity
from tillstar.operators import relational as rel
from tillstar.plans import conform
from tillstar.plans.star import StarSchema
from tillstar.session import new_run_id, shared_path
from tillstar.sources import warehouse as wh

# Dimension tables with their primary keys, and the fact's foreign keys.
PRIMARY_KEYS = {
    "dim_user_details": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
}
FOREIGN_KEYS = [
    ("date_uuid", "dim_date_times"),
    ("user_uuid", "dim_user_details"),
    ("card_number", "dim_card_details"),
    ("store_code", "dim_store_details"),
    ("product_code", "dim_products"),
]
TABLE_ORDER = ["dim_user_details", "dim_card_details", "dim_store_details", "dim_products",
               "dim_date_times", "orders_table"]


def default_warehouse(spark: SparkSession) -> str:
    return shared_path(spark, "warehouse")


# ------------------------------------------------------------ load jobs

def _load(spark: SparkSession, raw_folder: str, name: str, warehouse_dir: str | None):
    star = StarSchema(spark, raw_folder)
    return wh.replace_table(star.tables()[name], warehouse_dir or default_warehouse(spark), name)


def load_dim_user_details(spark: SparkSession, raw_folder: str,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Extract the source users, clean them and write the typed user dimension."""
    return _load(spark, raw_folder, "dim_user_details", warehouse_dir)


def load_dim_card_details(spark: SparkSession, raw_folder: str,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Clean the decoded card rows and write the typed card dimension."""
    return _load(spark, raw_folder, "dim_card_details", warehouse_dir)


def load_dim_store_details(spark: SparkSession, raw_folder: str,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Parse the store API responses, clean the records and write the store dimension."""
    return _load(spark, raw_folder, "dim_store_details", warehouse_dir)


def load_dim_products(spark: SparkSession, raw_folder: str,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Normalise catalogue rows (weights in kg), type them and write the product dimension."""
    return _load(spark, raw_folder, "dim_products", warehouse_dir)


def load_orders_table(spark: SparkSession, raw_folder: str,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Drop stray columns from the sale lines, type the keys and write the fact table."""
    return _load(spark, raw_folder, "orders_table", warehouse_dir)


def load_dim_date_times(spark: SparkSession, raw_folder: str,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Build one timestamp per sale and write the date dimension."""
    return _load(spark, raw_folder, "dim_date_times", warehouse_dir)


def sink_replace_table(spark: SparkSession, raw_folder: str,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Replace the store dimension with freshly conformed rows and read it back."""
    return load_dim_store_details(spark, raw_folder, warehouse_dir)


# ------------------------------------------------------------ key checks

def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [integrity.primary_key_violations(tables[name], name, key)
             for name, key in PRIMARY_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact keys missing from their dimension, over all five foreign keys."""
    return integrity.foreign_key_violations(tables["orders_table"], "orders_table",
                                            {column: (tables[dim], PRIMARY_KEYS[dim]) for column, dim in FOREIGN_KEYS})


def check_primary_keys(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report dimension keys that are null or repeated."""
    return primary_key_report(StarSchema(spark, raw_folder).tables())


def check_foreign_keys(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report fact keys that have no matching row in their dimension."""
    return foreign_key_report(StarSchema(spark, raw_folder).tables())


# ------------------------------------------------------------ profiling

def max_length_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Longest value (in characters) of every text column, one row per column."""
    text_cols = rel.string_columns(df)
    if not text_cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, "
                                                   "max_length int")
    wide = df.agg(*[F.max(F.char_length(c)).alias(c) for c in text_cols])
    long = wide.unpivot([], text_cols, "column_name", "max_length")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("max_length").cast("int").alias("max_length"))


def profile_max_length(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Longest value of every text column of the conformed tables, to size declared widths."""
    star = StarSchema(spark, raw_folder, check_widths=False)
    parts = [max_length_profile(df, name) for name, df in star.tables().items()]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ quality reports

def duplicate_fact_rows_of(raw_orders: DataFrame) -> DataFrame:
    """Raw sale lines loaded more than once: identical in every column, nulls equal."""
    copies = raw_orders.groupBy(*raw_orders.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return copies.filter(F.col("n_copies") > 1).select("level_0", "n_copies")


def duplicate_fact_rows(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find raw sale lines that were loaded more than once."""
    return duplicate_fact_rows_of(StarSchema(spark, raw_folder).raw("orders_table"))


def rejected_rows(star: StarSchema) -> dict[str, DataFrame]:
    """Raw rows each cleaning rule rejects, per table, with the first reason that applies."""
    users = star.raw("legacy_users")
    users_out = users.withColumn("reason", F.when(
        F.col("user_uuid").isNull() | (F.col("user_uuid") == "NULL")
        | F.col("user_uuid").rlike(conform.JUNK_PREFIX), "null_user_uuid"))

    cards = star.raw("card_pages")

    def card_cell(c: str):
        v = F.when(F.col(c) != "NULL", F.col(c))
        return v if c != "card_number" else F.when(~v.rlike(conform.CARD_LETTER), v)

    incomplete = reduce(lambda a, b: a | b, [card_cell(c).isNull() for c in conform.CARD_COLUMNS])
    cards_out = cards.withColumn("reason", F.when(
        F.col("card_number").eqNullSafe("card_number"), "header_row")
        .when(incomplete, "incomplete"))

    responses = star.raw("store_responses")
    ok = F.col("http_status") == 200
    nth_ok = F.row_number().over(Window.partitionBy("store_number", ok)
                                 .orderBy("fetched_at", "body"))
    country = F.get_json_object("body", "$.country_code")
    country = F.when(~country.isin(*conform.STORE_NULL_TOKENS), country)
    responses_out = responses.withColumn("reason", F.when(~ok, "failed_fetch")
                                         .when(nth_ok > 1, "repeated_response")
                                         .when(country.isNull() | (F.char_length(country) >= 10),
                                               "bad_country_code"))

    products = star.raw("product_catalog")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in products.columns])
    products_out = products.withColumn("reason", F.when(any_null, "incomplete").when(
        ~measures.weight_is_readable("weight") & (F.char_length("weight") >= 10), "bad_weight"))

    times = star.raw("date_times")
    times_out = times.withColumn("reason", F.when(
        ~F.coalesce(F.col("timestamp").contains(":"), F.lit(False)), "no_clock_time"))

    out = {"legacy_users": users_out, "card_pages": cards_out,
           "store_responses": responses_out, "product_catalog": products_out,
           "date_times": times_out}
    return {name: df.filter(F.col("reason").isNotNull()) for name, df in out.items()}


def rejected_row_summary(spark: SparkSession, raw_folder: str,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Count raw rows rejected per table and reason; write them to a quarantine per table."""
    star = StarSchema(spark, raw_folder)
    quarantine = quarantine_dir or shared_path(spark, "quarantine")
    parts = []
    for name, rejected in rejected_rows(star).items():
        stored = wh.replace_table(rejected, quarantine, name)
        parts.append(stored.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "reason", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------ full build

class KeyViolationError(RuntimeError):
    """The staged star schema broke a primary or foreign key."""


def stage_star_schema(star: StarSchema, staging: str) -> dict[str, DataFrame]:
    """Write all six tables to ``staging`` and check their keys; returns them as read back.

    Writing evaluates every conversion and width check. Any violated key fails
    the job; the message counts the violations of each key and shows some.
    """
    staged = {}
    for name, df in star.tables().items():
        df.write.parquet(wh.table_path(staging, name))
        staged[name] = wh.read_table(star.spark, staging, name)
    violations = primary_key_report(staged).unionByName(foreign_key_report(staged))
    found = violations.groupBy("table_name", "column_name").agg(
        F.count("*").alias("n_keys"), F.sum("n_rows").alias("n_rows"), F.min("key_value").alias("first_key")).collect()
    if found:
        raise KeyViolationError("key violations, nothing replaced: " + "; ".join(
            f"{r.table_name}.{r.column_name}: {r.n_keys} keys in {r.n_rows} rows, such as {r.first_key!r}" for r in found))
    return staged


def build_star_schema(spark: SparkSession, raw_folder: str, warehouse_dir: str | None = None,
                      star: StarSchema | None = None) -> DataFrame:
    """Clean and conform all six raw tables, validate keys, then replace the six tables.

    Every table is written once, to a staging folder of this run, and checked
    there. Only when all loads and checks pass do the staged tables take the
    place of the warehouse's, so a failure leaves the previous ones untouched
    and a rerun rebuilds all six. ``star`` gives the tables where they don't
    come from ``raw_folder``. Returns ``(table_name, n_rows)`` per table.
    """
    warehouse = (warehouse_dir or default_warehouse(spark)).rstrip("/")
    staging = f"{warehouse}/_staging_{new_run_id()}"
    try:
        stage_star_schema(star or StarSchema(spark, raw_folder), staging)
        wh.switch_tables(spark, staging, warehouse, TABLE_ORDER)
    finally:
        wh.remove_own_folder(spark, staging)
    counts = [wh.read_table(spark, warehouse, name).agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows")) for name in TABLE_ORDER]
    return reduce(DataFrame.unionByName, counts)
