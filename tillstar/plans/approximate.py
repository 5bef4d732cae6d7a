"""Approximate and sampling queries: distinct counts, quantiles, heavy hitters, samples.

Distinct counts use HyperLogLog++ sketches and quantiles use bounded
quantile sketches; both merge partially per partition, so their memory does
not grow with the number of sale lines and a hot store costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstar.plans.conform import conform_orders
from tillstar.plans.star import StarSchema

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_store(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Approximate number of distinct customers per store."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        require_store=True, require_product=False, fact_cols=())
    return (lines.filter(F.col("user_uuid").isNotNull()).groupBy("store_code")
            .agg(F.approx_count_distinct("user_uuid", DISTINCT_RSD).alias("approx_customers")))


def approx_distinct_users_per_month(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Approximate monthly active customers over all months of sales."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        date_cols=["date_time"], require_product=False, fact_cols=())
    return (lines.filter(F.col("user_uuid").isNotNull())
            .groupBy(F.year("date_time").alias("year"), F.month("date_time").alias("month"))
            .agg(F.approx_count_distinct("user_uuid", DISTINCT_RSD).alias("approx_users")))


def approx_sales_amount_quantiles(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale-line amounts per store type."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], store_cols=["store_type"])
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lines.filter(F.col("product_quantity").isNotNull())
            .groupBy("store_type").agg(q.alias("q"))
            .select("store_type", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                    for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_top_products(spark: SparkSession, raw_folder: str,
                        min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all units sold, with their units.

    Units are summed per product with a partial aggregation (one pass over
    the fact); the share test runs over the per-product rows, whose number is
    bounded by the catalogue. The counts are exact, which is within any
    allowed approximation.
    """
    fact = StarSchema(spark, raw_folder).orders
    units = (fact.filter(F.col("product_code").isNotNull()
                         & F.col("product_quantity").isNotNull())
             .groupBy("product_code").agg(F.sum("product_quantity").alias("units")))
    total = F.sum("units").over(Window.partitionBy())
    return (units.withColumn("_total", total)
            .filter(F.col("units") >= F.col("_total") * min_share)
            .select("product_code", F.col("units").cast("long").alias("approx_units")))


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Draw each row independently with probability ``fraction`` within its stratum.

    The draw is a hash of the row, the seed and, for equal rows, their number,
    so the same seed and input give the same rows on any cluster layout and
    after any task retry (``rand`` would depend on the partitioning).
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    h = F.xxhash64(F.lit(seed), F.col(stratum), *df.columns, "_copy")
    return copies.filter(F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53) < fraction).select(*df.columns)


def sample_orders_by_store(spark: SparkSession, raw_folder: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """A reproducible random sample of sale lines, stratified by store, for audits."""
    raw = StarSchema(spark, raw_folder).raw("orders_table")
    fact = conform_orders(raw, keep=("level_0",))
    return stratified_sample(fact, "store_code", fraction, seed)
