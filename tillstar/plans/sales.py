"""Sales analytics over the star schema: by store, country, category, time and card.

All of them aggregate sale lines (the fact joined to the dimensions they
need, with exact decimal line amounts). Aggregations combine partially on
each partition before the shuffle, so a hot store or product costs one
partial row per partition; windows only ever run over already-aggregated
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstar.functions.measures import money, sales_channel
from tillstar.operators.relational import ranked_top_k, share_of_total
from tillstar.plans.star import StarSchema

def _sum_amount() -> F.Column:
    return money(F.sum("amount")).alias("total_sales")


def _units() -> F.Column:
    return F.sum("product_quantity").cast("long").alias("units")


def _lines() -> F.Column:
    return F.count(F.lit(1)).alias("n_lines")


def monthly_sales_by_store(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales amount, sale lines and units per store per calendar month."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], date_cols=["date_time"], require_store=True)
    return (lines.groupBy("store_code", F.year("date_time").alias("year"),
                          F.month("date_time").alias("month"))
            .agg(_lines(), _units(), _sum_amount()))


def sales_by_country_month(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales amount and sale lines per store country per month."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], date_cols=["date_time"], store_cols=["country_code"])
    return (lines.groupBy("country_code", F.year("date_time").alias("year"),
                          F.month("date_time").alias("month"))
            .agg(_sum_amount(), _lines()))


def revenue_by_category(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales amount, units and share of all sales per product category."""
    lines = StarSchema(spark, raw_folder).sale_lines(product_cols=["product_price", "category"])
    by_cat = lines.groupBy("category").agg(_units(), _sum_amount())
    return share_of_total(by_cat, "total_sales")


def revenue_by_weight_class(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales amount and units per store type and product weight class."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price", "weight_class"], store_cols=["store_type"])
    return lines.groupBy("store_type", "weight_class").agg(_units(), _sum_amount())


def sales_by_time_period(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sale lines and sales amount per part of the day."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], date_cols=["time_period"])
    return lines.groupBy("time_period").agg(_lines(), _sum_amount())


def hourly_sales_profile(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sale lines, units and sales amount by hour of day, per channel (web or offline)."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], date_cols=["date_time"], store_cols=["store_type"])
    return (lines.groupBy(sales_channel("store_type").alias("channel"),
                          F.hour("date_time").alias("hour"))
            .agg(_lines(), _units(), _sum_amount()))


def running_sales_by_month(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Monthly sales with the running total since the start of each year."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], date_cols=["date_time"])
    months = (lines.groupBy(F.year("date_time").alias("year"),
                            F.month("date_time").alias("month"))
              .agg(_sum_amount()))
    ytd = F.sum("total_sales").over(
        Window.partitionBy("year").orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.withColumn("ytd_sales", money(ytd))


def daily_sales_moving_average(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Daily sales per store type with the trailing seven-calendar-day average.

    Days without sales count as zero: the window is a range of seven day
    numbers over the aggregated days, so missing days simply add nothing.
    """
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], date_cols=["date_time"], store_cols=["store_type"])
    daily = (lines.groupBy("store_type", F.to_date("date_time").alias("sale_date"))
             .agg(money(F.sum("amount")).alias("daily_sales")))
    day_no = F.unix_date("sale_date")
    week = Window.partitionBy("store_type").orderBy(day_no).rangeBetween(-6, 0)
    avg7 = F.coalesce(F.sum("daily_sales").over(week), F.lit(0)).cast("double") / 7.0
    return daily.withColumn("avg_7d", avg7)


# Price bands on the price rounded to cents: (label, lower bound), each lower
# bound included.
PRICE_BANDS = (("under 5", 0), ("5 to 20", 5), ("20 to 100", 20), ("100 to 500", 100),
               ("500 and over", 500))


def price_band(price) -> F.Column:
    p = F.col(price).cast("decimal(12,2)") if isinstance(price, str) else price
    out = F.lit(PRICE_BANDS[0][0])
    for label, lower in PRICE_BANDS[1:]:
        out = F.when(p >= lower, F.lit(label)).otherwise(out)
    return F.when(p.isNotNull(), out)


def price_band_sales(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Distinct products sold, units and sales amount per category and price band."""
    lines = StarSchema(spark, raw_folder).sale_lines(product_cols=["product_price", "category"])
    return (lines.groupBy("category", price_band("product_price").alias("price_band"))
            .agg(F.countDistinct("product_code").alias("n_products"), _units(), _sum_amount()))


def card_provider_sales(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sale lines, distinct cards and sales amount per card provider."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], card_cols=["card_provider"])
    return (lines.groupBy("card_provider")
            .agg(_lines(), F.countDistinct("card_number").alias("n_cards"), _sum_amount()))


def cards_paid_after_expiry(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Per card provider, the cards that confirmed a payment after their expiry date."""
    cards = StarSchema(spark, raw_folder).cards
    agg = cards.groupBy("card_provider").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count(F.when(F.col("expiry_date").isNull(), 1)).alias("n_unknown_expiry"),
        F.count(F.when(F.col("date_payment_confirmed") > F.col("expiry_date"), 1))
        .alias("n_after_expiry"))
    known = F.col("n_cards") - F.col("n_unknown_expiry")
    return agg.withColumn("share_after",
                          F.when(known > 0, F.col("n_after_expiry") / known).cast("double"))


def top_products_by_revenue(spark: SparkSession, raw_folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest sales amount, with their rank and units."""
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price", "product_name", "category"])
    per_product = (lines.groupBy("product_code", "product_name", "category")
                   .agg(_units(), _sum_amount()))
    return ranked_top_k(per_product, [F.desc_nulls_last("total_sales"), F.asc("product_code")], k).select(
        "rank", "product_code", "product_name", "category", "units", "total_sales")


def weekday_sales_profile(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Average daily sales amount for each day of the week, 1 (Monday) to 7 (Sunday).

    The average runs over the days that have sales.
    """
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], date_cols=["date_time"])
    daily = lines.groupBy(F.to_date("date_time").alias("day")).agg(F.sum("amount").alias("amount"))
    profile = daily.groupBy((F.weekday("day") + 1).alias("weekday")).agg(
        money(F.sum("amount")).alias("total_sales"), F.count(F.lit(1)).alias("n_days"))
    return profile.withColumn("avg_daily_sales", F.col("total_sales").cast("double") / F.col("n_days"))


def year_over_year_growth_by_store_type(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Yearly sales per store type with the growth against the previous calendar year.

    ``growth_pct`` is null for a store type's first year with sales, or when
    the previous calendar year had no sales.
    """
    lines = StarSchema(spark, raw_folder).sale_lines(
        product_cols=["product_price"], date_cols=["date_time"], store_cols=["store_type"])
    yearly = (lines.groupBy("store_type", F.year("date_time").alias("year"))
              .agg(_sum_amount()))
    prev = Window.partitionBy("store_type").orderBy("year")
    prev_year = F.lag("year").over(prev)
    prev_sales = F.lag("total_sales").over(prev)
    yearly = yearly.withColumn("prev_sales",
                               F.when(prev_year == F.col("year") - 1, prev_sales))
    growth = F.when(F.col("prev_sales") != 0,
                    (F.col("total_sales") - F.col("prev_sales")).cast("double")
                    / F.col("prev_sales").cast("double") * 100)
    return yearly.withColumn("growth_pct", growth)
