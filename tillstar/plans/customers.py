"""Customer analytics: lifetime value, RFM scores, sign-ups, repeat buying, ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstar.functions.measures import money
from tillstar.operators.joins import keep_matching
from tillstar.operators.ordering import equal_groups, global_row_number
from tillstar.operators.relational import ranked_top_k
from tillstar.plans.star import StarSchema
from tillstar.session import checkpoint_root


def customer_lifetime_value_of(star: StarSchema) -> DataFrame:
    """Sums over sale lines whose user, product and date all match; users are looked up once their lines are added up."""
    lines = star.sale_lines(product_cols=["product_price"], date_cols=["date_time"]).filter("user_uuid is not null")
    sums = (lines.groupBy("user_uuid")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("product_quantity").cast("long").alias("units"),
                 money(F.sum("amount")).alias("total_sales"),
                 F.min("date_time").alias("first_purchase"),
                 F.max("date_time").alias("last_purchase")))
    return keep_matching(sums, star.users, "user_uuid")


def customer_lifetime_value(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Per customer: sale lines, units, sales amount and first and last purchase time."""
    return customer_lifetime_value_of(StarSchema(spark, raw_folder))


def customer_rfm_segments(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Score every buying customer 1 to 5 on recency, frequency and spend.

    Each score splits the users into five groups as equal as possible by a
    total order (ties broken by ``user_uuid``); positions come from a
    range-partitioned numbering, never from one global window. Each numbering
    adds its column to the rows of the one before, so none is joined back.
    """
    checkpoint_root(spark)
    clv = customer_lifetime_value_of(StarSchema(spark, raw_folder)).select(
        "user_uuid", F.to_date("last_purchase").alias("last_day"), F.col("n_lines").alias("frequency"),
        F.coalesce("total_sales", F.lit(0).cast("decimal(18,2)")).alias("monetary")).checkpoint()
    totals = clv.agg(F.max("last_day").alias("latest"), F.count(F.lit(1)).alias("n"))
    out = clv
    for name, order in (("r_score", F.asc_nulls_last("last_day")), ("f_score", F.asc("frequency")), ("m_score", F.asc("monetary"))):
        out = global_row_number(out, [order, F.asc("user_uuid")], name)
    out = out.crossJoin(F.broadcast(totals)).withColumns(
        {"recency_days": F.datediff("latest", "last_day"), **{c: equal_groups(c, "n") for c in ("r_score", "f_score", "m_score")}})
    return out.select("user_uuid", F.col("recency_days").cast("int").alias("recency_days"),
                      "frequency", "monetary", "r_score", "f_score", "m_score",
                      F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                               F.col("m_score").cast("string")).alias("segment"))


def new_users_per_month(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Customer sign-ups per month, with the running total of customers."""
    users = StarSchema(spark, raw_folder).users.filter(F.col("join_date").isNotNull())
    months = (users.groupBy(F.year("join_date").alias("year"),
                            F.month("join_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("new_users")))
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    return months.withColumn("total_users", F.sum("new_users").over(running).cast("long"))


def users_per_country(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Registered customers per country code, most first (null codes as their own group)."""
    users = StarSchema(spark, raw_folder).users
    return (users.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_users"))
            .orderBy(F.desc("n_users"), F.asc_nulls_last("country_code")))


def top_customers(spark: SparkSession, raw_folder: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest sales amount, with their rank and country."""
    lines = StarSchema(spark, raw_folder).sale_lines(product_cols=["product_price"], user_cols=["country_code"])
    per_user = lines.groupBy("user_uuid", "country_code").agg(money(F.sum("amount")).alias("total_sales"))
    return ranked_top_k(per_user, [F.desc_nulls_last("total_sales"), F.asc("user_uuid")], k).select(
        "rank", "user_uuid", "country_code", "total_sales")


def repeat_customer_rate_by_year(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Per year, buying customers and how many bought at two or more sale times."""
    star = StarSchema(spark, raw_folder)
    lines = star.sale_lines(date_cols=["date_time"], require_user=True, require_product=False,
                            fact_cols=())
    per_user_year = (lines.select("user_uuid", "date_uuid", F.year("date_time").alias("year"))
                     .groupBy("year", "user_uuid")
                     .agg(F.countDistinct("date_uuid").alias("n_times")))
    return (per_user_year.groupBy("year")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("n_times") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_rate", (F.col("repeat_buyers") / F.col("buyers")).cast("double")))


# Age bands: (label, lowest age in the band).
AGE_BANDS = (("<18", None), ("18-24", 18), ("25-34", 25), ("35-44", 35), ("45-54", 45),
             ("55-64", 55), ("65+", 65))


def age_band(age: F.Column) -> F.Column:
    out = F.lit(AGE_BANDS[0][0])
    for label, lower in AGE_BANDS[1:]:
        out = F.when(age >= lower, F.lit(label)).otherwise(out)
    return F.when(age.isNull(), F.lit("unknown")).otherwise(out)


def customer_age_profile(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales amount and buyers by the customer's age band at the time of purchase."""
    star = StarSchema(spark, raw_folder)
    lines = star.sale_lines(product_cols=["product_price"], date_cols=["date_time"],
                            user_cols=["date_of_birth"])
    sale_day = F.to_date("date_time")
    birth = F.col("date_of_birth")
    years = F.year(sale_day) - F.year(birth)
    before_birthday = (F.month(sale_day) < F.month(birth)) | (
        (F.month(sale_day) == F.month(birth)) & (F.dayofmonth(sale_day) < F.dayofmonth(birth)))
    age = years - F.when(before_birthday, 1).otherwise(0)
    return (lines.groupBy(age_band(age).alias("age_band"))
            .agg(F.countDistinct("user_uuid").alias("buyers"),
                 F.count(F.lit(1)).alias("n_lines"), money(F.sum("amount")).alias("total_sales")))
