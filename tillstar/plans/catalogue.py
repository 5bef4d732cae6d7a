"""Products by what they bring in, and products to recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstar.functions.measures import money
from tillstar.operators.ordering import global_row_number, running_total
from tillstar.plans.star import StarSchema
from tillstar.session import checkpoint_root

#: So many purchases at most, on average, make one block of the factorisation.
PURCHASES_PER_BLOCK = 500_000


def product_abc_classes(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Class products A, B or C: those that bring in the first 80 %, the next 15 % and the last 5 % of all sales."""
    star = StarSchema(spark, raw_folder)
    sales = star.sale_lines(product_cols=["product_price"]).groupBy("product_code").agg(money(F.sum("amount")).alias("total_sales"))
    products = star.products.select("product_code").filter("product_code is not null").distinct().join(sales, "product_code", "left")
    products = products.withColumn("total_sales", money(F.coalesce("total_sales", F.lit(0))))
    placed = running_total(products, [F.desc("total_sales"), F.asc("product_code")], "total_sales", "position", "before")
    every = placed.select((F.col("before") + F.col("total_sales")).alias("upto"), "position").agg(F.max_by("upto", "position")).scalar()
    percent = lambda n: 100 * F.col("before") < n * F.col("every")
    return placed.withColumn("every", every).select(
        "product_code", "position", "total_sales", F.try_divide((F.col("before") + F.col("total_sales")).cast("double"), F.col("every").cast("double")).alias("cumulative_share"),
        F.when(percent(80), "A").when(percent(95), "B").otherwise("C").alias("abc_class"))


def recommend_products(spark: SparkSession, raw_folder: str, k: int = 10, choice: int = 10, seed: int = 7) -> DataFrame:
    """``k`` products for each customer that they haven't bought, and whether their latest purchase is among them.

    Everybody's latest purchase is held out and the rest learned from. Each
    customer gets as candidates the ``choice`` times ``k`` products with the most buyers
    that they haven't bought, ranked by buyers and by a factorisation of all
    purchases into customers' tastes and products' traits.
    """
    from pyspark.ml.recommendation import ALS

    checkpoint_root(spark)
    lines = StarSchema(spark, raw_folder).sale_lines(date_cols=["date_time"]).filter("user_uuid is not null")
    bought = lines.groupBy("user_uuid", "product_code").agg(F.min("date_time").alias("time"))
    latest = bought.groupBy("user_uuid").agg(F.max(F.struct("time", "product_code")).alias("latest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    users = global_row_number(latest.select("user_uuid", F.col("latest.product_code").alias("held_out"), (F.col("n") - 1).alias("n")), ["user_uuid"], "user").withColumn("user", F.col("user").cast("int")).checkpoint()
    learned = bought.join(users.select("user_uuid", F.col("held_out").alias("product_code")), ["user_uuid", "product_code"], "left_anti").checkpoint()
    popular = learned.groupBy("product_code").agg(F.count(F.lit(1)).alias("buyers"))
    popular = global_row_number(popular, [F.desc("buyers"), F.asc("product_code")], "place").withColumn("place", F.col("place").cast("int")).checkpoint()
    known = learned.join(users.select("user_uuid", "user"), "user_uuid").join(popular, "product_code").select("user", F.col("place").alias("item"), F.lit(1.0).alias("rating"))
    if known.isEmpty():
        return spark.createDataFrame([], "user_uuid string, rank int, product_code string, score double, is_hit boolean")
    blocks = max(10, -(-learned.count() // PURCHASES_PER_BLOCK))  # one task holds a block whole
    model = ALS(rank=8, numUserBlocks=blocks, numItemBlocks=blocks, maxIter=6, regParam=0.1, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="rating", seed=seed, checkpointInterval=2).fit(known)

    n_products = popular.count()
    reach = F.least(F.col("n") + k * choice, F.lit(n_products)).cast("int")  # enough places to leave so many that aren't bought
    candidates = users.select("user", F.explode(F.sequence(F.lit(1), reach)).alias("item")).join(known, ["user", "item"], "left_anti")
    tastes, traits = (f.select(F.col("id").alias(c), F.col("features").alias(f"{c}_factors")) for f, c in ((model.userFactors, "user"), (model.itemFactors, "item")))
    fit = F.aggregate(F.zip_with("user_factors", "item_factors", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda total, x: total + x)
    most = popular.agg(F.max("buyers")).scalar()
    scored = (candidates.join(tastes, "user", "left").join(traits, "item", "left").join(popular.withColumnRenamed("place", "item"), "item")
              .withColumn("score", F.coalesce(fit, F.lit(0.0)) + F.col("buyers") / most))
    best = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "product_code"))
    ranked = scored.withColumn("rank", best).filter(F.col("rank") <= k).join(users.select("user", "user_uuid", "held_out"), "user")
    return ranked.select("user_uuid", "rank", "product_code", "score", (F.col("product_code") == F.col("held_out")).alias("is_hit"))
