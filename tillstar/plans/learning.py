"""Learned scores and forecasts: product removal, product category, churn, demand.

Models are Spark ML pipelines trained on executors; features are built with
native expressions and Spark ML transformers. Splits use a fixed seed, so a
rerun on the same input gives the same split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler, NGram, IndexToString)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillstar.functions.measures import money
from tillstar.plans.star import StarSchema
from tillstar.session import checkpoint_root

SPLIT_SEED = 7
TRAIN_SHARE = 0.8


def _split(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """A reproducible four-fifths split by a hash of the key (independent of partitioning)."""
    u = F.abs(F.xxhash64(F.lit(SPLIT_SEED), F.col(key)) % 1000) / 1000.0
    flagged = df.withColumn("_train", u < TRAIN_SHARE)
    return flagged.filter("_train").drop("_train"), flagged.filter(~F.col("_train")).drop("_train")


def predict_product_removal(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Score products' chance of removal, learned from products already removed.

    Features: category, weight class, log price, log weight and the year the
    product was added; a logistic regression is trained on four fifths of
    the products and scores the rest.
    """
    products = StarSchema(spark, raw_folder).products.select(
        "product_code", "category", "weight_class",
        F.log1p(F.greatest("product_price", F.lit(0.0))).alias("log_price"),
        F.log1p(F.greatest("weight", F.lit(0.0))).alias("log_weight"),
        F.year("date_added").cast("double").alias("year_added"),
        (~F.col("still_available")).cast("double").alias("label"))
    train, test = _split(products, "product_code")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["category", "weight_class"],
                      outputCols=["category_ix", "weight_class_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_ix", "weight_class_ix"],
                      outputCols=["category_vec", "weight_class_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["category_vec", "weight_class_vec", "log_price",
                                   "log_weight", "year_added"],
                        outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("product_code",
                         vector_to_array("probability")[1].alias("removal_score"),
                         (F.col("label") == 1.0).alias("is_removed"))


def classify_product_category(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Learn a product's category from its name and predict it for held-out products.

    Names are lower-cased and split into words; word unigrams and bigrams
    are hashed into term counts, weighted by inverse document frequency, and
    a multinomial naive Bayes model predicts the category.
    """
    products = StarSchema(spark, raw_folder).products.select(
        "product_code", "product_name", "category")
    train, test = _split(products, "product_code")
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="product_name", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 16),
        HashingTF(inputCol="bigrams", outputCol="tf_bigrams", numFeatures=1 << 16),
        VectorAssembler(inputCols=["tf_words", "tf_bigrams"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5),
    ])
    model = pipeline.fit(indexer.transform(train))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category",
                            labels=indexer.labels)
    scored = to_name.transform(model.transform(test))
    return scored.select("product_code", "predicted_category", "category")


def forecast_monthly_sales(spark: SparkSession, raw_folder: str, horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months of sales amount per store type.

    Per store type, the totals of all months (those without sales count as zero) feed a least-squares trend line
    (aggregates of t, y, t*y and t*t, so no per-group Python runs), scaled by
    the store type's average share of each calendar month over all its
    history. Months count from the latest month with any sale.
    """
    star = StarSchema(spark, raw_folder)
    lines = star.sale_lines(product_cols=["product_price"], date_cols=["date_time"],
                            store_cols=["store_type"])
    month_no = F.year("date_time") * 12 + F.month("date_time") - 1
    monthly = (lines.groupBy("store_type", month_no.alias("m"))
               .agg(F.sum("amount").cast("double").alias("sales")))
    last = monthly.agg(F.max("m").alias("last_m"), F.min("m").alias("first_m"))
    types = monthly.select("store_type").distinct()
    window_months = last.select(F.explode(F.sequence("first_m", "last_m")).alias("m"))
    grid = types.crossJoin(window_months)
    hist = (grid.join(monthly, ["store_type", "m"], "left")
            .withColumn("sales", F.coalesce("sales", F.lit(0.0)))
            .crossJoin(last).withColumn("t", (F.col("m") - F.col("last_m")).cast("double")))
    fit = hist.groupBy("store_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("sales").alias("sy"),
        F.sum(F.col("t") * F.col("sales")).alias("sty"), F.sum(F.col("t") * F.col("t"))
        .alias("stt"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    season = (monthly.withColumn("cal", F.col("m") % 12)
              .groupBy("store_type", "cal").agg(F.avg("sales").alias("cal_avg"))
              .withColumn("all_avg", F.avg("cal_avg").over(Window.partitionBy("store_type")))
              .withColumn("factor", F.when(F.col("all_avg") > 0,
                                           F.col("cal_avg") / F.col("all_avg"))
                          .otherwise(F.lit(1.0)))
              .select("store_type", "cal", "factor"))
    steps = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("step"))
    future = (fit.crossJoin(steps).crossJoin(last)
              .withColumn("m", F.col("last_m") + F.col("step"))
              .withColumn("cal", F.col("m") % 12)
              .join(season, ["store_type", "cal"], "left"))
    value = (F.col("intercept") + F.col("slope") * F.col("step")) * F.coalesce("factor",
                                                                                F.lit(1.0))
    return future.select(
        "store_type", (F.floor(F.col("m") / 12)).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        money(F.greatest(value, F.lit(0.0))).alias("forecast_sales"))


def customer_churn_risk(spark: SparkSession, raw_folder: str, horizon_days: int = 365) -> DataFrame:
    """Score each buying customer's risk of not buying again.

    Training looks back from a cutoff ``horizon_days`` before the latest sale:
    features from purchases before the cutoff (days since last purchase,
    purchase count, spend, tenure, account age) and the label "no purchase
    in the following ``horizon_days``". The fitted logistic regression then
    scores every customer from their full history. Sale lines are joined once
    and added up per customer and day; all else reads these sums.
    """
    checkpoint_root(spark)
    star = StarSchema(spark, raw_folder)
    lines = star.sale_lines(product_cols=["product_price"], date_cols=["date_time"]).filter("user_uuid is not null")
    days = lines.groupBy("user_uuid", F.to_date("date_time").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    accounts = star.users.groupBy("user_uuid").agg(F.max("join_date").alias("join_date"), F.count(F.lit(1)).alias("copies"))
    days = days.join(accounts, "user_uuid").checkpoint()
    latest = days.agg(F.max("day").alias("latest"))
    cutoff = latest.select(F.date_sub("latest", horizon_days).alias("cutoff"), "latest")

    def history(rows: Column) -> Column:
        """One customer's purchases on the days for which ``rows`` holds; a line counts once for each account with its key."""
        of = lambda c: F.when(rows, F.col(c))
        return F.struct(F.min(of("day")).alias("first"), F.max(of("day")).alias("last"), F.sum(of("n") * F.col("copies")).alias("n"),
                        (F.sum(of("amount")) * F.first("copies")).cast("double").alias("spend"))

    customers = (days.crossJoin(F.broadcast(cutoff)).groupBy("user_uuid", "cutoff", "latest")
                 .agg(F.max("join_date").alias("join_date"), history(F.col("day") <= F.col("cutoff")).alias("past"), history(F.lit(True)).alias("all"))
                 .checkpoint())

    def features(part: str, asof: str) -> DataFrame:
        return customers.filter(F.col(f"{part}.n").isNotNull()).select(
            "user_uuid", F.datediff(asof, f"{part}.last").cast("double").alias("recency"),
            F.log1p(f"{part}.n").alias("log_lines"), F.log1p(F.coalesce(f"{part}.spend", F.lit(0.0))).alias("log_spend"),
            F.datediff(f"{part}.last", f"{part}.first").cast("double").alias("tenure"),
            F.coalesce(F.datediff(asof, "join_date"), F.lit(0)).cast("double").alias("account_age"),
            F.when(F.col("all.last") > F.col("cutoff"), 0.0).otherwise(1.0).alias("label"))

    train = features("past", "cutoff")
    cols = ["recency", "log_lines", "log_spend", "tenure", "account_age"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.01, standardization=True),
    ])
    model = pipeline.fit(train)
    scored = model.transform(features("all", "latest"))
    return scored.select("user_uuid", "recency", F.expm1("log_lines").cast("long")
                         .alias("n_lines"),
                         vector_to_array("probability")[1].alias("churn_risk"))
