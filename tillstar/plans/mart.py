"""One wide table of sale lines, and a cube of subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstar.functions.measures import line_amount, money
from tillstar.operators.joins import add_dimension
from tillstar.plans.star import StarSchema
from tillstar.plans.warehouse import default_warehouse
from tillstar.sources import warehouse as wh

MART_COLUMNS = ["date_uuid", "date_time", "time_period", "user_uuid", "customer_country", "card_provider", "store_code", "store_type", "locality",
                "store_country", "continent", "product_code", "product_name", "category", "weight_class", "product_price", "product_quantity", "amount"]
CUBE_DIMENSIONS = ("country_code", "store_type", "category", "year")
#: Every set of dimensions, from none to all, is the beginning of one of these orders.
CUBE_ORDERS = (CUBE_DIMENSIONS, ("store_type", "category", "year"), ("category", "year", "country_code"), ("year", "country_code", "store_type"),
               ("country_code", "category"), ("store_type", "year"))


def sales_mart(star: StarSchema) -> DataFrame:
    """Every sale line with its time, customer, card, store and product; what does not match is null."""
    lines = add_dimension(star.orders, star.date_times, "date_uuid")
    lines = add_dimension(lines, star.users.select("user_uuid", F.col("country_code").alias("customer_country")), "user_uuid")
    lines = add_dimension(lines, star.cards.select("card_number", "card_provider"), "card_number")
    lines = add_dimension(lines, star.stores.select("store_code", "store_type", "locality", F.col("country_code").alias("store_country"), "continent"), "store_code")
    lines = add_dimension(lines, star.products.select("product_code", "product_name", "category", "weight_class", "product_price"), "product_code")
    return lines.withColumn("amount", money(line_amount("product_price", "product_quantity"))).select(*MART_COLUMNS)


def build_sales_mart(spark: SparkSession, raw_folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Replace the table ``sales_mart``, which analysts query without joins, and return it."""
    return wh.replace_table(sales_mart(StarSchema(spark, raw_folder)), warehouse_dir or default_warehouse(spark), "sales_mart")


def sales_cube(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Sales, sale lines and distinct buyers for every combination of country, store type, category and year, subtotals included.

    Lines are first added up per buyer. With a buyer's rows in order, those that
    begin a new combination of values are told from the row before, so distinct
    buyers are exact and no task keeps the buyers of every group. Only the sums
    for all four dimensions are then repeated for the sixteen groupings.
    """
    lines = StarSchema(spark, raw_folder).sale_lines(product_cols=["product_price", "category"], date_cols=["date_time"], store_cols=["country_code", "store_type"])
    rows = (lines.withColumn("year", F.year("date_time")).groupBy(*CUBE_DIMENSIONS, "user_uuid")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("amount")))
    is_new = {}
    for k, order in enumerate(CUBE_ORDERS):
        sorted_rows = Window.partitionBy("user_uuid").orderBy(*order)
        alike = F.when(F.row_number().over(sorted_rows) == 1, -1)  # how many leading values are those of the row before; -1 without such a row
        for n, c in enumerate(order):
            alike = alike.when(~F.lag(c).over(sorted_rows).eqNullSafe(F.col(c)), n)
        rows = rows.withColumn(f"alike_{k}", alike.otherwise(len(order)))
        is_new |= {frozenset(order[:n]): F.col(f"alike_{k}") < n for n in range(len(order) + 1)}
    groupings = [[c for i, c in enumerate(CUBE_DIMENSIONS) if number & 1 << i] for number in range(2 ** len(CUBE_DIMENSIONS))]
    cells = rows.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("amount").alias("amount"),
        F.array(*(F.count_if(F.col("user_uuid").isNotNull() & is_new[frozenset(g)]) for g in groupings)).alias("new_buyers"))
    chosen = {c: F.col("chosen").bitwiseAND(1 << i) != 0 for i, c in enumerate(CUBE_DIMENSIONS)}
    cells = cells.select(*CUBE_DIMENSIONS, "n_lines", "amount", F.posexplode("new_buyers").alias("chosen", "buyers"))
    cube = (cells.withColumns({c: F.when(is_in, F.col(c)) for c, is_in in chosen.items()}).groupBy("chosen", *CUBE_DIMENSIONS)
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("buyers").alias("buyers"), money(F.sum("amount")).alias("total_sales")))
    return cube.select(F.concat_ws("+", *(F.when(is_in, F.lit(c)) for c, is_in in chosen.items())).alias("grouped_by"),
                       *CUBE_DIMENSIONS, "n_lines", "buyers", "total_sales")
