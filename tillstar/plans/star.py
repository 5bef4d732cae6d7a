"""The conformed star schema, built lazily from a folder of landed raw tables.

``StarSchema`` gives each query the six warehouse tables as DataFrames and
the common shape of a sale line: the fact joined to the dimensions a query
needs, with the line amount attached. Nothing is computed until a query runs
an action, and each query reads only the columns it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.functions.measures import line_amount
from tillstar.operators.joins import join_dimension, keep_matching
from tillstar.plans import conform
from tillstar.sources.raw import read_raw


class StarSchema:
    """Lazily conformed warehouse tables over a folder of raw tables."""

    def __init__(self, spark: SparkSession, raw_folder: str, check_widths: bool = True):
        self.spark = spark
        self.raw_folder = raw_folder
        self.check_widths = check_widths

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_folder, name)

    @cached_property
    def users(self) -> DataFrame:
        return conform.conform_users(self.raw("legacy_users"), self.check_widths)

    @cached_property
    def cards(self) -> DataFrame:
        return conform.conform_cards(self.raw("card_pages"), self.check_widths)

    @cached_property
    def store_records(self) -> DataFrame:
        return conform.store_records(self.raw("store_responses"))

    @cached_property
    def stores(self) -> DataFrame:
        return conform.conform_stores(self.store_records, self.check_widths)

    @cached_property
    def products(self) -> DataFrame:
        return conform.conform_products(self.raw("product_catalog"))

    @cached_property
    def orders(self) -> DataFrame:
        return conform.conform_orders(self.raw("orders_table"), self.check_widths)

    @cached_property
    def date_times(self) -> DataFrame:
        return conform.conform_date_times(self.raw("date_times"), self.check_widths)

    def tables(self) -> dict[str, DataFrame]:
        """The six warehouse tables by name."""
        return {
            "dim_user_details": self.users,
            "dim_card_details": self.cards,
            "dim_store_details": self.stores,
            "dim_products": self.products,
            "dim_date_times": self.date_times,
            "orders_table": self.orders,
        }

    def sale_lines(self, product_cols=(), date_cols=(), store_cols=(), user_cols=(),
                   card_cols=(), require_store: bool = False, require_date: bool = False,
                   require_product: bool = True, require_user: bool = False,
                   fact_cols=("product_quantity",)) -> DataFrame:
        """Fact rows joined to the dimensions a query needs.

        A dimension whose columns are requested is inner-joined; one that is
        only required to match is semi-joined. Spark chooses between broadcast
        and shuffle joins by the size of each dimension. When
        ``product_price`` is requested, ``amount`` is the line amount.
        """
        wanted = {"store_code", "product_code", "date_uuid", "user_uuid", "card_number",
                  *fact_cols}
        fact = self.orders.select(*[c for c in self.orders.columns if c in wanted])
        if product_cols or require_product:
            if product_cols:
                fact = join_dimension(fact, self.products.select("product_code", *product_cols),
                                      "product_code")
            else:
                fact = keep_matching(fact, self.products, "product_code")
        if store_cols:
            fact = join_dimension(fact, self.stores.select("store_code", *store_cols),
                                  "store_code")
        elif require_store:
            fact = keep_matching(fact, self.stores, "store_code")
        if date_cols:
            fact = join_dimension(fact, self.date_times.select("date_uuid", *date_cols),
                                  "date_uuid")
        elif require_date:
            fact = keep_matching(fact, self.date_times, "date_uuid")
        if user_cols:
            fact = join_dimension(fact, self.users.select("user_uuid", *user_cols), "user_uuid")
        elif require_user:
            fact = keep_matching(fact, self.users, "user_uuid")
        if card_cols:
            fact = join_dimension(fact, self.cards.select("card_number", *card_cols),
                                  "card_number")
        if "product_price" in product_cols:
            fact = fact.withColumn("amount", line_amount("product_price", "product_quantity"))
        return fact
