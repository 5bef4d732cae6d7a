"""Cleaning and conforming of the six raw retail tables.

Each ``conform_*`` function takes the raw DataFrame as the source delivers it
(text columns) and returns the typed warehouse table. The order of steps is
part of the meaning: for example, cards with a null cell are dropped before
the expiry is parsed, so a card with an unreadable expiry keeps its row with
a null date. None of these steps shuffles: every one is a projection or a
filter that Spark fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from tillstar.functions import dates, keys, measures, text
from tillstar.operators import relational as rel

# Whole-cell markers of a missing value in the source extracts.
NULL_TOKEN = "NULL"
STORE_NULL_TOKENS = ("NULL", "N/A", "")
# Ten leading capitals or digits: the junk values written over whole rows.
JUNK_PREFIX = r"^[A-Z0-9]{10}"
# A card number holding a letter anywhere is junk.
CARD_LETTER = r"\p{L}"
# Continent spellings corrected in the store records.
CONTINENT_FIXES = {"eeEurope": "Europe", "eeAmerica": "America"}

USER_COLUMNS = ["user_uuid", "first_name", "last_name", "date_of_birth", "company",
                "email_address", "address", "country", "country_code", "phone_number",
                "join_date"]
CARD_COLUMNS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
STORE_RECORD_FIELDS = ["index", "address", "longitude", "lat", "locality", "store_code",
                       "staff_numbers", "opening_date", "store_type", "latitude",
                       "country_code", "continent"]
STORE_COLUMNS = ["store_code", "address", "longitude", "latitude", "locality",
                 "staff_numbers", "opening_date", "store_type", "country_code", "continent"]
PRODUCT_COLUMNS = ["product_code", "product_name", "product_price", "weight", "category",
                   "EAN", "date_added", "uuid", "still_available", "weight_class"]
ORDER_COLUMNS = ["date_uuid", "user_uuid", "card_number", "store_code", "product_code",
                 "product_quantity"]
DATE_TIME_COLUMNS = ["date_time", "time_period", "date_uuid"]


# ---------------------------------------------------------------- users

def clean_users(raw: DataFrame) -> DataFrame:
    """Null markers and junk, repair text fields, parse dates, drop rows without a key."""
    df = rel.null_sentinels(raw, (NULL_TOKEN,))
    df = rel.null_by_pattern(df, JUNK_PREFIX)
    df = df.withColumns({
        "date_of_birth": dates.parse_mixed_date("date_of_birth"),
        "join_date": dates.parse_mixed_date("join_date"),
        "email_address": text.repair_email("email_address"),
        "country_code": text.replace_text("country_code", "GGB", "GB"),
        "address": text.replace_text("address", "\n", " "),
    })
    return df.filter(F.col("user_uuid").isNotNull())


def conform_users(raw: DataFrame, check_widths: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed user dimension ``dim_user_details`` from the source user table; ``keep`` names raw columns to carry in front."""
    df = clean_users(raw)
    cols = {c: F.col(c) for c in USER_COLUMNS}
    cols["user_uuid"] = keys.canonical_uuid("user_uuid", "user_uuid")
    if check_widths:
        cols["country_code"] = keys.require_max_length("country_code", 2, "country_code")
        cols["first_name"] = keys.require_max_length("first_name", 255, "first_name")
        cols["last_name"] = keys.require_max_length("last_name", 255, "last_name")
    return df.select(*keep, *[cols[c].alias(c) for c in USER_COLUMNS])


# ---------------------------------------------------------------- cards

def clean_cards(raw: DataFrame) -> DataFrame:
    """Drop header rows, null markers and junk numbers, drop incomplete rows, fix expiry."""
    df = raw.filter(~F.col("card_number").eqNullSafe("card_number"))
    df = rel.null_sentinels(df, (NULL_TOKEN,), CARD_COLUMNS)
    df = df.withColumn("card_number", text.null_if_matches("card_number", CARD_LETTER))
    df = rel.drop_incomplete_rows(df, CARD_COLUMNS)
    return df.withColumns({
        "card_number": text.replace_text("card_number", "?", ""),
        "expiry_date": dates.expiry_month_end("expiry_date"),
    })


def conform_cards(raw: DataFrame, check_widths: bool = True) -> DataFrame:
    """The typed card dimension ``dim_card_details`` from decoded PDF rows."""
    df = clean_cards(raw)
    cols = {c: F.col(c) for c in CARD_COLUMNS}
    cols["date_payment_confirmed"] = dates.parse_mixed_date(
        "date_payment_confirmed", strict=True, name="date_payment_confirmed")
    if check_widths:
        cols["card_number"] = keys.require_max_length("card_number", 19, "card_number")
        cols["card_provider"] = keys.require_max_length("card_provider", 27, "card_provider")
    return df.select(*[cols[c].alias(c) for c in CARD_COLUMNS])


# ---------------------------------------------------------------- stores

def store_records(responses: DataFrame) -> DataFrame:
    """Flatten the store API log: per store, its first successful response body.

    Values become text: JSON null gives null, numbers their text, strings
    their decoded text. Choosing the first success is a per-store
    aggregation (``min_by``), so a hot store costs one partial aggregate per
    partition, not a sort of its rows.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in STORE_RECORD_FIELDS])
    first_ok = (responses.filter(F.col("http_status") == 200)
                .groupBy("store_number")
                .agg(F.min_by("body", F.struct("fetched_at", "body")).alias("body")))
    return first_ok.select("store_number",
                           F.from_json("body", schema).alias("r")).select("store_number", "r.*")


def clean_stores(records: DataFrame) -> DataFrame:
    """Null markers, flatten addresses, drop bad country codes, repair fields."""
    df = rel.null_sentinels(records, STORE_NULL_TOKENS,
                            [c for c in STORE_RECORD_FIELDS if c in records.columns])
    df = df.withColumn("address", text.replace_text("address", "\n", " "))
    df = rel.drop_columns(df, ["lat", "index"], must_exist=False)
    df = df.filter(F.col("country_code").isNotNull() & (F.char_length("country_code") < 10))
    return df.withColumns({
        "staff_numbers": text.digits_only("staff_numbers"),
        "opening_date": dates.parse_mixed_date("opening_date"),
        "continent": text.remap_values("continent", CONTINENT_FIXES),
    })


def conform_stores(records: DataFrame, check_widths: bool = True) -> DataFrame:
    """The typed store dimension ``dim_store_details`` from flattened store records."""
    df = clean_stores(records)
    staff = F.when(F.col("staff_numbers") != "", F.col("staff_numbers"))
    cols = {c: F.col(c) for c in STORE_COLUMNS}
    cols["staff_numbers"] = keys.strict_cast(staff, "smallint", "staff_numbers")
    cols["longitude"] = keys.strict_cast("longitude", "double", "longitude")
    cols["latitude"] = keys.strict_cast("latitude", "double", "latitude")
    cols["address"] = F.coalesce("address", F.lit("N/A"))
    cols["locality"] = F.coalesce("locality", F.lit("N/A"))
    if check_widths:
        cols["store_code"] = keys.require_max_length("store_code", 12, "store_code")
        cols["country_code"] = keys.require_max_length("country_code", 2, "country_code")
    return df.select(*[cols[c].alias(c) for c in STORE_COLUMNS])


# ---------------------------------------------------------------- products

PRODUCT_SOURCE_COLUMNS = ["product_name", "product_price", "weight", "category", "EAN",
                          "date_added", "uuid", "removed", "product_code"]


def clean_products(raw: DataFrame) -> DataFrame:
    """Drop incomplete rows and junk weights; convert weights to kilograms.

    Weight text that does not parse is dropped when ten or more characters
    long (junk rows) and otherwise fails the job.
    """
    df = rel.drop_incomplete_rows(raw, [c for c in raw.columns if c in PRODUCT_SOURCE_COLUMNS
                                        or c == "index"])
    readable = measures.weight_is_readable("weight")
    df = df.filter(readable | (F.char_length("weight") < 10))
    return df.withColumn("weight", keys.require(
        measures.weight_is_readable("weight"), measures.parse_weight_kg("weight"),
        "unreadable product weight"))


def conform_products(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed product dimension ``dim_products`` from catalogue CSV rows; ``keep`` names raw columns to carry in front."""
    df = clean_products(raw)
    price = keys.strict_cast(text.replace_text("product_price", "£", ""), "double",
                             "product_price")
    return df.select(
        *keep, "product_code", "product_name",
        price.alias("product_price"),
        "weight", "category", "EAN",
        dates.parse_mixed_date("date_added", strict=True, name="date_added").alias("date_added"),
        keys.canonical_uuid("uuid", "uuid").alias("uuid"),
        measures.availability_flag("removed").alias("still_available"),
        measures.weight_class("weight").alias("weight_class"),
    )


# ---------------------------------------------------------------- orders

def conform_orders(raw: DataFrame, check_widths: bool = True,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed fact ``orders_table``: stray columns dropped, keys typed, every row kept.

    ``keep`` names raw columns to carry in front (such as ``level_0`` as row identity).
    """
    cols = {
        "date_uuid": keys.canonical_uuid("date_uuid", "date_uuid"),
        "user_uuid": keys.canonical_uuid("user_uuid", "user_uuid"),
        "card_number": F.col("card_number"),
        "store_code": F.col("store_code"),
        "product_code": F.col("product_code"),
        "product_quantity": keys.strict_cast("product_quantity", "smallint", "product_quantity"),
    }
    if check_widths:
        cols["card_number"] = keys.require_max_length("card_number", 19, "card_number")
        cols["store_code"] = keys.require_max_length("store_code", 12, "store_code")
        cols["product_code"] = keys.require_max_length("product_code", 11, "product_code")
    return raw.select(*keep, *[cols[c].alias(c) for c in ORDER_COLUMNS])


# ---------------------------------------------------------------- date times

def clean_date_times(raw: DataFrame) -> DataFrame:
    """Keep rows with a clock time (non-null and containing ':')."""
    return raw.filter(F.col("timestamp").contains(":"))


def conform_date_times(raw: DataFrame, check_widths: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed date dimension ``dim_date_times``: one timestamp per sale; ``keep`` names raw columns to carry in front."""
    df = clean_date_times(raw)
    period = (keys.require_max_length("time_period", 10, "time_period") if check_widths
              else F.col("time_period"))
    return df.select(
        *keep,
        dates.assemble_timestamp("year", "month", "day", "timestamp").alias("date_time"),
        period.alias("time_period"),
        keys.canonical_uuid("date_uuid", "date_uuid").alias("date_uuid"),
    )
