"""Dirty rows, made up here, and what each load makes of them."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillstar.plans import conform, warehouse

U1, U2 = "0a1b2c3d-0000-4000-8000-00000000000a", "0a1b2c3d-0000-4000-8000-00000000000b"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_users(spark):
    columns = ["index", "first_name", "last_name", "date_of_birth", "company", "email_address", "address", "country", "country_code", "phone_number", "join_date", "user_uuid"]
    raw = spark.createDataFrame([
        (0, "Zoë", "Null", "1973-7-2", " Acme ", "a@@b.example", "1 Row\nTown", "Germany", "DE", "0123456789", "23/4/1999", U1.upper()),
        (1, "NULL", "B", "soon", "ABCDEFGHIJ", "nobody", None, "UK", "GGB", "+44 1", "September 2001 09", U2),
        (2, *["NULL"] * 11), (3, *["XYZ123XU8E"] * 11), (4, *["a"] * 10, None)], columns)
    assert rows(conform.conform_users(raw)) == [
        (U1, "Zoë", "Null", dt.date(1973, 7, 2), " Acme ", "a@b.example", "1 Row Town", "Germany", "DE", None, dt.date(1999, 4, 23)),
        (U2, None, "B", None, None, None, None, "UK", "GB", "+44 1", dt.date(2001, 9, 9))]
    with pytest.raises(Exception, match="invalid user_uuid"):
        conform.conform_users(raw.withColumn("user_uuid", F.lit("no uuid"))).collect()


def test_cards(spark):
    raw = spark.createDataFrame([
        ("card_number", "expiry_date", "card_provider", "date_payment_confirmed"), ("??4111", "02/24", "VISA", "2020/1/5"), ("4222", "14/27", "VISA", "2020 May 6"),
        ("4x33", "01/20", "VISA", "2020-01-01"), ("4444", "01/20", None, "2020-01-01"), ("NULL",) * 4, (None,) * 4, ("4555", "12/70", "Maestro", "1999-1-1")], conform.CARD_COLUMNS)
    assert rows(conform.conform_cards(raw)) == [("4111", dt.date(2024, 2, 29), "VISA", dt.date(2020, 1, 5)), ("4222", None, "VISA", dt.date(2020, 5, 6)),
                                                ("4555", dt.date(1970, 12, 31), "Maestro", dt.date(1999, 1, 1))]


def test_stores(spark):
    body = lambda **values: json.dumps({"country_code": "GB", "store_code": "AB-1", "staff_numbers": "3J4", **values})
    at = lambda minute: dt.datetime(2022, 1, 1, 0, minute)
    raw = spark.createDataFrame([
        (0, at(0), 503, ""), (0, at(1), 200, body(longitude=1.5, latitude="N/A", continent="eeEurope", address="1\n2", opening_date="2001 May 3")), (0, at(2), 200, body(store_code="later")),
        (1, at(0), 200, body(country_code="QMAVR5H3LD")), (2, at(0), 200, body(country_code=None)), (3, at(0), 500, "{}"), (4, at(0), 200, body(store_code="AB-2", staff_numbers="", locality="N/A"))],
        "store_number bigint, fetched_at timestamp, http_status int, body string")
    got = {r.store_code: r for r in conform.conform_stores(conform.store_records(raw)).collect()}
    assert set(got) == {"AB-1", "AB-2"}
    assert tuple(got["AB-1"]) == ("AB-1", "1 2", 1.5, None, "N/A", 34, dt.date(2001, 5, 3), None, "GB", "Europe")
    assert got["AB-2"].staff_numbers is None and got["AB-2"].locality == "N/A"


def test_products(spark):
    good = ("Tea, \"fine\"", "£1.999", "12 x 100g", "food", "123", "2001-1-1", U1.upper(), "Removed", "A1-1")
    change = lambda **values: tuple(values.get(c, v) for c, v in zip(conform.PRODUCT_SOURCE_COLUMNS, good))
    raw = spark.createDataFrame([good, change(weight="77g ."), change(weight="16oz", removed="Still_available"), change(weight="a long text"), change(EAN=None), (None,) * 9], conform.PRODUCT_SOURCE_COLUMNS)
    got = conform.conform_products(raw).collect()
    assert [(round(r.weight, 6), r.still_available, r.weight_class, r.product_price, r.uuid) for r in got] == [
        (1.2, False, "Light", 1.999, U1), (0.077, False, "Light", 1.999, U1), (0.4536, True, "Light", 1.999, U1)]
    with pytest.raises(Exception, match="unreadable product weight"):
        conform.conform_products(spark.createDataFrame([change(weight="heavy")], conform.PRODUCT_SOURCE_COLUMNS)).collect()


def test_sale_lines_and_times(spark):
    lines = spark.createDataFrame([(1, U1.upper(), None, "4111", None, "A1-1", 3)] * 2, "level_0 int, date_uuid string, user_uuid string, card_number string, store_code string, product_code string, product_quantity bigint")
    assert rows(conform.conform_orders(lines)) == [(U1, None, "4111", None, "A1-1", 3)] * 2
    with pytest.raises(Exception, match="product_quantity"):
        conform.conform_orders(lines.withColumn("product_quantity", F.lit(40000))).collect()
    times = spark.createDataFrame([("9:05:01", "2", "2020", "29", "Morning", U1), (None, "1", "2020", "1", "Midday", U2), ("NULL",) * 6], "timestamp string, month string, year string, day string, time_period string, date_uuid string")
    assert rows(conform.conform_date_times(times)) == [(dt.datetime(2020, 2, 29, 9, 5, 1), "Morning", U1)]
    with pytest.raises(Exception, match="impossible date_time"):
        conform.conform_date_times(times.limit(1).withColumn("year", F.lit("2021"))).collect()


def test_longest_values(spark):
    table = spark.createDataFrame([("é", 5, None), ("abc", 1, None)], "a string, n int, b string")
    assert rows(warehouse.max_length_profile(table, "t")) == [("t", "a", 3), ("t", "b", None)]
