"""Unit cases for the cleaning and measure expressions, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillstar.functions import dates, keys, measures, text


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_sentinels_whole_cell_case_sensitive(spark):
    assert one_column(spark, ["NULL", "null", "NULLABLE", None],
                      lambda c: text.null_sentinels(c)) == [None, "null", "NULLABLE", None]


def test_junk_prefix_nulls_whole_cell(spark):
    got = one_column(spark, ["XYZ123XU8E", "ABC123XYZ", "01632960123", "a"],
                     lambda c: text.null_if_matches(c, r"^[A-Z0-9]{10}"))
    assert got == [None, "ABC123XYZ", None, "a"]


def test_replace_and_email(spark):
    assert one_column(spark, ["GGB", "GB"], lambda c: text.replace_text(c, "GGB", "GB")) == \
        ["GB", "GB"]
    assert one_column(spark, ["a@@example.com", "a@@@b", "nobody", None],
                      text.repair_email) == ["a@example.com", "a@@b", None, None]


def test_remap_and_digits(spark):
    got = one_column(spark, ["eeEurope", "eeAmerica", "eeAsia"],
                     lambda c: text.remap_values(c, {"eeEurope": "Europe",
                                                     "eeAmerica": "America"}))
    assert got == ["Europe", "America", "eeAsia"]
    assert one_column(spark, ["A41", "2x5", "-7", "abc"], text.digits_only) == \
        ["41", "25", "7", ""]


def test_mixed_dates(spark):
    values = ["1990-09-30", "1990/09/30", "1990 September 30", "September 1990 30",
              "03/04/2001", "13/04/2001", "2021-02-30", None]
    want = [dt.date(1990, 9, 30)] * 4 + [dt.date(2001, 3, 4), dt.date(2001, 4, 13), None, None]
    assert one_column(spark, values, dates.parse_mixed_date) == want


def test_strict_date_fails_on_unreadable_text(spark):
    with pytest.raises(PySparkException):
        one_column(spark, ["2021-02-30"], lambda c: dates.parse_mixed_date(c, strict=True))


def test_expiry_month_end(spark):
    got = one_column(spark, ["09/26", "02/28", "12/68", "01/69", "13/26"],
                     dates.expiry_month_end)
    assert got == [dt.date(2026, 9, 30), dt.date(2028, 2, 29), dt.date(2068, 12, 31),
                   dt.date(1969, 1, 31), None]


def test_assemble_timestamp(spark):
    df = spark.createDataFrame([("2012", "9", "1", "22:00:06")], "y string, m string, d string, t string")
    got = df.select(dates.assemble_timestamp("y", "m", "d", "t")).first()[0]
    assert got == dt.datetime(2012, 9, 1, 22, 0, 6)
    bad = spark.createDataFrame([("2012", "2", "30", "22:00:06")],
                                "y string, m string, d string, t string")
    with pytest.raises(PySparkException):
        bad.select(dates.assemble_timestamp("y", "m", "d", "t")).collect()


def test_weights(spark):
    values = ["12 x 100g", "100g x 12", "2 x 1kg", "6 x 330ml", "1.6kg", "590g", "500ml",
              "16oz", "77g .", "3", "11.5g", "177g .", "12 x 1000g", "5lb"]
    want = [1.2, 1.2, 2.0, 1.98, 1.6, 0.59, 0.5, 0.4536, 0.077, 3.0, 0.0115, 0.177, 12.0, None]
    got = one_column(spark, values, measures.parse_weight_kg)
    assert [None if g is None else round(g, 6) for g in got] == want


def test_weight_class_and_flags(spark):
    assert one_column(spark, [1.999, 2.0, 40.0, 140.0, None], measures.weight_class,
                      "double") == ["Light", "Mid_Sized", "Heavy", "Truck_Required", None]
    assert one_column(spark, ["Removed", "Available", "removed", None],
                      measures.availability_flag) == [False, True, True, True]
    assert one_column(spark, ["Web Portal", "Local", None], measures.sales_channel) == \
        ["Web", "Offline", "Offline"]


def test_line_amount_rounds_price_first(spark):
    df = spark.createDataFrame([(1.005, 3)], "p double, q int")
    assert df.select(measures.line_amount("p", "q")).first()[0] == Decimal("3.03")


def test_share_percentage_from_exact_ratio(spark):
    df = spark.createDataFrame([(Decimal("1234496"), Decimal("10000000"))],
                               "a decimal(18,2), b decimal(18,2)")
    assert df.select(measures.share_percentage("a", "b")).first()[0] == Decimal("12.34")


def test_format_duration(spark):
    got = one_column(spark, [8235655442, 7983532442, 26 * 3600 * 10**6, None],
                     measures.format_duration, "long")
    assert got == ["hours: 2 minutes: 17 seconds: 15.655442",
                   "hours: 2 minutes: 13 seconds: 3.532442",
                   "hours: 26 minutes: 0 seconds: 0.000000", None]


def test_uuid_and_widths(spark):
    got = one_column(spark, ["7EDB0EBD-3636-4704-9C46-FDE79CD23973",
                             "7edb0ebd363647049c46fde79cd23973", None],
                     lambda c: keys.canonical_uuid(c))
    assert got == ["7edb0ebd-3636-4704-9c46-fde79cd23973"] * 2 + [None]
    with pytest.raises(PySparkException):
        one_column(spark, ["xyz"], lambda c: keys.canonical_uuid(c))
    with pytest.raises(PySparkException):
        one_column(spark, ["GBR"], lambda c: keys.require_max_length(c, 2, "country_code"))
    with pytest.raises(PySparkException):
        one_column(spark, [40000], lambda c: keys.strict_cast(c, "smallint", "q"), "int")
