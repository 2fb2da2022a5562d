"""Vectors for the column cleaners, including NULL and boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockmart import functions as fn
from stockmart.plans.facts import stock_flags
from stockmart.plans.dimensions import dim_date


def _apply(spark, values, f, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(f(F.col("v"))).collect()]


def test_title_case(spark):
    assert _apply(spark, ["jean-luc o'neil BVBA", " liège ", None], fn.text_title) == [
        "Jean-luc O'neil Bvba", "Liège", None]


def test_flag(spark):
    got = _apply(spark, ["Yes", "y", "t", "1", " True ", "No", "0", None, "oui"], fn.parse_flag)
    assert got == [True, True, True, True, True, False, False, False, False]


def test_boolean_keeps_null(spark):
    assert _apply(spark, ["yes", "oui", None], fn.parse_boolean) == [True, None, None]


def test_postal_code(spark):
    assert _apply(spark, ["B-1030 box 2", "none", None, "9000"], fn.postal_code) == ["1030", "", None, "9000"]


def test_region_text(spark):
    assert _apply(spark, ["BE-Antwerp", " be-west-vlaanderen", None], fn.region_text) == [
        "antwerp", "west-vlaanderen", None]


def test_null_tokens(spark):
    values = ["N/A", "n a", "NaN", "Failed", "n.a.", "nancy", "", " none ", "ERR", "errors", "x"]
    assert _apply(spark, values, fn.null_tokens) == [None, None, None, None, "n.a.", "nancy", "", None, None, None, "x"]


def test_decimal(spark):
    got = _apply(spark, ["12,5", "1.005", "1e3", "1.234,56", "12 EUR", "-3.50", "missing", None], fn.parse_decimal)
    assert got == [Decimal("12.50"), Decimal("1.01"), Decimal("1000.00"), None, None, Decimal("-3.50"), None, None]


def test_number_words(spark):
    values = ["007", "twenty-one", "one hundred and five", "7.0", "-5", "abc", "Fourteen", "", "two thousand and twelve",
              "nine hundred ninety nine million", "ninety nine billion"]
    got = _apply(spark, values, fn.parse_integer)
    assert got == [7, 21, 105, None, None, None, 14, None, 2012, 999_000_000, None]


def test_number_words_never_give_a_false_number(spark):
    values = ["hundred hundred hundred hundred hundred", "five thousand million", "one million million", "three billion",
              "two billion three million four thousand five hundred and six"]
    assert _apply(spark, values, fn.parse_integer) == [None, None, None, None, 2_003_004_506]
    assert _apply(spark, values[3:4], lambda c: fn.parse_id(c, StringType())) == [3_000_000_000]


def test_parse_id_text_and_integer(spark):
    df = spark.createDataFrame([("42", 42), ("forty-two", None), ("x", 7)], "s string, n bigint")
    rows = df.select(fn.parse_id(F.col("s"), df.schema["s"].dataType), fn.parse_id(F.col("n"), df.schema["n"].dataType)).collect()
    assert [tuple(r) for r in rows] == [(42, 42), (42, None), (None, 7)]


def test_timestamp(spark):
    values = ["2024/10/03 08:30:00", "2024-25-10 08:30:00", "2024-10-03", "2024-1-5 01:02:03", "2024-02-31 00:00:00", "n/a"]
    got = _apply(spark, values, fn.parse_timestamp)
    assert got == [datetime(2024, 10, 3, 8, 30), datetime(2024, 10, 25, 8, 30), None, None, None, None]


def test_date(spark):
    got = _apply(spark, ["03/10/2024", "2024-10-03", "2024-02-30", None], fn.parse_date)
    assert got == [date(2024, 10, 3), date(2024, 10, 3), None, None]


def test_codes(spark):
    assert _apply(spark, ["CUS0001", "CUS0010", " CUS0000123 "], fn.customer_code) == [
        "CUST-D001", "CUS0010", "CUST-D000123"]
    assert _apply(spark, ["SKU00012", "SKU-1"], fn.product_sku) == ["SKU-00012", "SKU--1"]
    assert _apply(spark, [" SUP0042 "], fn.supplier_code) == ["SUP-0042"]
    assert _apply(spark, ["Ann AT example.org", None], fn.supplier_email) == ["ann@example.org", None]


def test_location_type_and_code(spark):
    df = spark.createDataFrame(
        [("Regional__Warehouse", "Gent"), ("SaniCenter", None), ("regional warehouse", "liège")], "t string, c string"
    )
    t = fn.location_type(F.col("t"))
    rows = df.select(t.alias("t"), fn.location_code(t, fn.text_title(F.col("c"))).alias("code")).collect()
    assert [tuple(r) for r in rows] == [("regional warehouse", "WH-GEN"), ("sanicenter", "LOC"), ("regional warehouse", "WH-LIÈ")]


def test_group_code(spark):
    df = spark.createDataFrame([("tiles", 12), (None, 7)], "g string, i bigint")
    assert [r[0] for r in df.select(fn.group_code(F.col("g"), F.col("i"))).collect()] == ["TIL-12", "7"]


def test_stock_flags(spark):
    df = spark.createDataFrame(
        [(Decimal(v), Decimal(0), Decimal(10), Decimal(20)) for v in (0, 10, 20)],
        "qty_on_hand decimal(15,2), qty_reserved decimal(15,2), min_stock_level decimal(15,2), reorder_point decimal(15,2)",
    )
    rows = stock_flags(df).select("is_ruptured", "is_below_min", "is_below_reorder").collect()
    assert [tuple(r) for r in rows] == [(True, True, True), (False, False, True), (False, False, False)]


def test_calendar(spark):
    rows = {r.full_date: r for r in dim_date(spark, "2024-12-28", "2024-12-31").collect()}
    assert rows[date(2024, 12, 29)].day_of_week == 1 and rows[date(2024, 12, 29)].is_weekend
    assert rows[date(2024, 12, 30)].week_of_year == 1 and rows[date(2024, 12, 30)].year == 2024
    assert rows[date(2024, 12, 30)].date_key == 20241230
    with pytest.raises(ValueError):
        dim_date(spark, "2024-01-02", "2024-01-01")


def test_date_key_outside_calendar(spark):
    got = _apply(spark, ["2022-12-31", "2023-01-01"], lambda c: fn.date_key(c.cast("date")))
    assert got == [None, 20230101]


def test_number_words_take_only_whole_numbers(spark):
    wrong = ["five five", "twenty twenty-five", "ten one", "twenty ten", "zero five", "zero hundred", "one hundred zero", "two hundred thousand three four"]
    assert _apply(spark, wrong, fn.parse_integer) == [None] * len(wrong)
    right = {"zero": 0, "twenty-five": 25, "one hundred and five": 105, "nineteen hundred ninety-nine": 1999, "two million three hundred thousand twelve": 2_300_012}
    assert _apply(spark, list(right), fn.parse_integer) == list(right.values())
