"""Scalar column expressions: parsing, humidity, heat index, strict aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from swelter.functions import heat_index, is_bad_text, is_missing_text, parse_number, relative_humidity
from swelter.functions import exact_avg, strict_avg, strict_max, strict_min
from swelter.functions.thermo import fahrenheit_to_celsius, round_half_away


def one(spark, expr, schema="x double"):
    return spark.createDataFrame([(None,)], schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize(
    "text, value",
    [
        ("84.02", 84.02),
        (" 47.57", 47.57),
        ("-9999", -9999.0),
        ("9999", 9999.0),
        ("0", 0.0),
        ("M", None),
        ("M ", None),
        ("", None),
        (None, None),
        ("N/A", None),
        ("T", None),
        ("-", None),
        ("84.0.1", None),
        ("+5", None),
        ("5.", None),
        (".5", None),
        ("1e3", None),
        ("sensor fault: value held", None),
    ],
)
def test_parse_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number("t").alias("v")).first().v
    assert got == value


def test_missing_and_bad_text(spark):
    rows = [("M",), (" M ",), ("",), ("  ",), (None,), ("m",), ("N/A",), ("12.5",), (" 7",), ("84.0.1",)]
    df = spark.createDataFrame(rows, "t string").select("t", is_missing_text("t").alias("m"), is_bad_text("t").alias("b"))
    got = {r.t: (r.m, r.b) for r in df.collect()}
    assert got["M"] == (True, False)
    assert got[" M "] == (True, False)
    assert got[""] == (True, False)
    assert got["  "] == (True, False)
    assert got[None] == (True, False)
    assert got["m"] == (False, True)
    assert got["N/A"] == (False, True)
    assert got["12.5"] == (False, False)
    assert got[" 7"] == (False, False)
    assert got["84.0.1"] == (False, True)


@pytest.mark.parametrize(
    "t, rh, hi",
    [
        (90.0, 70.0, 106.0),  # regression branch
        (100.0, 40.0, 109.0),
        (110.0, 40.0, 136.0),
        (86.0, 90.0, 105.0),  # humid adjustment
        (95.0, 10.0, 89.0),  # dry adjustment
        (40.0, 50.0, 40.0),  # at or below 40 F: the temperature itself
        (60.0, 50.0, 58.0),  # simple estimate
    ],
)
def test_heat_index_fixed_points(spark, t, rh, hi):
    df = spark.createDataFrame([(t, rh)], "t double, rh double")
    assert df.select(heat_index("t", "rh").alias("v")).first().v == hi


def test_heat_index_rounds_half_to_even(spark):
    df = spark.createDataFrame([(34.5,), (35.5,), (36.5,)], "t double")
    got = [r.v for r in df.select(heat_index("t", F.lit(50.0)).alias("v")).collect()]
    assert got == [34.0, 36.0, 36.0]


def test_heat_index_null_humidity(spark):
    df = spark.createDataFrame([(90.0, None)], "t double, rh double")
    assert df.select(heat_index("t", "rh").alias("v")).first().v is None


def test_relative_humidity(spark):
    df = spark.createDataFrame([(32.0, 32.0), (70.0, 72.0), (90.0, 75.0), (None, 50.0)], "t double, d double")
    got = [r.v for r in df.select(relative_humidity("t", "d").alias("v")).collect()]
    assert got[0] == pytest.approx(100.0)
    assert got[1] is None
    assert got[2] == pytest.approx(61.436, abs=1e-3)
    assert got[3] is None


def test_round_half_away_rounds_the_scaled_value(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (21.974999999999998,), (-0.125,), (1.234,)], "x double")
    got = [r.v for r in df.select(round_half_away("x", 0).alias("v")).collect()]
    assert got[:2] == [3.0, -3.0]
    two = [r.v for r in df.select(round_half_away("x", 2).alias("v")).collect()]
    assert two[2:] == [21.98, -0.13, 1.23]


def test_celsius(spark):
    df = spark.createDataFrame([(212.0,), (32.0,), (-40.0,)], "t double")
    assert [r.v for r in df.select(fahrenheit_to_celsius("t").alias("v")).collect()] == [100.0, 0.0, -40.0]


def test_strict_aggregates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 1.0), ("b", 3.0)], "k string, x double")
    got = {
        r.k: (r.m, r.lo, r.hi)
        for r in df.groupBy("k")
        .agg(strict_avg("x").alias("m"), strict_min("x").alias("lo"), strict_max("x").alias("hi"))
        .collect()
    }
    assert got["a"] == (None, None, None)
    assert got["b"] == (2.0, 1.0, 3.0)


def test_exact_avg_ignores_row_order_and_keeps_single_values(spark):
    values = [0.1, 0.2, 0.3, 1e-3, 74.525, -12.7, 0.7]
    rows = [("many", v) for v in values] + [("one", 74.52499999999999), ("same", 0.1), ("same", 0.1), ("none", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    orders = [df, df.orderBy(F.col("x").desc()), df.repartition(5, "x")]
    results = [
        {r.k: r.m for r in d.groupBy("k").agg(exact_avg("x").alias("m")).collect()} for d in orders
    ]
    assert results[0] == results[1] == results[2]
    got = results[0]
    assert got["one"] == 74.52499999999999
    assert got["same"] == 0.1
    assert got["none"] is None
    assert got["many"] == pytest.approx(sum(values) / len(values), abs=1e-9)


def test_exact_avg_handles_huge_values_and_sums_past_a_long(spark):
    big = [("wide", 8e8 + (i % 2)) for i in range(20)]  # fixed-point sum passes 2**63
    rows = big + [("huge", 1e300), ("huge", 5.0), ("nan", float("nan")), ("nan", 1.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.m for r in df.groupBy("k").agg(exact_avg("x").alias("m")).collect()}
    assert got["wide"] == 8e8 + 0.5
    assert got["huge"] == pytest.approx(0.5e300)
    assert got["nan"] != got["nan"]
