"""Tests for column expressions against Python arithmetic and string handling."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cartlake.functions import dates, geo, numbers, text
from cartlake.session import temporary_settings
from tests.awkward import INFINITY, NAN, at
from tests.brute_force import cents
from tests.support import assert_same_rows, make_df


def test_to_money_rounds_decimal_representation_half_up(spark):
    rng = random.Random(1)
    amounts = [1.005, 2.675, -2.675, 10.125, 0.004999, -0.0, 99999999.994, 1e-300]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000 for digits in [4, 7, 10] * 2000
    ]
    df = make_df(spark, "amount double", [(amount,) for amount in amounts])
    expected = [(cents(amount),) for amount in amounts]
    assert_same_rows(df.select(numbers.to_money("amount")), expected, ordered=True)


def test_to_money_returns_null_for_non_finite_values(spark):
    df = make_df(spark, "amount double", [(NAN,), (INFINITY,), (-INFINITY,), (None,)])
    assert_same_rows(df.select(numbers.to_money("amount")), [(None,)] * 4)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("narrow", "schema", "value"),
    [
        (numbers.to_money, "value double", 99999999.996),
        (numbers.to_money, "value double", -1e300),
        (numbers.to_smallint, "value int", 32768),
    ],
)
def test_narrowing_cast_raises_on_overflow(spark, narrow, schema, value, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(SparkRuntimeException, match="value does not fit"):
            make_df(spark, schema, [(value,)]).select(narrow("value")).collect()


def test_rounded_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    df = make_df(
        spark, "part long, whole long", [(201, 20000), (-201, 20000), (1, 0), (None, 5)]
    )
    actual = df.select(numbers.rounded_percent(F.col("part"), F.col("whole")))
    assert_same_rows(actual, [(1.01,), (-1.01,), (None,), (None,)], ordered=True)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    timestamps = [(at("2024-02-29 23:59:59.5"), at("2024-03-10 02:30"))]
    start, end = F.col("start"), F.col("end")
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = make_df(
            spark, "start timestamp_ntz, end timestamp_ntz", timestamps
        ).select(
            dates.month_label(start),
            dates.numbered_month_label(dates.month_number(end) + 10),
            dates.seconds_between(start, end),
            dates.plus_seconds(end, F.lit(-60)),
        )
        expected = ("2024-02", "2025-01", Decimal("786600.5"), at("2024-03-10 02:29"))
        assert_same_rows(actual, [expected])


def test_great_circle_distance(spark):
    pairs = [(5.0, 5.0, 5.0, 5.0), (0.0, 179.5, 0.0, -179.5), (30.0, 0.0, -30.0, 180.0)]
    pairs += [(None, 0.0, 0.0, 0.0), (NAN, 0.0, 0.0, 0.0)]
    df = make_df(spark, "a double, b double, c double, d double", pairs)
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    expected = [0.0, half_circumference / 180, half_circumference, None, None]
    assert_same_rows(df.select(geo.distance_km(*"abcd")), zip(expected), ordered=True)


def test_normalize_name_standardizes_case_accents_and_whitespace(spark):
    variants = ["São Vale", "SA\u0303O  VALE", " são\tvale\r\n", None]
    actual = make_df(spark, "name string", zip(variants)).select(
        text.normalize_name(F.col("name"))
    )
    assert_same_rows(actual, zip(["sao vale"] * 3 + [None]))


def test_words_tokenizes_and_casefolds_full_text(spark):
    df = make_df(
        spark, "title string, body string", [("STRASSE", "x " * 9000 + "Straße, fim😀")]
    )
    (tokens,) = df.select(text.words("title", "body")).first()
    assert tokens == ["strasse", *["x"] * 9000, "strasse", "fim", "😀"]
