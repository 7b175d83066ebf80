"""Tests for ratio rounding, TIMESTAMP_NTZ arithmetic, geographic distance and tokenization."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from martwright.functions import calendar, geo, text
from martwright.functions.ratios import ratio, rounded_ratio
from tests.support import at, session_settings


@pytest.mark.parametrize("places", [1, 2])
def test_rounded_ratio_matches_exact_half_up_rounding(spark, places):
    rng = random.Random(places)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(-40, 40))
        for _ in range(4000)
    ]
    pairs += [
        (Decimal(41), 40),
        (Decimal("99.99"), 19_999),
        (Decimal(10**22 + 1), 2 * 10**24),
    ]
    pairs += [(Decimal(10**22 - 1), 2 * 10**24), (Decimal(10**24 + 1), 3), (None, 1)]
    input_df = spark.createDataFrame(
        [(a, Decimal(b)) for a, b in pairs], "a decimal(30,2), b decimal(30,0)"
    )
    for a, b, actual in input_df.select(
        "a", "b", rounded_ratio("a", "b", places)
    ).collect():
        if a is None or b == 0:
            assert actual is None
            continue
        scaled = Fraction(a) / Fraction(b) * 10**places
        rounded_abs = math.floor(abs(scaled) + Fraction(1, 2))
        assert Fraction(actual) * 10**places == (
            rounded_abs if scaled >= 0 else -rounded_abs
        ), (a, b)


def test_ratio_returns_null_for_zero_denominator(spark):
    assert spark.range(1).select(ratio(lit(1), "id")).first()[0] is None


@pytest.mark.parametrize("zone", ["UTC", "America/Havana", "Pacific/Kiritimati"])
def test_timestamp_ntz_arithmetic_ignores_session_time_zone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = spark.sql(
            "SELECT TIMESTAMP_NTZ '2023-03-12 00:30:00' a, TIMESTAMP_NTZ '2024-04-01 00:30:00.5' b"
        )
        assert timestamps_df.select(
            calendar.seconds_between("a", "b"),
            calendar.start_of_week("a"),
            calendar.start_of_month("b"),
            calendar.calendar_months_between("a", "b"),
            calendar.month_from_index(calendar.month_index("a")),
        ).first() == (
            386 * 86_400 + Decimal("0.5"),
            at("2023-03-06"),
            at("2024-04-01"),
            13,
            at("2023-03-01"),
        )


@pytest.mark.parametrize(
    ("points", "degrees"),
    [
        ((0, 0, 0, 180), 180),
        ((12, 34, 12, 34), 0),
        ((0, 179, 0, -179), 2),
        ((90, 5, 0, 77), 90),
    ],
)
def test_distance_km_returns_great_circle_distance(spark, points, degrees):
    (km,) = spark.range(1).select(geo.distance_km(*map(lit, points))).first()
    assert km == pytest.approx(math.radians(degrees) * 6371, abs=1e-6)


@pytest.mark.parametrize(
    ("written", "words", "pairs"),
    [
        ("  NOT good, Décor!", ["not", "good", "décor"], ["not good", "good décor"]),
        ("\U0001f621", ["\U0001f621"], []),
        ("...", [], []),
    ],
)
def test_tokenizes_text_into_words_and_bigrams(spark, written, words, pairs):
    tokens = text.words(lit(written))
    assert spark.range(1).select(tokens, text.word_bigrams(tokens)).first() == (
        words,
        pairs,
    )
