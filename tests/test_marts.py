"""Tests that the marts match hand-calculated values and reconcile with each other."""

import itertools
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright import Marketplace, Store
from martwright.marts import cohorts, rfm
from martwright.operators.frames import decimals_as_doubles
from martwright.plans.rebuild import rebuild_marts
from tests.support import assert_rows, at

JAN, FEB = at("2017-01-01"), at("2018-02-01")


@pytest.fixture(scope="module")
def mart(spark, six_orders, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("marts"))
    marts = rebuild_marts(Marketplace.open(spark, six_orders), store)
    return lambda name: decimals_as_doubles(marts.read(name))


def test_reported_amounts_fan_out_over_payments_and_reviews(mart):
    orders = {row.order_id: row for row in mart("orders_enriched").collect()}
    assert orders["o1"][9:] == (
        4.5,
        8.5,
        600,
        60,
        660,
        8,
        "voucher",
        3,
        5,
        at("2017-01-09"),
    )
    assert orders["o5"][11:15] == (None, None, None, 0)


def test_amounts_without_fanout_count_items_once(spark, six_orders):
    orders_df = Marketplace.open(spark, six_orders).orders_enriched(fanout=False)
    assert orders_df.filter("order_id = 'o1'").first()[11:15] == (150, 15, 165, 2)


def test_only_categories_in_lookup_table_are_translated(mart):
    translated_df = mart("products_enriched").select("product_id", "category_english")
    assert_rows(translated_df, [("p1", "bed"), ("p2", None), ("p3", None)])


def test_order_without_items_is_counted_with_null_amounts(mart):
    daily_rows = mart("daily_metrics").collect()
    assert len(daily_rows) == 5
    assert (date(2017, 1, 20), 1, 1, None, None, None, None) in daily_rows


def test_weeks_start_on_monday_across_year_boundary(mart):
    mondays = ["2016-12-26", "2017-01-02", "2017-01-16", "2018-01-29", "2018-02-05"]
    assert [row.week for row in mart("weekly_metrics").collect()] == list(
        map(at, mondays)
    )


EXPECTED_MART_ROWS = {
    "monthly_metrics": [
        (JAN, 3, 3, 3, 682, 341, 620, 62),
        (FEB, 2, 2, 2, 110, 55, 100, 10),
    ],
    "customer_cohorts": [
        ("u1", JAN, at("2017-01-01 12:00"), 2, 704),
        ("u2", JAN, at("2017-01-02"), 1, 22),
        ("u4", JAN, at("2017-01-20"), 1, None),
        ("u5", FEB, FEB, 1, 66),
    ],
    "cohort_activity": [
        (JAN, JAN, 0, 3, 3, 100.0, 0),
        (JAN, FEB, 1, 1, 3, 33.3, 13),
        (FEB, FEB, 0, 1, 1, 100.0, 0),
    ],
    "order_funnel": [
        (JAN, 4, 3, 4, 2, 3, 75.0, 133.3, 50.0, 75.0),
        (FEB, 2, 2, 2, 2, 2, 100.0, 100.0, 100.0, 100.0),
    ],
    "rfm_segments": [
        ("u1", 0, 2, 704, 4, 4, 3, "443", "Loyal Customers"),
        ("u2", 399, 1, 22, 1, 1, 1, "111", "Lost"),
        ("u4", 381, 1, None, 2, 2, 4, "224", "At Risk"),
        ("u5", 4, 1, 66, 3, 3, 2, "332", "Potential Loyalists"),
    ],
    "category_performance": [
        ("bed", 3, 2, 200, 66.67, 220, 6.0, 4.0, 3),
        ("Unknown", 2, 2, 70, 35.0, 77, 4.5, 3.0, 2),
    ],
    "unit_economics": [
        (JAN, "SP", 1, 600, 60, 540, 600, 60, 540, 90.0),
        (JAN, "RJ", 1, 20, 2, 18, 20, 2, 18, 90.0),
        (JAN, "MG", 1, *[None] * 7),
        (FEB, "SP", 1, 40, 4, 36, 40, 4, 36, 90.0),
        (FEB, "MG", 1, 60, 6, 54, 60, 6, 54, 90.0),
    ],
    "satisfaction_metrics": [
        (JAN, 2, 3.0, 1, 0, 1, 0.0, 5.0, 1.0),
        (FEB, 2, 3.5, 1, 1, 0, 50.0, 4.0, 3.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_MART_ROWS)
def test_mart_matches_expected_rows(mart, name):
    assert_rows(mart(name), EXPECTED_MART_ROWS[name])


def test_cohort_month_wrapping_can_be_disabled(spark, six_orders):
    orders_df = Marketplace.open(spark, six_orders).orders(person=True)
    activity_df = cohorts.cohort_activity(orders_df, wrap_months=False)
    assert [row.month_number for row in activity_df.collect()] == [0, 13, 0]


def test_rfm_segments_cover_all_score_combinations(spark):
    scores_df = spark.createDataFrame(
        itertools.product(range(1, 6), repeat=3), "r int, f int, m int"
    )
    labels = scores_df.select(rfm.segment(*map(col, "rfm"))).collect()
    assert Counter(label for (label,) in labels) == {
        "Champions": 8,
        "Loyal Customers": 19,
        "New & Recent": 42,
        "Potential Loyalists": 6,
        "At Risk": 42,
        "Lost": 8,
    }


def test_gmv_without_fanout_reconciles_across_marts(spark, six_orders, target):
    marts = rebuild_marts(
        Marketplace.open(spark, six_orders), Store(spark, target), fanout=False
    )
    gmv_columns = {
        "daily_metrics": "gmv",
        "weekly_metrics": "gmv",
        "monthly_metrics": "gmv",
        "customer_cohorts": "total_spent",
        "rfm_segments": "monetary",
        "category_performance": "total_gmv",
    }
    for name, column in gmv_columns.items():
        assert dict(marts.read(name).dtypes)[column].startswith("decimal")
        assert marts.read(name).agg(F.sum(column)).first()[0] == 297
