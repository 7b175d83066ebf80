"""Tests that sketches and random samples stay within their stated error bounds."""

import bisect
import itertools
import math
from collections import Counter, defaultdict

import pytest

from martwright import open_layer
from martwright.marts.rfm import MEASURES, SCORES
from martwright.reports import campaigns, estimates
from martwright.reports.jobs import estimates as jobs
from martwright.reports.jobs.campaigns import campaign_holdout
from tests.support import assert_rows, parametrize_deliveries, query

on_all_deliveries = parametrize_deliveries("large_sample", "messy", "empty")


@on_all_deliveries
def test_approx_active_customers_within_error_bounds(spark, source):
    exact = query(
        source,
        "numbered_purchases",
        """SELECT grain, min(coalesce(start, day)), count(*), count(DISTINCT customer_unique_id)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
                        unnest([day, date_trunc('week', day)::DATE, month::DATE, NULL]) AS start
                 FROM t WHERE day IS NOT NULL)
           GROUP BY grain, start""",
    )
    approx = {
        row[:3]: row[3] for row in jobs.approx_active_customers(spark, source).collect()
    }
    assert approx.keys() == {row[:3] for row in exact}
    for row in exact:
        assert abs(approx[row[:3]] - row[3]) <= 0.05 * row[3] + 1


@on_all_deliveries
def test_approx_delivery_percentiles_within_error_bounds(spark, source):
    exact = query(
        source,
        "delivered_orders",
        """SELECT month, customer_state, count(*), list_sort(list(delivery_days_actual))
           FROM t WHERE delivery_days_actual IS NOT NULL GROUP BY ALL""",
    )
    approx = {
        row[:3]: row[3:]
        for row in jobs.approx_delivery_percentiles(spark, source).collect()
    }
    assert approx.keys() == {row[:3] for row in exact}
    for month, state, n, days in exact:
        for quantile, estimate in zip((0.5, 0.9, 0.99), approx[month, state, n]):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert days[min_rank - 1] <= estimate <= days[max_rank - 1]


@on_all_deliveries
def test_approx_rfm_scores_within_error_bounds(spark, source, target):
    scored = jobs.approx_rfm_scores(spark, source, target).collect()
    assert_rows(
        [row[:4] for row in scored], [row[:4] for row in query(source, "rfm_segments")]
    )
    for measure_col, score_col, sign in zip(MEASURES, SCORES, (-1, 1, 1)):
        assert all(
            (row[measure_col] is None) == (row[score_col] is None) for row in scored
        )
        ranked = sorted(
            (sign * row[measure_col], row[score_col])
            for row in scored
            if row[score_col]
        )
        values = [value for value, _ in ranked]
        scores = [score for _, score in ranked]
        assert scores == sorted(scores)
        assert len(set(ranked)) == len(set(values))
        for value, score in set(ranked):
            pct_rank = bisect.bisect_left(values, value) / len(values)
            tolerance = 0.01 + 1 / len(values)
            assert (
                math.floor(5 * (pct_rank - tolerance))
                <= score - 1
                <= math.floor(5 * (pct_rank + tolerance))
            )
    if scored:
        cutoffs = open_layer(spark, target, "summaries").read("rfm_cutoffs").first()
        assert list(map(len, cutoffs)) == [4, 4, 4]


def assert_best_sellers(approx, exact):
    approx = {row[:3]: row[3] for row in approx}
    for *key, units in exact:
        total = key[2]
        estimate = approx.pop(tuple(key), None)
        if estimate is None:
            assert units < 0.01 * total
        else:
            assert units >= 0.005 * total
            assert abs(estimate - units) <= 0.005 * total
    assert not approx


@on_all_deliveries
def test_approx_best_sellers_within_error_bounds(spark, source):
    exact = query(
        source,
        "delivered_orders",
        """SELECT month, product_id, sum(count(*)) OVER (PARTITION BY month), count(*)
           FROM t JOIN (
               SELECT order_id, min(product_id) AS product_id FROM order_items_stg
               WHERE order_item_id IS NOT NULL GROUP BY order_id, order_item_id
           ) USING (order_id)
           WHERE month IS NOT NULL AND product_id IS NOT NULL GROUP BY month, product_id""",
    )
    assert_best_sellers(jobs.approx_best_sellers(spark, source).collect(), exact)


def test_approx_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    units_df = spark.range(400_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' AS order_purchase_timestamp",
        "if(id % 100 = 0, 'in', if(id % 202 = 1, 'out', string(id))) AS product_id",
    )
    (best_seller,) = estimates.approx_best_sellers(units_df).collect()
    assert best_seller.product_id == "in"
    assert best_seller.units_estimate == pytest.approx(4000, abs=400)


def assert_overlaps(approx, buyers):
    approx = {row[:2]: row[2:] for row in approx.collect()}
    assert sorted(approx) == list(itertools.combinations(sorted(buyers), 2))
    for (a, b), (approx_union, approx_intersection) in approx.items():
        exact_union = len(buyers[a] | buyers[b])
        assert abs(approx_union - exact_union) <= 0.1 * exact_union + 1
        assert (
            abs(approx_intersection - len(buyers[a] & buyers[b]))
            <= 0.04 * exact_union + 1
        )
        assert 0 <= approx_intersection <= approx_union


@on_all_deliveries
def test_approx_category_overlap_within_error_bounds(spark, source):
    buyers = defaultdict(set)
    buyers_sql = "SELECT category, customer_unique_id FROM t WHERE customer_unique_id IS NOT NULL"
    for category, customer in query(source, "sold_lines", buyers_sql):
        buyers[category].add(customer)
    assert_overlaps(jobs.approx_category_overlap(spark, source), buyers)


def test_approx_category_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    baskets_df = spark.range(600_000).selectExpr(
        "string(id) AS customer_unique_id",
        "filter(array('1', '2', '3'), n -> id % n = 0) AS basket",
    )
    buyers = {str(step): set(range(0, 600_000, step)) for step in (1, 2, 3)}
    assert_overlaps(estimates.approx_category_overlap(baskets_df), buyers)


@on_all_deliveries
def test_holdout_is_deterministic_and_balanced_across_segments_and_scores(
    spark, source
):
    segments_sql = "SELECT customer_unique_id, segment, r_score, m_score FROM t"
    customers = query(source, "rfm_segments", segments_sql)
    assignments_df = campaign_holdout(spark, source)
    assert_rows(assignments_df.drop("arm"), [row[:2] for row in customers])
    assert_rows(
        campaigns.campaign_holdout(assignments_df.repartition(5)),
        assignments_df.collect(),
    )

    arms = dict(assignments_df.drop("segment").collect())
    for column in (1, 2, 3):
        control_counts = Counter(
            row[column] for row in customers if arms[row[0]] == "control"
        )
        for group, size in Counter(row[column] for row in customers).items():
            assert abs(control_counts[group] - size / 10) <= 1.5 * math.sqrt(size) + 1
