"""Tests for the reports against hand-computed results, mostly for boundary cases."""

import pytest

from martwright.reports.jobs import (
    audits,
    baskets,
    campaigns,
    customers,
    fulfilment,
    sales,
)
from martwright.schema import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from tests.support import assert_rows, at, write_delivery


@pytest.fixture
def shop(tmp_path):
    """Return a factory that writes a source dataset from order tuples.

    Each order is (customer, purchased_at, [(product, price)], delivered_at, score); the last two
    fields are optional. A product's category is the first letter of its name.
    """

    def build_source(*orders):
        rows = {
            table: []
            for table in (ORDERS, CUSTOMERS, ITEMS, PRODUCTS, CATEGORIES, REVIEWS)
        }
        for i, order in enumerate(orders):
            key, (customer, purchased_at, items, delivered_at, score) = (
                f"o{i}",
                (*order, None, None)[:5],
            )
            rows[ORDERS].append(
                (key, key, "delivered", purchased_at, None, None, delivered_at)
            )
            rows[CUSTOMERS].append((key, customer))
            rows[REVIEWS].append((key, key, score))
            for position, (product, price) in enumerate(items):
                rows[ITEMS].append((key, position, product, "s", None, price, 0))
                rows[PRODUCTS].append((product, product[0]))
                rows[CATEGORIES].append((product[0], product[0]))
        return write_delivery(tmp_path / "shop", rows)

    return build_source


def test_retention_curve_includes_inactive_cohorts(spark, six_orders):
    curve_df = customers.retention_curve(spark, six_orders)
    inactive_periods = [(offset, 1, 3, 0, 0.0) for offset in range(1, 13)]
    assert_rows(
        curve_df, [(0, 2, 4, 4, 100.0), *inactive_periods, (13, 1, 3, 1, 100 / 3)]
    )


def test_recent_buyers_are_censored_without_lowering_survival(spark, shop):
    days = {"a": [1, 1], "b": [1, 6, 11], "c": [9], "d": [1]}
    source = shop(
        *((buyer, f"2024-01-{day:02}", []) for buyer in days for day in days[buyer])
    )
    expected = [
        (0, 4, 1, 0, 0.75),
        (2, 3, 0, 1, 0.75),
        (5, 2, 1, 0, 0.375),
        (10, 1, 0, 1, 0.375),
    ]
    assert_rows(customers.repurchase_survival(spark, source), expected)


def test_abc_classes_change_at_cumulative_share_thresholds(spark, shop):
    source = shop(
        ("u", "2024-01-01", [("a1", 0.8), ("b1", 0.15), ("a2", 0.05), ("b2", 0)])
    )
    expected = [
        ("a1", "a", 1, 0.8, 1, 1, 80.0, "A"),
        ("b1", "b", 1, 0.15, 2, 1, 95.0, "B"),
        ("a2", "a", 1, 0.05, 3, 2, 100.0, "C"),
    ]
    assert_rows(sales.product_abc_classes(spark, source), expected)


def test_express_candidate_score_gap_threshold_is_inclusive(spark, shop):
    # The means are 13/6 and 5/3, whose difference falls just short of 0.5 in floating point.
    scores = {"2024-01-15": [2, 2, 2, 2, 2, 3], "2024-01-15 00:00:01": [2, 2, 1]}
    items = [("dear", 10), ("cheap", 1)]
    source = shop(
        *(("u", "2024-01-01", items, day, s) for day in scores for s in scores[day])
    )
    actual = fulfilment.express_delivery_candidates(spark, source).select(
        "category", "candidate"
    )
    assert_rows(actual, [("d", True), ("c", False)])


def test_baskets_count_each_category_once_per_order(spark, shop):
    mixed = [("a1", 1), ("a1", 1), ("a2", 1), ("b1", 1)]
    single = [("a1", 1)]
    source = shop(
        *(("u", "2024-01-01", items) for items in (mixed, mixed, mixed, single))
    )
    assert_rows(
        baskets.category_cross_sell(spark, source),
        [("a", "b", 3, 0.75, 0.75, 1.0, 1.0)],
    )
    expected_itemsets = [("a", 1, 4, 1.0), ("b", 1, 3, 0.75), ("a|b", 2, 3, 0.75)]
    assert_rows(baskets.frequent_category_sets(spark, source), expected_itemsets)


def test_loyalty_points_expire_only_when_inactivity_exceeds_one_year(spark, shop):
    source = shop(
        ("kept", "2022-01-01", [("a", 10.99)]),
        ("kept", "2023-01-01", [("a", -5)]),
        ("lost", "2021-12-31", [("a", 7)]),
        ("lost", "2023-01-01", [("a", 2)]),
        ("gone", "2021-12-31", [("a", 4)]),
    )
    expiry = at("2024-01-01").date()
    expected = [
        ("kept", 10, 0, 10, expiry),
        ("lost", 9, 7, 2, expiry),
        ("gone", 4, 4, 0, None),
    ]
    assert_rows(campaigns.loyalty_balances(spark, source), expected)


def test_backlog_includes_purchase_date_and_excludes_delivery_date(spark, tmp_path):
    orders = [
        (
            "o1",
            None,
            "delivered",
            "2024-01-01 23:00",
            None,
            None,
            "2024-01-03 01:00",
            "2024-01-02",
        ),
        ("o2", None, None, "2024-01-04"),
        ("o3", None, "delivered", "2024-01-05", None, None, "2024-01-05 18:00"),
        ("o4", None, "canceled", "2024-01-09"),
    ]
    backlog_df = fulfilment.open_order_backlog(
        spark, write_delivery(tmp_path, {ORDERS: orders})
    )
    assert_rows(
        backlog_df.selectExpr(
            "day(date)", "open_orders", "overdue_orders", "avg_age_days"
        ),
        [(1, 1, 0, 0.0), (2, 1, 1, 1.0), (4, 1, 0, 0.0), (5, 1, 0, 1.0)],
    )


def test_payment_reconciliation_tolerates_one_cent_difference(spark, tmp_path):
    payments = {"short": 9.98, "nearly": 9.99, "over": 10.01, "too much": 10.02}
    rows = {
        ORDERS: [(order_id,) for order_id in payments],
        ITEMS: [(order_id, 1, None, None, None, 10, None) for order_id in payments],
        PAYMENTS: [
            (order_id, 1, None, None, amount) for order_id, amount in payments.items()
        ],
    }
    findings_df = audits.payment_reconciliation(spark, write_delivery(tmp_path, rows))
    expected = [(-0.02, "underpaid"), (0.02, "overpaid")]
    assert_rows(findings_df.select("difference", "finding"), expected)


def test_address_audit_suggests_most_frequent_spelling_within_state(spark, tmp_path):
    # Synthetic addresses. The third city is the first written with a combining accent (NFD).
    addresses = [
        ("01003", "são vex", "KE"),
        ("01003", "são vex", "KE"),
        ("1003", "sa\u0303o vex", "ke"),
        ("123456", " SAO  VEX ", "KE"),
        ("n/a", "Sao Vex", "VO"),
        (None, None, None),
    ]
    rows = {
        CUSTOMERS: [(f"c{i}", None, *address) for i, address in enumerate(addresses)],
        SELLERS: [("s1", "1003", "são vex", "KE")],
    }
    assert_rows(
        audits.address_audit(spark, write_delivery(tmp_path, rows)),
        [
            ("zip_code_prefix", "1003", "01003", 1, 1),
            ("state", "ke", "KE", 1, 0),
            ("city", "sa\u0303o vex", "são vex", 1, 0),
            ("city", " SAO  VEX ", "são vex", 1, 0),
        ],
    )
