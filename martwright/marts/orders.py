"""The denormalized orders table that most other marts are built from.

**Reported and true amounts.** Joining an order's items to its payments and reviews before summing
causes join fan-out: each item is counted once per payment and review combination. Existing
marketplace reports were computed that way, so the marts reproduce these *reported* amounts by
default to stay comparable. Pass ``fanout=False`` for *true* amounts, which count each item once.

In both modes, each child table is aggregated to one row per order before the join, and any fan-out
is applied as a multiplier. All inputs must be unique on their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from martwright.functions.calendar import days_between
from martwright.functions.rules import (
    DELIVERED_AT,
    UNIQUE_CUSTOMER_KEY,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    has_valid_score,
    line_total,
)
from martwright.operators.joins import lookup_join

AMOUNT_COLUMNS = ("order_value", "freight_value", "order_total_value", "items_count")

COLUMNS = (
    "order_id",
    "customer_id",
    UNIQUE_CUSTOMER_KEY,
    "customer_city",
    "customer_state",
    "order_status",
    PURCHASED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    "delivery_days_actual",
    "delivery_days_estimated",
    *AMOUNT_COLUMNS,
    "payment_type",
    "payment_installments",
    "review_score",
    "review_date",
)


def orders_enriched(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    fanout: bool = True,
) -> DataFrame:
    """Build one row per order (any status) with customer, delivery, amounts, payment and review."""
    enriched = with_reviews(
        with_payments(with_item_totals(orders, items), payments), reviews
    )
    if fanout:
        enriched = with_reported_amounts(enriched.withColumn("fanout", _fanout()))
    # Join customers last so that all earlier joins share the order_id partitioning.
    return with_customer(with_delivery_days(enriched), customers).select(*COLUMNS)


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer columns, which are null for an unmatched ``customer_id``."""
    return lookup_join(orders, customers, "customer_id")


def with_delivery_days(orders: DataFrame) -> DataFrame:
    """Add the fractional days from purchase to actual and estimated delivery."""
    return orders.withColumns(
        {
            "delivery_days_actual": days_between(PURCHASED_AT, DELIVERED_AT),
            "delivery_days_estimated": days_between(
                PURCHASED_AT, ESTIMATED_DELIVERY_AT
            ),
        }
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Compute the true amounts for each order that has items."""
    return items.groupBy("order_id").agg(
        F.sum("price").alias("order_value"),
        F.sum("freight_value").alias("freight_value"),
        F.sum(line_total()).alias("order_total_value"),
        count("*").alias("items_count"),
    )


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add the true amounts. An order without items has null sums and a count of 0."""
    joined = orders.join(item_totals(items), "order_id", "left")
    return joined.withColumn("items_count", zeroifnull("items_count"))


def with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``payment_rows`` and the maximum payment type and installments, taken independently."""
    summary = payments.groupBy("order_id").agg(
        count("*").alias("payment_rows"),
        F.max("payment_type").alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
    )
    return orders.join(summary, "order_id", "left")


def with_reviews(
    orders: DataFrame, reviews: DataFrame, dated: bool = True
) -> DataFrame:
    """Add ``review_rows``, the highest valid score and, if ``dated``, the latest review date."""
    agg_exprs = [
        count("*").alias("review_rows"),
        F.max(when(has_valid_score(), col("review_score"))).alias("review_score"),
    ]
    if dated:
        agg_exprs.append(F.max("review_creation_date").alias("review_date"))
    return orders.join(reviews.groupBy("order_id").agg(*agg_exprs), "order_id", "left")


def with_fanout(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add the ``fanout`` factor. Only the few factors above 1 are joined; the rest default to 1."""
    child_rows = payments.selectExpr("order_id", "1 AS payment_rows").unionByName(
        reviews.selectExpr("order_id", "1 AS review_rows"), allowMissingColumns=True
    )
    fanout_factors = (
        child_rows.groupBy("order_id")
        .agg(*(F.sum(name).alias(name) for name in ("payment_rows", "review_rows")))
        .select("order_id", _fanout().alias("fanout"))
        .filter("fanout > 1")
    )
    return orders.join(fanout_factors, "order_id", "left").fillna(1, "fanout")


def with_reported_amounts(orders: DataFrame) -> DataFrame:
    """Convert true amounts to reported amounts by multiplying by the ``fanout`` column."""
    return orders.withColumns(
        {name: col(name) * col("fanout") for name in AMOUNT_COLUMNS}
    )


def _fanout() -> Column:
    """Return the number of times each item is counted in an order's reported amounts."""
    return coalesce("payment_rows", lit(1)) * coalesce("review_rows", lit(1))
