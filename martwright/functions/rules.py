"""Business rules shared by marts, reports, live tables and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from martwright.functions.calendar import SECONDS_PER_DAY, seconds_between
from martwright.functions.ratios import ratio
from martwright.schema import SCORE_RANGE

# A customer_id is an account, usually new for each order; one person may have many.
UNIQUE_CUSTOMER_KEY = "customer_unique_id"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Order statuses used by the business rules. Matching is exact, including case and whitespace.
DELIVERED = "delivered"
UNFULFILLABLE_STATUSES = ("canceled", "unavailable")

# Fallback for products without a translated category.
UNKNOWN_CATEGORY = "Unknown"

# The neutral review score, between detractors and promoters.
PASSIVE_SCORE = 3


def is_delivered() -> Column:
    return col("order_status") == DELIVERED


def is_unfulfillable() -> Column:
    """Check whether the order will not be fulfilled. Returns null if its status is null."""
    return col("order_status").isin(*UNFULFILLABLE_STATUSES)


def is_on_time() -> Column:
    """Check whether the exact delivery time is within the estimate. False if either is null."""
    within_estimate = col("delivery_days_actual") <= col("delivery_days_estimated")
    return coalesce(within_estimate, lit(False))


def arrived_late() -> Column:
    """Check whether delivery was after the estimated time. Null if either timestamp is null."""
    return col(DELIVERED_AT) > col(ESTIMATED_DELIVERY_AT)


def has_valid_score() -> Column:
    return col("review_score").between(*SCORE_RANGE)


def is_promoter() -> Column:
    return col("review_score").between(PASSIVE_SCORE + 1, SCORE_RANGE[1])


def is_passive() -> Column:
    return col("review_score") == PASSIVE_SCORE


def is_detractor() -> Column:
    return col("review_score").between(SCORE_RANGE[0], PASSIVE_SCORE - 1)


def line_total() -> Column:
    """Return an item's contribution to GMV: price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def delivery_seconds() -> Column:
    return seconds_between(PURCHASED_AT, DELIVERED_AT)


def mean_delivery_days() -> Column:
    """Aggregate: the mean number of days from purchase to delivery, using an exact sum."""
    seconds = delivery_seconds()
    return ratio(F.sum(seconds), count(seconds) * SECONDS_PER_DAY)
