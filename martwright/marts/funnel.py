"""The monthly order funnel. Stages are counted independently, so a rate can exceed 100%."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, count_if, isnotnull, lit

from martwright.functions.calendar import start_of_month
from martwright.functions.ratios import rounded_percent
from martwright.functions.rules import (
    DELIVERED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    is_unfulfillable,
    is_delivered,
)

# Maps each conversion rate to its (numerator, denominator) stages.
RATES = {
    "approval_rate": ("orders_approved", "orders_created"),
    "shipping_rate": ("orders_shipped", "orders_approved"),
    "delivery_rate": ("orders_delivered", "orders_shipped"),
    "completion_rate": ("orders_completed", "orders_created"),
}


def stages() -> dict[str, Column]:
    """Return the predicate for counting an order in each funnel stage."""
    return {
        "orders_created": lit(True),
        "orders_approved": ~is_unfulfillable(),
        "orders_shipped": isnotnull(SHIPPED_AT),
        "orders_delivered": isnotnull(DELIVERED_AT),
        "orders_completed": is_delivered(),
    }


def with_rates(stage_counts: DataFrame) -> DataFrame:
    """Add conversion rates as percentages rounded to one decimal place."""
    return stage_counts.withColumns(
        {name: rounded_percent(*pair) for name, pair in RATES.items()}
    )


def order_funnel(orders: DataFrame) -> DataFrame:
    """Compute stage counts and conversion rates per purchase month, over orders of any status."""
    counts = orders.groupBy(start_of_month(PURCHASED_AT).alias("month")).agg(
        *(count_if(predicate).alias(stage) for stage, predicate in stages().items())
    )
    return with_rates(counts).orderBy(asc_nulls_last("month"))
