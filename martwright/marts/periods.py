"""Daily, weekly and monthly sales metrics.

All three marts aggregate delivered orders by purchase timestamp. Periods with no such orders are
omitted, and orders with a null timestamp are grouped into a single row that sorts last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_distinct

from martwright.functions.calendar import to_day, start_of_month, start_of_week
from martwright.functions.ratios import mean
from martwright.functions.rules import UNIQUE_CUSTOMER_KEY, PURCHASED_AT, is_delivered

_VOLUME_MEASURES = ("orders", "active_customers")
_VALUE_MEASURES = ("gmv", "avg_order_value")
_REVENUE_MEASURES = ("revenue", "freight_revenue")


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Compute daily orders, active accounts, GMV, average order value and revenue breakdown."""
    return _aggregate_by_period(
        orders,
        "date",
        to_day(PURCHASED_AT),
        _VOLUME_MEASURES + _VALUE_MEASURES + _REVENUE_MEASURES,
    )


def weekly_metrics(orders: DataFrame) -> DataFrame:
    """Compute orders, active accounts, GMV and average order value per week (starting Monday)."""
    return _aggregate_by_period(
        orders, "week", start_of_week(PURCHASED_AT), _VOLUME_MEASURES + _VALUE_MEASURES
    )


def monthly_metrics(orders: DataFrame) -> DataFrame:
    """Compute the :func:`daily_metrics` measures per month, plus the unique customer count."""
    measures = (
        *_VOLUME_MEASURES,
        "unique_customers",
        *_VALUE_MEASURES,
        *_REVENUE_MEASURES,
    )
    return _aggregate_by_period(orders, "month", start_of_month(PURCHASED_AT), measures)


def _aggregate_by_period(
    orders: DataFrame, period_name: str, period: Column, measures: Sequence[str]
) -> DataFrame:
    agg_exprs = {
        "orders": count("*"),
        "active_customers": count_distinct("customer_id"),
        "unique_customers": count_distinct(UNIQUE_CUSTOMER_KEY),
        "gmv": F.sum("order_total_value"),
        # Orders without items are counted above, but their null value is excluded from the average.
        "avg_order_value": mean("order_total_value"),
        "revenue": F.sum("order_value"),
        "freight_revenue": F.sum("freight_value"),
    }
    return (
        orders.filter(is_delivered())
        .groupBy(period.alias(period_name))
        .agg(*(agg_exprs[measure].alias(measure) for measure in measures))
        .orderBy(asc_nulls_last(period_name))
    )
