"""Cohort marts that group unique customers by the month of their first delivered order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, isnotnull

from martwright.functions.calendar import (
    MONTHS_PER_YEAR,
    start_of_month,
    calendar_months_between,
)
from martwright.functions.ratios import rounded_percent
from martwright.functions.rules import UNIQUE_CUSTOMER_KEY, PURCHASED_AT, is_delivered


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return delivered orders with a non-null unique customer key."""
    return orders.filter(is_delivered() & isnotnull(UNIQUE_CUSTOMER_KEY))


def filter_dated_purchases(orders: DataFrame) -> DataFrame:
    """Return delivered orders with a non-null unique customer key and purchase timestamp."""
    return filter_purchases(orders).filter(isnotnull(PURCHASED_AT))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Compute each unique customer's cohort, first purchase, order count and lifetime spend."""
    first_purchase = F.min(PURCHASED_AT)
    return (
        filter_purchases(orders)
        .groupBy(UNIQUE_CUSTOMER_KEY)
        .agg(
            start_of_month(first_purchase).alias("cohort_month"),
            first_purchase.alias("first_order_date"),
            count("*").alias("total_orders"),
            F.sum("order_total_value").alias("total_spent"),
        )
    )


def cohort_activity(orders: DataFrame, wrap_months: bool = True) -> DataFrame:
    """Build the retention matrix of unique purchasing customers per cohort and month.

    ``month_offset`` is the number of months since the cohort month. ``month_number`` is the label
    used by existing dashboards; it wraps to 0 every 12 months unless ``wrap_months`` is false.
    A cohort's undated orders are grouped into a row with a null ``activity_month``.
    """
    # Each partition of either window has at most one row per month, regardless of order volume.
    customer_months = filter_purchases(orders).select(
        UNIQUE_CUSTOMER_KEY, start_of_month(PURCHASED_AT).alias("activity_month")
    )
    activity_counts = (
        customer_months.distinct()
        .withColumn(
            "cohort_month",
            F.min("activity_month").over(Window.partitionBy(UNIQUE_CUSTOMER_KEY)),
        )
        .filter(isnotnull("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("active_customers"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    with_cohort_size = activity_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    offset = calendar_months_between("cohort_month", "activity_month")
    return with_cohort_size.select(
        "cohort_month",
        "activity_month",
        (offset % MONTHS_PER_YEAR if wrap_months else offset).alias("month_number"),
        "active_customers",
        "cohort_size",
        rounded_percent("active_customers", "cohort_size").alias("retention_pct"),
        offset.alias("month_offset"),
    ).orderBy("cohort_month", asc_nulls_last("activity_month"))
