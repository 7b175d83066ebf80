"""Jobs that each rebuild a single mart directly from source data.

Each job overwrites its table in the warehouse's ``analytics`` layer. Monetary columns are stored as
exact decimals and cast to doubles in the returned DataFrame. To rebuild all twelve marts,
``build_marts`` is cheaper than running the jobs separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright import layers
from martwright.marts import cohorts, funnel, operations, periods, products
from martwright.marts.marketplace import Marketplace
from martwright.operators.frames import decimals_as_doubles
from martwright.schema import ORDERS
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import open_layer


def orders_enriched(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one wide row per order: customer, delivery, reported amounts, payment and review."""
    return _publish(
        "orders_enriched", Marketplace.open(spark, source).orders_enriched(), target
    )


def orders_enriched_true_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the enriched orders table with each item counted exactly once."""
    orders = Marketplace.open(spark, source).orders_enriched(fanout=False)
    return _publish("orders_enriched_true_totals", orders, target)


def products_enriched(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all products with their English category names."""
    enriched_products = Marketplace.open(spark, source).products_enriched()
    return _publish("products_enriched", enriched_products, target)


def daily_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write daily order counts, active accounts, GMV and average order value."""
    orders = Marketplace.open(spark, source).orders(amounts="reported")
    return _publish("daily_metrics", periods.daily_metrics(orders), target)


def weekly_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write weekly order counts, active accounts, GMV and average order value."""
    orders = Marketplace.open(spark, source).orders(amounts="reported")
    return _publish("weekly_metrics", periods.weekly_metrics(orders), target)


def monthly_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write monthly order, account and unique customer counts, GMV and average order value."""
    orders = Marketplace.open(spark, source).orders(person=True, amounts="reported")
    return _publish("monthly_metrics", periods.monthly_metrics(orders), target)


def customer_cohorts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each unique customer's cohort, order count and lifetime spend."""
    orders = Marketplace.open(spark, source).orders(person=True, amounts="reported")
    return _publish("customer_cohorts", cohorts.customer_cohorts(orders), target)


def cohort_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    wrap_months: bool = True,
) -> DataFrame:
    """Write the number of unique purchasing customers per cohort and month."""
    orders = Marketplace.open(spark, source).orders(person=True)
    return _publish(
        "cohort_activity", cohorts.cohort_activity(orders, wrap_months), target
    )


def order_funnel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the monthly funnel from created to completed orders."""
    orders = Marketplace.open(spark, source).table(ORDERS)
    return _publish("order_funnel", funnel.order_funnel(orders), target)


@scratch_scope()
def rfm_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each unique customer's recency, frequency and monetary quintiles and segment."""
    return _publish(
        "rfm_segments", Marketplace.open(spark, source).rfm_segments(), target
    )


def category_performance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write sales, delivery time and rating per product category."""
    marketplace = Marketplace.open(spark, source)
    orders = marketplace.orders(person=True, delivery=True, score=True)
    mart = products.category_performance(
        marketplace.category_totals(prices=True), orders
    )
    return _publish("category_performance", mart, target)


def unit_economics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write revenue, delivery cost and margin per month and customer state."""
    orders = Marketplace.open(spark, source).orders(state=True, amounts="reported")
    return _publish("unit_economics", operations.unit_economics(orders), target)


def satisfaction_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write monthly ratings, net promoter score, and on-time versus delayed ratings."""
    orders = Marketplace.open(spark, source).orders(delivery=True, score=True)
    return _publish(
        "satisfaction_metrics", operations.satisfaction_metrics(orders), target
    )


def _publish(name: str, mart: DataFrame, target: str | None) -> DataFrame:
    analytics = open_layer(mart.sparkSession, target, layers.ANALYTICS)
    return decimals_as_doubles(analytics.replace(name, mart))
