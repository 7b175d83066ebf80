"""Fulfilment and customer satisfaction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.funnel import order_funnel
from martwright.marts.marketplace import Marketplace
from martwright.marts.products import sold
from martwright.reports import fulfilment
from martwright.schema import ORDERS


def funnel_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report the order funnel for the full period, with the drop-off at each stage."""
    return fulfilment.funnel_summary(
        order_funnel(Marketplace.open(spark, source).table(ORDERS))
    )


def delivery_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Report mean freight, its share of order value, the on-time rate and mean delivery time."""
    orders = Marketplace.open(spark, source).orders(delivery=True, amounts="reported")
    return fulfilment.delivery_kpis(orders)


def rating_by_delivery_time(spark: SparkSession, source: str) -> DataFrame:
    """Report review scores by delivery time."""
    orders = Marketplace.open(spark, source).orders(delivery=True, score=True)
    return fulfilment.rating_by_delivery_time(orders)


def rating_delay_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress review score on delivery time in weeks, overall and per state."""
    orders = Marketplace.open(spark, source).orders(
        state=True, delivery=True, score=True
    )
    return fulfilment.rating_delay_regression(orders)


def express_delivery_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Find the high-priced categories whose ratings are most affected by slow delivery."""
    market = Marketplace.open(spark, source)
    totals = sold(
        market.category_totals(prices=True), market.orders(delivery=True, score=True)
    )
    return fulfilment.express_delivery_candidates(totals)


def open_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count open and overdue orders by day and customer state."""
    orders = Marketplace.open(spark, source).orders(state=True, delivery=True)
    return fulfilment.open_order_backlog(orders)
