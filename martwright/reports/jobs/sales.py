"""Sales jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright import layers
from martwright.marts.marketplace import Marketplace
from martwright.marts.periods import daily_metrics
from martwright.marts.products import category_performance, sold
from martwright.operators.frames import decimals_as_doubles
from martwright.reports import sales
from martwright.schema import ITEMS, PAYMENTS, SELLERS
from martwright.sources.scratch import keeps_only_result
from martwright.sources.store import open_layer


def top_categories(spark: SparkSession, source: str, *, k: int = 3) -> DataFrame:
    """Report the top ``k`` categories by orders, revenue, item price and rating."""
    market = Marketplace.open(spark, source)
    totals = market.category_totals(prices=True)
    orders = market.orders(score=True)
    performance = category_performance(totals, orders, list(sales.CATEGORY_RANKINGS))
    return sales.top_categories(performance, k=k)


def sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report daily sales with moving averages, a running total and the year-over-year ratio."""
    orders = Marketplace.open(spark, source).orders(amounts="reported")
    return decimals_as_doubles(sales.sales_trend(daily_metrics(orders)))


def category_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report each category's monthly sales, market share, rank and growth."""
    market = Marketplace.open(spark, source)
    totals = sold(market.category_totals(prices=True), market.orders())
    return decimals_as_doubles(sales.category_sales_trend(totals))


@keeps_only_result
def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    line_items = Marketplace.open(spark, source).sold_lines(prices=True)
    return decimals_as_doubles(sales.product_abc_classes(line_items))


def sales_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write sales by month, state and category with all subtotals, for dashboard filters."""
    market = Marketplace.open(spark, source)
    cube = sales.sales_cube(
        sold(market.category_totals(prices=True), market.orders(state=True))
    )
    analytics = open_layer(spark, target, layers.ANALYTICS)
    return decimals_as_doubles(analytics.replace("sales_cube", cube))


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report each seller's sales, late handover rate, on-time delivery rate and review score."""
    market = Marketplace.open(spark, source)
    items = market.table(ITEMS, "seller_id", "shipping_limit_date", "price")
    orders = market.orders(timeline=True, score=True)
    return decimals_as_doubles(
        sales.seller_scorecard(market.table(SELLERS), items, orders)
    )


def payment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report payments for delivered orders by month and payment type."""
    market = Marketplace.open(spark, source)
    return decimals_as_doubles(
        sales.payment_mix(market.table(PAYMENTS), market.orders())
    )
