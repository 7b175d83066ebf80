"""Customer lifecycle jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.cohorts import cohort_activity
from martwright.marts.marketplace import Marketplace
from martwright.operators.frames import decimals_as_doubles
from martwright.reports import customers
from martwright.sources.scratch import keeps_only_result


def repeat_rate(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of customers who ordered more than once."""
    orders = Marketplace.open(spark, source).orders(person=True)
    return customers.repeat_rate(customers.order_counts(orders))


def order_count_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Report the distribution of order counts per customer."""
    orders = Marketplace.open(spark, source).orders(person=True)
    return customers.order_count_distribution(customers.order_counts(orders))


def retention_curve(spark: SparkSession, source: str) -> DataFrame:
    """Report retention by months since the first purchase, pooled over all cohorts."""
    orders = Marketplace.open(spark, source).orders(person=True)
    return customers.retention_curve(cohort_activity(orders))


@keeps_only_result
def rfm_segment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report each segment's customer share, revenue share and mean lifetime value."""
    segments = Marketplace.open(spark, source).rfm_segments()
    return decimals_as_doubles(customers.rfm_segment_summary(segments))


@keeps_only_result
def rfm_segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Report customer transitions between RFM segments over the last 90 days."""
    orders = Marketplace.open(spark, source).orders(person=True, amounts="reported")
    return decimals_as_doubles(customers.rfm_segment_migration(orders))


def first_purchase_category(
    spark: SparkSession, source: str, *, min_customers: int = 1
) -> DataFrame:
    """Report repeat purchase metrics by first-order category."""
    market = Marketplace.open(spark, source)
    orders = market.orders(person=True, amounts="reported")
    return customers.first_purchase_category(
        orders, market.category_baskets(), min_customers
    )


@keeps_only_result
def first_order_experience(spark: SparkSession, source: str) -> DataFrame:
    """Report the 180-day repeat rate by the first order's late-delivery flag and review score."""
    orders = Marketplace.open(spark, source).orders(
        person=True, delivery=True, score=True
    )
    return customers.first_order_experience(orders)


def next_order_categories(spark: SparkSession, source: str) -> DataFrame:
    """Report category transitions between first and second orders, for welcome emails."""
    market = Marketplace.open(spark, source)
    return customers.next_order_categories(
        market.orders(person=True), market.category_baskets()
    )


def cohort_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Report cumulative true GMV per acquired customer for each cohort."""
    orders = Marketplace.open(spark, source).orders(person=True, amounts="true")
    return decimals_as_doubles(customers.cohort_lifetime_value(orders))


def new_and_returning_gmv(spark: SparkSession, source: str) -> DataFrame:
    """Split each month's buyers and true GMV into new, retained and reactivated customers."""
    orders = Marketplace.open(spark, source).orders(person=True, amounts="true")
    return decimals_as_doubles(customers.new_and_returning_gmv(orders))


def repurchase_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the survival curve of time until a customer's second order."""
    return customers.repurchase_survival(
        Marketplace.open(spark, source).orders(person=True)
    )
