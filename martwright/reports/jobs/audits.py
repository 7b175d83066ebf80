"""Audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.marketplace import Marketplace
from martwright.operators.frames import decimals_as_doubles
from martwright.reports import audits
from martwright.schema import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, SELLERS
from martwright.sources.scratch import keeps_only_result


def gmv_inflation_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure monthly GMV inflation caused by join fan-out on payments and reviews."""
    market = Marketplace.open(spark, source)
    orders = market.with_fanout(market.orders(amounts="true"))
    return decimals_as_doubles(audits.gmv_inflation_audit(orders))


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """List orders whose payment and item totals differ, and orphan records with no order."""
    market = Marketplace.open(spark, source)
    findings = audits.payment_reconciliation(
        market.table(ORDERS, "order_status"),
        market.table(ITEMS),
        market.table(PAYMENTS),
    )
    return decimals_as_doubles(findings)


def order_timeline_audit(spark: SparkSession, source: str) -> DataFrame:
    """List orders whose timestamps are inconsistent with each other or with the order status."""
    return audits.order_timeline_audit(Marketplace.open(spark, source).table(ORDERS))


@keeps_only_result
def address_audit(spark: SparkSession, source: str) -> DataFrame:
    """List misspelt zip prefixes, cities and states, which split groups and break geocoding."""
    market = Marketplace.open(spark, source)
    return audits.address_audit(market.table(CUSTOMERS), market.table(SELLERS))
