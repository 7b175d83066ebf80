"""Campaign jobs. Customer lists are written to the warehouse's ``campaigns`` layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright import layers
from martwright.functions.rules import UNIQUE_CUSTOMER_KEY
from martwright.marts.marketplace import Marketplace
from martwright.marts.products import sold
from martwright.operators.dedup import deduplicate
from martwright.operators.frames import decimals_as_doubles
from martwright.operators.joins import lookup_join
from martwright.reports import campaigns
from martwright.schema import CAMPAIGN_SENDS, CUSTOMERS, FOLLOWUP_ORDERS
from martwright.sources.scratch import keeps_only_result, scratch_scope
from martwright.sources.staging import read_staged
from martwright.sources.store import open_layer


@scratch_scope()
def winback_audience(
    spark: SparkSession, source: str, target: str | None = None, *, min_days: int = 60
) -> DataFrame:
    """Write the At Risk customers who have been inactive for ``min_days`` (60 by default)."""
    audience = campaigns.winback_audience(
        Marketplace.open(spark, source).rfm_segments(), min_days
    )
    stored = open_layer(spark, target, layers.CAMPAIGNS).replace(
        "winback_audience", audience
    )
    return decimals_as_doubles(stored)


@scratch_scope()
def winback_offers(
    spark: SparkSession, source: str, target: str | None = None, *, min_days: int = 60
) -> DataFrame:
    """Write three promo-code categories for each customer in the win-back audience."""
    market = Marketplace.open(spark, source)
    audience = campaigns.winback_audience(market.rfm_segments(), min_days)
    purchases = sold(market.category_totals(), market.orders(person=True))
    offers = campaigns.winback_offers(audience, purchases)
    return open_layer(spark, target, layers.CAMPAIGNS).replace("winback_offers", offers)


@scratch_scope()
def campaign_holdout(
    spark: SparkSession, source: str, target: str | None = None, *, seed: int = 42
) -> DataFrame:
    """Write a reproducible 10% control group for measuring campaign lift."""
    arms = campaigns.campaign_holdout(
        Marketplace.open(spark, source).rfm_segments(), seed=seed
    )
    return open_layer(spark, target, layers.CAMPAIGNS).replace("campaign_holdout", arms)


@keeps_only_result
def campaign_effect(
    spark: SparkSession,
    source: str,
    *,
    within_days: int = 30,
    results: str | None = None,
) -> DataFrame:
    """Compare each campaign's treatment and control arms on follow-up orders and spend.

    ``results`` is the directory containing the sends and follow-up orders. Defaults to ``source``.
    """
    market = Marketplace.open(spark, source)
    sends = read_staged(spark, results or source, CAMPAIGN_SENDS)
    followup_orders = read_staged(spark, results or source, FOLLOWUP_ORDERS)
    customer_lookup = market.table(CUSTOMERS, UNIQUE_CUSTOMER_KEY)
    orders = lookup_join(
        deduplicate(followup_orders, FOLLOWUP_ORDERS.key),
        customer_lookup,
        "customer_id",
        "inner",
    )
    return campaigns.campaign_effect(sends, orders, market.rfm_segments(), within_days)


@keeps_only_result
def reactivation_potential(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the revenue from reactivating 10% or 20% of At Risk customers."""
    segments = Marketplace.open(spark, source).rfm_segments()
    return campaigns.reactivation_potential(segments)


@scratch_scope()
def loyalty_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    lapse_days: int = 365,
) -> DataFrame:
    """Write each customer's loyalty points and expiry date, for reminders and cost estimates."""
    orders = Marketplace.open(spark, source).orders(person=True, amounts="true")
    balances = campaigns.loyalty_balances(orders, lapse_days)
    return open_layer(spark, target, layers.CAMPAIGNS).replace(
        "loyalty_balances", balances
    )
