"""Sketch-based jobs. Reusable summaries are written to the warehouse's ``summaries`` layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright import layers
from martwright.marts.marketplace import Marketplace
from martwright.marts.products import sold
from martwright.marts.rfm import rfm_measures
from martwright.operators.frames import decimals_as_doubles
from martwright.reports import estimates
from martwright.sources.scratch import keeps_only_result
from martwright.sources.store import open_layer


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and merge them to estimate distinct buyers per period."""
    sketches = estimates.daily_buyer_sketches(
        Marketplace.open(spark, source).orders(person=True)
    )
    stored = open_layer(spark, target, layers.SUMMARIES).replace(
        "daily_buyer_sketches", sketches
    )
    return estimates.approx_active_customers(stored)


@keeps_only_result
def approx_rfm_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write approximate quintile cutoffs and score every customer against them."""
    measures = rfm_measures(
        Marketplace.open(spark, source).orders(person=True, amounts="reported")
    )
    summaries = open_layer(spark, target, layers.SUMMARIES)
    cutoffs = summaries.replace("rfm_cutoffs", estimates.rfm_cutoffs(measures))
    return decimals_as_doubles(estimates.approx_rfm_scores(measures, cutoffs))


def approx_delivery_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per month and state."""
    orders = Marketplace.open(spark, source).orders(state=True, delivery=True)
    return estimates.approx_delivery_percentiles(orders)


def approx_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Find the products with at least 1% of a month's units."""
    return estimates.approx_best_sellers(Marketplace.open(spark, source).sold_units())


@keeps_only_result
def approx_category_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate buyer overlap for each category pair to size cross-sell audiences."""
    market = Marketplace.open(spark, source)
    baskets = sold(market.category_baskets(), market.orders(person=True))
    return estimates.approx_category_overlap(baskets)
