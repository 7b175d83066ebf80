"""Logistics jobs based on states and geographic coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright import layers
from martwright.marts.marketplace import Marketplace
from martwright.marts.operations import unit_economics
from martwright.operators.frames import decimals_as_doubles
from martwright.reports import geography
from martwright.schema import GEOLOCATION, ITEMS, SELLERS
from martwright.sources.scratch import keeps_only_result, scratch_scope
from martwright.sources.store import open_layer


def top_states(spark: SparkSession, source: str, *, k: int = 3) -> DataFrame:
    """Report the customer states with the most delivered orders."""
    orders = Marketplace.open(spark, source).orders(state=True, amounts="reported")
    return decimals_as_doubles(geography.top_states(unit_economics(orders), k))


@scratch_scope()
def zip_centroids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one centroid per zip prefix as a lookup table for customers and sellers."""
    market = Marketplace.open(spark, source)
    with open_layer(spark, target, layers.ANALYTICS).transaction() as txn:
        centroids = txn.replace(
            "zip_centroids", geography.zip_centroids(market.read(GEOLOCATION))
        )
        txn.marks["zip_centroids"] = market.provenance("reported")
    return centroids


@keeps_only_result
def delivery_by_distance(spark: SparkSession, source: str) -> DataFrame:
    """Report freight, delivery time and rating by seller-to-customer distance."""
    market = Marketplace.open(spark, source)
    centroids = geography.load_zip_centroids(market)
    orders = market.orders(address=True, delivery=True, score=True)
    items = market.table(ITEMS)
    sellers = market.table(SELLERS)
    return geography.delivery_by_distance(items, orders, sellers, centroids)


@keeps_only_result
def shipping_lanes(spark: SparkSession, source: str) -> DataFrame:
    """Break down delivery time for each pair of seller state and customer state."""
    market = Marketplace.open(spark, source)
    orders = market.orders(state=True, timeline=True)
    return geography.shipping_lanes(market.table(ITEMS), orders, market.table(SELLERS))


@keeps_only_result
def warehouse_sites(spark: SparkSession, source: str) -> DataFrame:
    """Find the distribution-centre site nearest to each state's delivered orders."""
    market = Marketplace.open(spark, source)
    return geography.warehouse_sites(
        market.orders(address=True), geography.load_zip_centroids(market)
    )
