"""Geographic reports: order destinations, shipping distances and distribution centre sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    isnotnull,
    when,
    xxhash64,
)

from martwright.functions.calendar import days_between
from martwright.functions.geo import distance_km
from martwright.functions.ratios import mean, percent, percent_true
from martwright.functions.rules import (
    APPROVED_AT,
    DELIVERED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    is_delivered,
    is_on_time,
    mean_delivery_days,
)
from martwright.marts.marketplace import Marketplace
from martwright.operators.frames import over_global_window
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import compute_medians, top_per_group
from martwright.operators.sites import compute_geometric_medians
from martwright.schema import GEOLOCATION
from martwright.sources.scratch import materialize

# Fulfilment legs and their (start, end) timestamp columns.
LEGS = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}


def top_states(unit_economics: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` customer states by delivered orders, breaking ties by name."""
    order_count = F.sum("orders")
    states = unit_economics.groupBy("customer_state").agg(
        order_count.alias("orders"),
        percent(order_count, over_global_window(F.sum(order_count))).alias(
            "orders_pct"
        ),
        F.sum("revenue").alias("revenue"),
        F.sum("delivery_cost").alias("delivery_cost"),
    )
    non_null_states = states.filter(isnotnull("customer_state"))
    ranked_states = top_per_group(
        non_null_states, [], [desc("orders"), "customer_state"], k
    )
    return ranked_states.select("rank", *states.columns)


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the median of each zip prefix's distinct points, which is robust to outliers."""
    points = (
        geolocation.selectExpr(
            "geolocation_zip_code_prefix AS zip_code_prefix",
            "geolocation_lat AS lat",
            "geolocation_lng AS lng",
        )
        .filter("zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180")
        .distinct()
    )
    coordinates = {"lat": col("lat"), "lng": col("lng")}
    return compute_medians(
        points, ["zip_code_prefix"], coordinates, xxhash64("lat", "lng"), "points"
    )


def load_zip_centroids(market: Marketplace) -> DataFrame:
    """Read :func:`zip_centroids` from the warehouse if built from the same load, or compute it."""
    if marts := market.current_marts("zip_centroids"):
        return marts.read("zip_centroids")
    return materialize(zip_centroids(market.read(GEOLOCATION)))


def with_location(df: DataFrame, entity: str, centroids: DataFrame) -> DataFrame:
    """Add ``<entity>_lat`` and ``<entity>_lng`` by ``<entity>_zip_code_prefix``; null if unknown."""
    columns = ("zip_code_prefix", "lat", "lng")
    locations = centroids.select(
        *(col(name).alias(f"{entity}_{name}") for name in columns)
    )
    return lookup_join(df, locations, f"{entity}_zip_code_prefix")


def shipping_km() -> Column:
    """Return the seller-to-customer distance. Requires coordinate columns for both."""
    return distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def shipments(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row per delivered order and seller, with their columns and total ``freight``."""
    freight_totals = (
        items.filter(isnotnull("seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(F.sum("freight_value").alias("freight"))
    )
    with_sellers = lookup_join(freight_totals, sellers, "seller_id")
    return lookup_join(with_sellers, orders.filter(is_delivered()), "order_id", "inner")


def delivery_by_distance(
    items: DataFrame,
    orders: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Summarize freight, delivery time and review score by seller-to-customer distance band."""
    geocoded_shipments = shipments(
        items,
        with_location(orders, "customer", centroids),
        with_location(sellers, "seller", centroids),
    )
    return (
        geocoded_shipments.withColumn("km", shipping_km())
        .groupBy((floor(col("km") / band_km) * band_km).alias("band_km"))
        .agg(
            count("*").alias("shipments"),
            avg("km").alias("avg_km"),
            mean("freight").alias("avg_freight"),
            mean_delivery_days().alias("avg_delivery_days"),
            mean("review_score").alias("avg_review_score"),
        )
    )


def shipping_lanes(
    items: DataFrame, orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute median days per leg and the on-time rate by seller state and customer state.

    Negative durations are data errors and are excluded from that leg's median.
    """
    lane_keys = ["seller_state", "customer_state"]
    durations = materialize(
        shipments(items, orders, sellers).select(
            *lane_keys,
            xxhash64("order_id", "seller_id").alias("shipment"),
            is_on_time().alias("on_time"),
            *(
                days_between(*timestamp_cols).alias(leg)
                for leg, timestamp_cols in LEGS.items()
            ),
        )
    )
    median_inputs = {
        f"median_{leg}_days": when(col(leg) >= 0, col(leg)) for leg in LEGS
    }
    counts = durations.groupBy(*lane_keys).agg(
        count("*").alias("shipments"), percent_true("on_time").alias("on_time_pct")
    )
    lanes = lookup_join(
        counts,
        compute_medians(durations, lane_keys, median_inputs, col("shipment")),
        lane_keys,
        nulls_match=True,
    )
    return lanes.select(*lane_keys, "shipments", *median_inputs, "on_time_pct")


def warehouse_sites(orders: DataFrame, centroids: DataFrame) -> DataFrame:
    """For each state, find the site that minimizes the mean distance to its delivered orders."""
    demand = (
        orders.filter(is_delivered() & isnotnull("customer_state"))
        .groupBy(
            "customer_state", col("customer_zip_code_prefix").alias("zip_code_prefix")
        )
        .agg(count("*").alias("weight"))
    )
    points = lookup_join(demand, centroids, "zip_code_prefix", "inner")
    return compute_geometric_medians(points, "customer_state").withColumnRenamed(
        "weight", "orders"
    )
