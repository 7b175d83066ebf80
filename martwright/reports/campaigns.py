"""Retention and win-back reports: audiences, offers, holdouts, campaign lift and loyalty points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    pmod,
    sqrt,
    struct,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.calendar import to_day
from martwright.functions.ratios import mean, percent, ratio
from martwright.functions.rules import (
    UNIQUE_CUSTOMER_KEY,
    PURCHASED_AT,
    UNKNOWN_CATEGORY,
    is_delivered,
)
from martwright.marts.cohorts import filter_dated_purchases
from martwright.marts.rfm import AT_RISK, MEASURES
from martwright.operators.frames import scalar
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import top_per_group
from martwright.operators.series import with_age
from martwright.sources.scratch import materialize

_HASH_BUCKETS = 1_000_000
_ARMS = ("treatment", "control")
# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def winback_audience(segments: DataFrame, min_days: int = 60) -> DataFrame:
    """Return At Risk customers whose last purchase was at least ``min_days`` days ago."""
    lapsed = (col("segment") == AT_RISK) & (col("recency_days") >= min_days)
    return segments.filter(lapsed).select(UNIQUE_CUSTOMER_KEY, *MEASURES, "rfm_score")


def reactivation_potential(
    segments: DataFrame, rates_pct: Sequence[int] = (10, 20)
) -> DataFrame:
    """Estimate added revenue if each given share of At Risk customers placed one more average order."""
    at_risk = col("segment") == AT_RISK
    spend, orders = (
        F.sum(when(at_risk, col(name))) for name in ("monetary", "frequency")
    )
    totals = segments.agg(
        count_if(at_risk).alias("at_risk_customers"),
        ratio(spend, orders).alias("avg_order_value"),
        F.sum("monetary").alias("gmv"),
    )
    rates = explode(lit(list(rates_pct)).cast("array<bigint>"))
    potential_revenue = (
        col("rate_pct") * col("at_risk_customers") / 100 * col("avg_order_value")
    )
    return totals.withColumn("rate_pct", rates).select(
        "rate_pct",
        "at_risk_customers",
        "avg_order_value",
        potential_revenue.alias("potential_revenue"),
        percent(potential_revenue, "gmv").alias("gmv_uplift_pct"),
    )


def winback_offers(
    audience: DataFrame, category_sales: DataFrame, max_offers: int = 3
) -> DataFrame:
    """Rank promo categories for each customer by purchase history, then by overall popularity.

    A category the customer never bought can only qualify if it is among the ``max_offers`` most
    popular, so candidates are limited to those and the customer's previously purchased categories.
    """
    purchases = materialize(
        category_sales.filter(col("category") != UNKNOWN_CATEGORY)
        .groupBy(UNIQUE_CUSTOMER_KEY, "category")
        .agg(F.sum("items_sold").alias("own_items"))
    )
    popularity = materialize(
        purchases.groupBy("category").agg(F.sum("own_items").alias("popularity"))
    )
    by_popularity = [desc("popularity"), asc("category")]
    top_categories = scalar(
        popularity.orderBy(*by_popularity).limit(max_offers), collect_list("category")
    )

    customers = audience.select(UNIQUE_CUSTOMER_KEY)
    fallback = customers.withColumn("popular", top_categories).select(
        UNIQUE_CUSTOMER_KEY,
        explode("popular").alias("category"),
        lit(0).alias("own_items"),
    )
    candidates = (
        purchases.join(customers, UNIQUE_CUSTOMER_KEY, "left_semi")
        .unionByName(fallback)
        .groupBy(UNIQUE_CUSTOMER_KEY, "category")
        .agg(F.max("own_items").alias("own_items"))
    )
    ranked = top_per_group(
        lookup_join(candidates, popularity, "category"),
        [UNIQUE_CUSTOMER_KEY],
        [desc("own_items"), *by_popularity],
        max_offers,
    )
    reason = when(col("own_items") > 0, "history").otherwise("popular")
    return ranked.select(
        UNIQUE_CUSTOMER_KEY, "rank", "category", "own_items", reason.alias("reason")
    )


def campaign_holdout(
    segments: DataFrame, control_share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Assign each customer to the ``control`` or the ``treatment`` arm.

    Assignment uses a seeded hash of the customer key only. It is independent of segment and scores,
    so each group gets its share of controls, and arms stay stable as the data grows mid-campaign.
    """
    bucket = pmod(xxhash64(lit(seed), UNIQUE_CUSTOMER_KEY), lit(_HASH_BUCKETS))
    arm = when(bucket < round(control_share * _HASH_BUCKETS), "control").otherwise(
        "treatment"
    )
    return segments.select(UNIQUE_CUSTOMER_KEY, "segment", arm.alias("arm"))


def campaign_effect(
    sends: DataFrame, orders: DataFrame, segments: DataFrame, attribution_days: int = 30
) -> DataFrame:
    """Compute orders and spend per customer for each campaign arm, by RFM segment and for ``All``.

    A customer's first send determines their arm. Delivered ``orders`` placed within
    ``attribution_days`` after that send are attributed to the campaign. Lift is treatment minus
    control, with a 95% confidence interval if both arms have at least two customers.
    """
    assignments = materialize(
        sends.dropna()
        .filter(col("arm").isin(*_ARMS))
        .groupBy("campaign", UNIQUE_CUSTOMER_KEY)
        .agg(F.min(struct("sent_at", "send_id", "arm")).alias("first"))
        .select("campaign", UNIQUE_CUSTOMER_KEY, "first.sent_at", "first.arm")
    )
    window_end = f"sent_at + INTERVAL {attribution_days:d} DAYS"
    in_window = f"{PURCHASED_AT} >= sent_at AND {PURCHASED_AT} < {window_end}"
    # Assignments have one row per customer and campaign, so only the orders side can be skewed.
    responses = (
        lookup_join(
            orders.filter(is_delivered()), assignments, UNIQUE_CUSTOMER_KEY, "inner"
        )
        .filter(in_window)
        .groupBy("campaign", UNIQUE_CUSTOMER_KEY)
        .agg(count("*").alias("orders"), F.sum("order_total_value").alias("spend"))
    )
    customers = assignments.join(responses, ["campaign", UNIQUE_CUSTOMER_KEY], "left")
    customers = customers.join(
        segments.select(UNIQUE_CUSTOMER_KEY, "segment"), UNIQUE_CUSTOMER_KEY, "left"
    )
    groups = explode(array(coalesce("segment", lit("Unknown")), lit("All")))

    metrics = [count_if(col("arm") == arm).alias(f"{arm}_persons") for arm in _ARMS]
    for outcome in ("orders", "spend"):
        treatment, control = (
            when(col("arm") == arm, zeroifnull(outcome)) for arm in _ARMS
        )
        lift = mean(treatment) - mean(control)
        variance = sum(ratio(var_samp(arm), count(arm)) for arm in (treatment, control))
        margin = _Z_95 * sqrt(variance)
        metrics += [
            mean(treatment).alias(f"treatment_{outcome}"),
            mean(control).alias(f"control_{outcome}"),
            lift.alias(f"{outcome}_lift"),
            (lift - margin).alias(f"{outcome}_low"),
            (lift + margin).alias(f"{outcome}_high"),
        ]
    return (
        customers.withColumn("segment", groups)
        .groupBy("campaign", "segment")
        .agg(*metrics)
    )


def loyalty_balances(orders: DataFrame, expiry_days: int = 365) -> DataFrame:
    """Compute each customer's loyalty points from their first order to the latest purchase date.

    An order earns one point per whole currency unit of its true value, excluding freight. All of a
    customer's points expire after more than ``expiry_days`` days without a purchase.
    """
    points = greatest(floor("order_value").cast("long"), lit(0))
    # Pre-aggregate to one row per customer and calendar day to keep window partitions small.
    daily_points = materialize(
        filter_dated_purchases(orders)
        .groupBy(UNIQUE_CUSTOMER_KEY, to_day(PURCHASED_AT).alias("date"))
        .agg(F.sum(points).alias("points"))
    )
    newest_first = Window.partitionBy(UNIQUE_CUSTOMER_KEY).orderBy("age")
    inactive_days = col("age") - lag("age", default=0).over(newest_first)
    is_valid = F.max("silence").over(newest_first) <= expiry_days
    balance = F.sum(when(col("valid"), col("points")).otherwise(0))
    return (
        with_age(daily_points, "date")
        .withColumn("silence", inactive_days)
        .withColumn("valid", is_valid)
        .groupBy(UNIQUE_CUSTOMER_KEY)
        .agg(
            F.sum("points").alias("earned"),
            (F.sum("points") - balance).alias("lapsed"),
            balance.alias("balance"),
            when(balance > 0, date_add(F.max("date"), expiry_days)).alias(
                "valid_through"
            ),
        )
    )
