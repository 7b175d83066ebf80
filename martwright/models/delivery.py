"""Models that predict delivery duration and late-delivery risk at purchase time."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    month,
    percentile_approx,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions import ColumnOrName
from martwright.functions.calendar import seconds_between
from martwright.functions.ratios import percent
from martwright.functions.rules import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    arrived_late,
    is_delivered,
)
from martwright.marts.marketplace import Marketplace
from martwright.models import linear
from martwright.models.linear import log_ratio, numbers, token
from martwright.operators.frames import scalar
from martwright.operators.joins import lookup_join, hint_shuffle_if_large
from martwright.reports.geography import load_zip_centroids, shipping_km, with_location
from martwright.schema import ITEMS, PRODUCTS, SELLERS
from martwright.sources.scratch import materialize

# Hold out one in this many training orders to measure the regression's out-of-sample error.
_CALIBRATION_MODULUS = 8


def with_purchase_features(orders: DataFrame, market: Marketplace) -> DataFrame:
    """Add the features available at purchase time: order size, sellers and shipping distance.

    Only the farthest and nearest sellers are kept, so row size does not grow with the item count.
    ``orders`` must include the customer's address columns.
    """
    centroids = load_zip_centroids(market)
    geocoded = materialize(with_location(orders, "customer", centroids))
    sellers = with_location(market.table(SELLERS), "seller", centroids)
    products = market.table(PRODUCTS, "product_weight_g")
    items = market.table(ITEMS, "product_id", "seller_id")
    items = lookup_join(
        items, hint_shuffle_if_large(products, market.read(PRODUCTS)), "product_id"
    )
    items = lookup_join(
        items, hint_shuffle_if_large(sellers, market.read(SELLERS)), "seller_id"
    )
    destinations = hint_shuffle_if_large(
        geocoded.select("order_id", "customer_lat", "customer_lng")
    )
    origin = struct(shipping_km().alias("km"), "seller_id", "seller_state")
    order_features = (
        lookup_join(items, destinations, "order_id", "inner")
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            F.sum("product_weight_g").alias("grams"),
            F.max(origin).alias("farthest"),
            F.min(origin).alias("nearest"),
        )
    )
    return geocoded.join(order_features, "order_id", "left")


def lateness_examples(orders: DataFrame) -> DataFrame:
    """Build examples labelled ``is_late`` from purchase features and the promised delivery time."""
    return orders.select(
        "order_id",
        PURCHASED_AT,
        ESTIMATED_DELIVERY_AT,
        arrived_late().alias("is_late"),
        _categorical_features(),
        # Scale up the promised time: doubling it affects the odds far more than any other feature.
        numbers(*_numeric_features(), 4 * log_ratio("delivery_days_estimated", 20)),
    )


def duration_examples(orders: DataFrame) -> DataFrame:
    """Build examples labelled ``actual_days`` from purchase features, without the promised time."""
    label = col("delivery_days_actual").alias("actual_days")
    return orders.select(
        "order_id",
        PURCHASED_AT,
        label,
        _categorical_features(),
        numbers(*_numeric_features()),
    )


def fit_lateness(train_df: DataFrame) -> PipelineModel:
    """Fit a classifier for ``is_late``."""
    return linear.fit_classifier(train_df, "is_late", weight_scale=0.5)


def update_open_order_risks(scored: DataFrame, orders: DataFrame) -> DataFrame:
    """Update each open order's late-delivery ``probability`` as of the latest purchase timestamp.

    Orders past their promised date are ``overdue`` and get probability 1. The rest use Bayes' rule
    with the purchase-time prediction as the prior: a late order would always still be open, while
    only a fraction of on-time ``orders`` use this much of their promised delivery time. ``basis``
    records how the probability was derived. Orders with no promised date get a null probability.
    """
    as_of = lit(orders.agg(F.max(PURCHASED_AT).cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    on_time = orders.filter(is_delivered() & ~arrived_late()).groupBy(
        _elapsed_time_percent(DELIVERED_AT)
    )
    counts = dict(on_time.count().dropna().collect())
    # A pseudocount at 100% elapsed keeps orders from reaching probability 1 before they are overdue.
    open_counts = [
        1 + sum(n for elapsed, n in counts.items() if elapsed >= pct)
        for pct in range(101)
    ]
    survival_rate = get(
        lit([n / open_counts[0] for n in open_counts]), _elapsed_time_percent(as_of)
    )

    prior = col("probability")
    overdue = col(ESTIMATED_DELIVERY_AT) < as_of
    posterior = try_divide(
        prior, prior + (1 - prior) * coalesce(survival_rate, lit(1.0))
    )
    basis = (
        when(isnull(ESTIMATED_DELIVERY_AT), "no_promise")
        .when(overdue, "overdue")
        .when(isnull(survival_rate), "purchase_facts_only")
        .otherwise("time_elapsed")
    )
    return scored.select(
        "order_id",
        PURCHASED_AT,
        col(ESTIMATED_DELIVERY_AT).alias("promised_at"),
        overdue.alias("overdue"),
        when(overdue, 1.0)
        .when(isnotnull(ESTIMATED_DELIVERY_AT), posterior)
        .alias("probability"),
        prior.alias("probability_at_purchase"),
        basis.alias("basis"),
    )


def fit_duration(
    train_df: DataFrame, coverage: float = 0.9
) -> tuple[PipelineModel, DataFrame]:
    """Fit a regression on log delivery days and return it with one row of calibration factors.

    The factors come from the median and the ``coverage`` quantile of the residuals on a held-out
    calibration set (split conformal prediction).
    """
    labelled = train_df.withColumn("log_days", log("actual_days"))
    is_calibration = pmod(xxhash64("order_id"), lit(_CALIBRATION_MODULUS)) == 0
    model = linear.fit_regressor(
        labelled.filter(~is_calibration), "log_days", weight_scale=0.5
    )
    predictions = linear.with_prediction(labelled.filter(is_calibration), model)
    quantiles = percentile_approx(col("log_days") - col("prediction"), [0.5, coverage])
    factors = predictions.agg(
        exp(zeroifnull(quantiles[0])).alias("typical"),
        exp(zeroifnull(quantiles[1])).alias("promise"),
    )
    return model, factors


def with_delivery_estimates(
    examples: DataFrame, model: PipelineModel, factors: DataFrame
) -> DataFrame:
    """Add ``predicted_days`` (median estimate) and ``promise_days`` (calibrated upper bound)."""
    days = exp("prediction")
    return linear.with_prediction(examples, model).withColumns(
        {
            "predicted_days": days * scalar(factors, first("typical")),
            "promise_days": days * scalar(factors, first("promise")),
        }
    )


def _elapsed_time_percent(as_of: ColumnOrName) -> Column:
    """Return the integer percentage of the promised delivery time elapsed, clamped to 0-100."""
    elapsed = percent(
        seconds_between(PURCHASED_AT, as_of),
        seconds_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT),
    )
    return when(elapsed < 0, 0).when(elapsed > 100, 100).otherwise(elapsed).cast("int")


def _categorical_features() -> Column:
    return array(
        token("seller", "farthest.seller_id"),
        token("seller", "nearest.seller_id"),
        token("to", "customer_state"),
        token("same_state", col("farthest.seller_state") == col("customer_state")),
        token("one_seller", col("farthest.seller_id") == col("nearest.seller_id")),
        token("located", isnotnull("farthest.km")),
        token("month", month(PURCHASED_AT)),
    ).alias("tokens")


def _numeric_features() -> list[Column]:
    distance_km = col("farthest.km")
    return [
        log_ratio(distance_km / 250, 2),
        log_ratio(distance_km, 500) / 2,
        log_ratio("items", 1),
        log_ratio("grams", 1000) / 2,
    ]
