"""Jobs that fit a model, save it to the warehouse's ``models`` layer and return its predictions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from martwright import layers
from martwright.functions.rules import (
    DELIVERED_AT,
    UNIQUE_CUSTOMER_KEY,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    is_unfulfillable,
    is_delivered,
)
from martwright.marts.cohorts import filter_dated_purchases
from martwright.marts.marketplace import Marketplace
from martwright.models import (
    clusters,
    delivery,
    demand,
    linear,
    recommendations,
    repurchase,
    reviews,
)
from martwright.models.training import HOLDOUT_DAYS, TRAIN, train_or_test
from martwright.operators.series import with_age
from martwright.schema import ORDERS, REVIEWS
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.store import (
    Snapshot,
    Transaction,
    open_layer,
    resolve_warehouse_root,
)


@scratch_scope()
def repeat_purchase_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict from each customer's first order whether they will order again within 180 days."""
    examples = materialize(
        repurchase.first_order_examples(Marketplace.open(spark, source))
    )
    model = repurchase.fit_repurchase(_filter_train_split(examples))
    return _publish_classifier(
        "repeat_purchase", model, examples, UNIQUE_CUSTOMER_KEY, "returned", target
    )


@scratch_scope()
def late_delivery_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict at purchase time which orders will miss their promised delivery date."""
    market = Marketplace.open(spark, source)
    orders = market.delivered_orders(address=True, delivery=True)
    valid_orders = orders.dropna(
        subset=[PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT]
    )
    examples = _with_train_test_split(
        delivery.lateness_examples(
            delivery.with_purchase_features(valid_orders, market)
        )
    )
    model = delivery.fit_lateness(_filter_train_split(examples))
    return _publish_classifier(
        "late_delivery", model, examples, "order_id", "is_late", target
    )


@scratch_scope()
def open_order_risk(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Score open orders for late-delivery risk, so they can be expedited or customers notified.

    Uses the late-delivery model saved in the target, fitting one first if none exists. Returns one
    row per open order, sorted with overdue orders first and then by descending risk.
    """
    root = resolve_warehouse_root(spark, target)
    models_layer = open_layer(spark, root, layers.MODELS)
    if "late_delivery_model" not in models_layer.snapshot():
        late_delivery_model(spark, source, root)
    market = Marketplace.open(spark, source)
    orders = materialize(market.orders(address=True, delivery=True))
    is_closed = is_unfulfillable() | is_delivered() | isnotnull(DELIVERED_AT)
    features = delivery.with_purchase_features(
        orders.filter(~is_closed.eqNullSafe(True)), market
    )
    model = load_model(models_layer.snapshot(), "late_delivery")
    scores_at_purchase = linear.with_probability(
        delivery.lateness_examples(features), model
    )
    risks = delivery.update_open_order_risks(scores_at_purchase, orders)
    saved_risks = models_layer.replace("open_order_risk", risks)
    return saved_risks.orderBy(
        desc("overdue"), desc("probability"), "promised_at", "order_id"
    )


@scratch_scope()
def delivery_time_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each order's delivery time and an upper bound with 90% coverage."""
    market = Marketplace.open(spark, source)
    valid_orders = market.delivered_orders(address=True, delivery=True).filter(
        "delivery_days_actual > 0"
    )
    examples = _with_train_test_split(
        delivery.duration_examples(
            delivery.with_purchase_features(valid_orders, market)
        )
    )
    model, factors = delivery.fit_duration(_filter_train_split(examples))
    with open_layer(spark, target, layers.MODELS).transaction() as txn:
        _save_model(txn, "delivery_time", model)
        factors = txn.replace("delivery_time_factors", factors)
        estimates = delivery.with_delivery_estimates(examples, model, factors).select(
            "order_id", "split", "actual_days", "predicted_days", "promise_days"
        )
        return txn.replace("delivery_time_scores", estimates)


@scratch_scope()
def review_text_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Identify detractors from review text, including reviews with a missing or invalid score."""
    examples = reviews.detractor_examples(
        Marketplace.open(spark, source).table(REVIEWS)
    )
    model = reviews.fit_detractors(_filter_train_split(examples))
    return _publish_classifier(
        "review_text", model, examples, "review_id", "is_detractor", target
    )


@scratch_scope()
def product_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Recommend ten products per customer for win-back and welcome emails.

    The last ``holdout_days`` are held out to evaluate the recommendations. Set it to 0 for a live
    campaign.
    """
    lines = filter_dated_purchases(
        Marketplace.open(spark, source).sold_lines(person=True)
    )
    lines = materialize(
        lines.select(UNIQUE_CUSTOMER_KEY, "product_id", "category", PURCHASED_AT)
    )
    history = with_age(lines, PURCHASED_AT).filter(col("age") >= holdout_days)
    top_products = recommendations.product_recommendations(history)
    return open_layer(spark, target, layers.MODELS).replace(
        "product_recommendations", top_products
    )


@scratch_scope()
def customer_clusters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Group customers into six clusters by recency, frequency and spend, alongside RFM segments."""
    segments = Marketplace.open(spark, source).rfm_segments()
    with open_layer(spark, target, layers.MODELS).transaction() as txn:
        model_df = txn.replace("cluster_centres", clusters.fit_clusters(segments))
        assignments = clusters.with_clusters(segments, model_df).select(
            UNIQUE_CUSTOMER_KEY, "segment", "cluster"
        )
        return txn.replace("customer_clusters", assignments)


@scratch_scope()
def category_demand_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast weekly units per category over an eight-week horizon, alongside actual units."""
    market = Marketplace.open(spark, source)
    forecast = demand.category_demand_forecast(
        market.category_totals(), market.orders()
    )
    return open_layer(spark, target, layers.MODELS).replace(
        "category_demand_forecast", forecast
    )


@scratch_scope()
def complaint_topics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    topics: int = 4,
    language: str = "english",
) -> DataFrame:
    """Extract complaint topics from detractor reviews, by month and late-delivery status."""
    market = Marketplace.open(spark, source)
    topics_df = reviews.complaint_topics(
        market.table(REVIEWS), market.table(ORDERS), topics, language
    )
    return open_layer(spark, target, layers.MODELS).replace(
        "complaint_topics", topics_df
    )


def load_model(snapshot: Snapshot, name: str) -> PipelineModel:
    """Load a saved model, such as ``late_delivery``, to score new examples."""
    return PipelineModel.load(*snapshot.paths(f"{name}_model"))


def _save_model(txn: Transaction, name: str, model: PipelineModel) -> None:
    model.save(txn.reserve(f"{name}_model"))


def _with_train_test_split(examples: DataFrame) -> DataFrame:
    examples_with_age = with_age(materialize(examples), PURCHASED_AT)
    return examples_with_age.withColumn("split", train_or_test())


def _filter_train_split(examples: DataFrame) -> DataFrame:
    return examples.filter(col("split") == TRAIN)


def _publish_classifier(
    name: str,
    model: PipelineModel,
    examples: DataFrame,
    key: str,
    label: str,
    target: str | None,
) -> DataFrame:
    scores = linear.with_probability(examples, model).select(
        key, "split", label, "probability"
    )
    with open_layer(examples.sparkSession, target, layers.MODELS).transaction() as txn:
        _save_model(txn, name, model)
        return txn.replace(f"{name}_scores", scores)
