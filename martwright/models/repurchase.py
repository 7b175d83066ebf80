"""Repeat purchase prediction based on each customer's first order."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, concat, count, when

from martwright.functions.rules import UNIQUE_CUSTOMER_KEY
from martwright.marts.marketplace import Marketplace
from martwright.marts.orders import with_payments
from martwright.models import linear
from martwright.models.linear import log_ratio, numbers, token
from martwright.models.training import OPEN, TEST, TRAIN
from martwright.reports.customers import first_order_outcomes
from martwright.schema import PAYMENTS


def first_order_examples(market: Marketplace, within_days: int = 180) -> DataFrame:
    """Build one example per customer with first-order features and a ``returned`` label.

    The label marks a repeat purchase within ``within_days`` and is not final until the first order
    is that old. Training orders are at least twice as old, so all their labels were known before
    the first test order was placed.
    """
    # The size of the collected category set is bounded by the translation table.
    order_features = (
        market.categorised_items(prices=True)
        .groupBy("order_id")
        .agg(
            collect_set(token("category", "category")).alias("categories"),
            F.sum("price").alias("value"),
            count("*").alias("items"),
        )
    )
    outcomes = first_order_outcomes(
        market.orders(state=True), within_days, "customer_state"
    )
    first_orders = with_payments(
        outcomes.join(order_features, "order_id", "left"), market.table(PAYMENTS)
    )
    age = col("age")
    split = (
        when(age >= 2 * within_days, TRAIN)
        .when(age >= within_days, TEST)
        .otherwise(OPEN)
    )
    order_tokens = array(
        token("state", "customer_state"), token("paid_by", "payment_type")
    )
    return first_orders.select(
        UNIQUE_CUSTOMER_KEY,
        split.alias("split"),
        "returned",
        concat(order_tokens, coalesce("categories", array())).alias("tokens"),
        numbers(
            log_ratio("value", 100),
            log_ratio("items", 1),
            log_ratio("payment_installments", 1),
        ),
    )


def fit_repurchase(train_df: DataFrame) -> PipelineModel:
    """Fit a classifier for ``returned``, strongly regularised because repeat purchases are rare."""
    return linear.fit_classifier(train_df, "returned", weight_scale=0.3)
