"""Live tables maintained from the review stream. Their input rows are never retracted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.calendar import (
    SECONDS_PER_DAY,
    day_index,
    hours_between,
    seconds_between,
)
from martwright.functions.ratios import percent, ratio
from martwright.functions.rules import (
    DELIVERED_AT,
    arrived_late,
    has_valid_score,
    is_delivered,
    is_detractor,
    is_promoter,
)
from martwright.operators.frames import union_all
from martwright.sources.scratch import materialize
from martwright.sources.store import Store, Transaction
from martwright.streaming.batches import publish_batches
from martwright.streaming.state import (
    Arrivals,
    deduplicate_stream,
    apply_deltas,
    with_arrival_marks,
)

ROLLING_NPS = "rolling_nps"
LATE_DELIVERY_REVIEWS = "late_delivery_reviews"
_INCIDENTS = "incidents"

# Spark aligns windows to 1970-01-01, a Thursday.
_WEEK_START_OFFSET = "4 days"


def maintain_rolling_nps(
    reviews: DataFrame, store: Store, interval: str | None = None, weeks: int = 4
) -> StreamingQuery:
    """Maintain ``rolling_nps``: average rating and net promoter score over sliding windows.

    A window starts every Monday and spans ``weeks`` weeks. Responses are deduplicated, so each
    counts once even if it is redelivered or attached to several orders.
    """
    responses = (
        reviews.filter(has_valid_score())
        .select("review_id", "review_score", "review_answer_timestamp")
        .dropna()
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        window = F.window(
            "review_answer_timestamp", f"{weeks} weeks", "1 week", _WEEK_START_OFFSET
        )
        deltas = batch.withColumn("window", window).select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            lit(1).alias("answers"),
            is_promoter().cast("int").alias("promoters"),
            is_detractor().cast("int").alias("detractors"),
            col("review_score").alias("points"),
        )
        totals = apply_deltas(txn, ROLLING_NPS, deltas, ["window_start", "window_end"])
        metrics = {
            "avg_score": ratio("points", "answers"),
            "nps": percent(col("promoters") - col("detractors"), "answers"),
        }
        txn.replace(ROLLING_NPS, totals.withColumns(metrics))

    return publish_batches(
        deduplicate_stream(responses), store, process_batch, interval
    )


def maintain_late_delivery_reviews(
    updates: DataFrame,
    reviews: DataFrame,
    store: Store,
    interval: str | None = None,
    within_days: int = 14,
) -> StreamingQuery:
    """Maintain ``late_delivery_reviews``: late deliveries joined to negative reviews close in time.

    Both streams are reduced to their distinct late deliveries and negative reviews, which are
    stored in ``incidents``. A match is written once both sides have arrived. Joining stored rows,
    unlike a stream-stream join, lets Spark split a skewed order with many reviews across tasks.
    """
    late_deliveries = updates.filter(is_delivered() & arrived_late()).select(
        "order_id", col(DELIVERED_AT).alias("delivered_at")
    )
    negative_reviews = reviews.filter(is_detractor()).selectExpr(
        "order_id",
        "review_id",
        "review_score",
        "review_answer_timestamp AS answered_at",
    )
    incidents = with_arrival_marks(
        union_all([late_deliveries.dropna(), negative_reviews.dropna()]), ["order_id"]
    )

    def join_incidents(deliveries: DataFrame, responses: DataFrame) -> DataFrame:
        join_inputs = (
            deliveries.select(*late_deliveries.columns).dropna(),
            responses.select(*negative_reviews.columns).dropna(),
        )
        return _join_within_days(*join_inputs, within_days)

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        arrivals = Arrivals(batch, ["order_id"])
        existing = materialize(arrivals.earlier(txn, _INCIDENTS, like=arrivals.rows))
        new = arrivals.append(
            txn, _INCIDENTS, arrivals.rows.distinct().subtract(existing)
        )
        matches = join_incidents(new, new.union(existing)).union(
            join_incidents(existing, new)
        )
        txn.append(LATE_DELIVERY_REVIEWS, matches)

    return publish_batches(incidents, store, process_batch, interval)


def _join_within_days(
    deliveries: DataFrame, responses: DataFrame, days: int
) -> DataFrame:
    """Range join each delivery to its order's review responses at most ``days`` days apart.

    Timestamps are bucketed by ``days``, so only the same and adjacent buckets are compared.
    """

    def to_bucket(column: str) -> Column:
        return floor(day_index(column) / days)

    candidate_buckets = explode(
        sequence(to_bucket("answered_at") - 1, to_bucket("answered_at") + 1)
    )
    return (
        deliveries.withColumn("period", to_bucket("delivered_at"))
        .join(responses.withColumn("period", candidate_buckets), ["order_id", "period"])
        .filter(
            F.abs(seconds_between("delivered_at", "answered_at"))
            <= days * SECONDS_PER_DAY
        )
        .withColumn(
            "hours_after_delivery", hours_between("delivered_at", "answered_at")
        )
        .drop("period")
    )
