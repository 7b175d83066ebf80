"""Customer segmentation by recency, frequency and monetary (RFM) quintiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from martwright.functions.calendar import to_day
from martwright.functions.rules import UNIQUE_CUSTOMER_KEY, PURCHASED_AT, is_delivered
from martwright.operators.frames import scalar
from martwright.operators.ranking import with_ntiles
from martwright.sources.scratch import materialize

QUINTILES = 5
MEASURES = ("recency_days", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
AT_RISK = "At Risk"


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per customer from delivered orders.

    Recency is relative to the latest delivered purchase in the data, not the current date. The
    aggregation is materialized, so the result is cheap to reuse.
    """
    # Keep the null customer key group for now, since it may contain the latest purchase.
    customer_totals = materialize(
        orders.filter(is_delivered())
        .groupBy(UNIQUE_CUSTOMER_KEY)
        .agg(
            to_day(F.max(PURCHASED_AT)).alias("last_purchase"),
            count("*").alias("frequency"),
            F.sum("order_total_value").alias("monetary"),
        )
    )
    recency = datediff(scalar(customer_totals, F.max("last_purchase")), "last_purchase")
    return customer_totals.filter(isnotnull(UNIQUE_CUSTOMER_KEY)).select(
        UNIQUE_CUSTOMER_KEY,
        recency.cast("long").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_sort_keys(recency: Column, frequency: Column, monetary: Column) -> list[Column]:
    """Return sort keys for the three RFM measures, where higher is better.

    Null recency ranks lowest and null spend ranks highest, consistent with sorting nulls as the
    largest value of the raw measure.
    """
    return [
        coalesce(-recency.cast("double"), lit(-math.inf)),
        frequency,
        coalesce(monetary.cast("double"), lit(math.inf)),
    ]


def segment(r: Column, f: Column, m: Column) -> Column:
    """Map RFM scores, each from 1 to 5, to a marketing segment."""
    min_score = least(r, f, m)
    lapsed_segment = when(greatest(f, m) >= 3, AT_RISK).otherwise("Lost")
    return (
        when(min_score >= 4, "Champions")
        .when(min_score == 3, "Loyal Customers")
        .when(r <= 2, lapsed_segment)
        .when((r == 3) & (f >= 3), "Potential Loyalists")
        .otherwise("New & Recent")
    )


def rfm_segments(orders: DataFrame) -> DataFrame:
    """Return each customer's RFM measures, exact quintile scores (5 is best) and segment.

    Quintile sizes differ by at most one row, so equal values can get different scores. Ties are
    broken by ``customer_unique_id`` to keep the result deterministic.
    """
    sort_keys = dict(zip(SCORES, rfm_sort_keys(*map(col, MEASURES))))
    scored = with_ntiles(
        rfm_measures(orders), sort_keys, UNIQUE_CUSTOMER_KEY, QUINTILES
    )
    return scored.withColumns(
        {"rfm_score": concat_ws("", *SCORES), "segment": segment(*map(col, SCORES))}
    )
