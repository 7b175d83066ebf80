"""Mergeable relative-error quantile sketches (DDSketch; Masson, Rim and Lee, VLDB 2019).

A sketch counts values in buckets whose bounds grow geometrically. It is represented as plain rows
of keys, ``bucket`` and ``count``, so it can be stored in any table and merged by summing counts.
Quantile estimates are therefore independent of the order in which rows or sketches arrive.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    ceil,
    col,
    collect_list,
    get,
    log,
    size,
    struct,
    when,
)

RELATIVE_ERROR = 0.005
# Values at or below this are treated as zero. About 4,000 buckets cover the range up to 10^9.
MIN_TRACKED_VALUE = 1e-9

_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_TRACKED_VALUE, _GROWTH_FACTOR))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per key of a finite, non-negative ``value_col``. Nulls are skipped."""
    value = col(value_col)
    bucket = when(
        value > MIN_TRACKED_VALUE, ceil(log(_GROWTH_FACTOR, value))
    ).otherwise(_ZERO_BUCKET)
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. The result equals a sketch of their combined values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return, per key, the ``count`` of values and a quantile column for each named probability."""
    histograms = (
        merge(sketches, keys)
        .groupBy(*keys)
        .agg(array_sort(collect_list(struct("bucket", "count"))), F.sum("count"))
        .toDF(*keys, "buckets", "count")
    )

    def quantile(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            updated = entry.withField("count", acc["count"] + entry["count"])
            return when(acc["count"] < probability * col("count"), updated).otherwise(
                acc
            )

        remaining = F.slice("buckets", 2, size("buckets"))
        return aggregate(
            remaining,
            get("buckets", 0),
            accumulate,
            lambda acc: _bucket_value(acc["bucket"]),
        )

    return histograms.select(
        *keys, "count", *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def _bucket_value(bucket: Column) -> Column:
    return when(
        bucket > _ZERO_BUCKET, _GROWTH_FACTOR**bucket * 2 / (_GROWTH_FACTOR + 1)
    ).otherwise(0.0)
