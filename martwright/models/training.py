"""Train/test splitting and partitioning of training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

TRAIN, TEST, OPEN = "train", "test", "open"
HOLDOUT_DAYS = 180


def train_or_test() -> Column:
    """Assign the train or test split by ``age``, holding out the most recent rows."""
    return when(col("age") >= HOLDOUT_DAYS, TRAIN).otherwise(TEST)


def coalesce_for_training(
    df: DataFrame, row_count: int, rows_per_task: int = 50_000
) -> DataFrame:
    """Coalesce small partitions to reduce task overhead in each training iteration."""
    return df.coalesce(row_count // rows_per_task + 2)
