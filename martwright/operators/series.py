"""Operators on ordered series: row age, gap filling, and consecutive runs of equal values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from martwright.functions.calendar import day_index
from martwright.operators.frames import scalar
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import POSITION, PARTITION_ID, sort_into_partitions


def with_age(df: DataFrame, time_col: str) -> DataFrame:
    """Add each row's ``age`` in days relative to the latest date. ``df`` should be materialized."""
    return df.withColumn(
        "age", scalar(df, F.max(day_index(time_col))) - day_index(time_col)
    )


def fill_gaps(
    series: DataFrame,
    group_cols: Sequence[str],
    index_col: str,
    *,
    zeroed: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Return one row per group for every integer ``index_col`` value from ``first`` to ``last``.

    ``series`` must have at most one row per group and calendar period. Missing periods are
    forward-filled, or backfilled from the group's first row, with the ``zeroed`` columns set to 0.
    The range defaults to the group's observed range and must cover it.
    """
    window = Window.partitionBy(*group_cols).orderBy(index_col)
    index = col(index_col)
    start = (
        index
        if first is None
        else when(lag(index).over(window).isNull(), first).otherwise(index)
    )
    end = coalesce(lead(index).over(window) - 1, index if last is None else last)
    exploded = series.withColumns({"_start": start, "_end": end}).withColumn(
        "_period", explode(sequence("_start", "_end"))
    )
    period = col("_period")
    zero_fill_exprs = {
        name: when(period == index, col(name)).otherwise(0) for name in zeroed
    }
    return exploded.withColumns({**zero_fill_exprs, index_col: period}).select(
        *series.columns
    )


def find_consecutive_runs(
    events: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive events with equal ``value_col``.

    Values are compared null-safely. ``run`` numbers a key's runs from 1 and ``length`` counts their
    events. ``start`` is the first ``order_by`` column of the run's first event. ``end`` is the next
    run's ``start``, or null for the last run.

    Runs are found within range partitions, so a skewed key is spread across tasks. Only keys at a
    partition boundary can have runs that need merging afterwards.
    """
    sorted_df = sort_into_partitions(events, [key, *order_by]).withColumn(
        "start", col(order_by[0])
    )
    # Safe to broadcast at any table size: there are only two keys per shuffle partition.
    boundary_keys = broadcast(
        sorted_df.groupBy(PARTITION_ID)
        .agg(array(F.min(key), F.max(key)).alias("ends"))
        .select(explode("ends").alias(key))
    )
    interior_runs = _find_runs_within_partitions(
        sorted_df.join(boundary_keys, key, "left_anti"), key, value_col
    )
    boundary_runs = _find_runs_within_partitions(
        sorted_df.join(boundary_keys, key, "left_semi"), key, value_col
    )
    return interior_runs.drop(PARTITION_ID).unionByName(
        _merge_runs_across_partitions(boundary_runs, key, value_col)
    )


def _find_runs_within_partitions(
    sorted_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    window = Window.partitionBy(PARTITION_ID, key).orderBy(POSITION)
    # Wrap the value in a struct to distinguish a null value from a missing previous event.
    value_struct = struct(value_col)
    boundaries = sorted_df.withColumns(
        {
            "opens": ~value_struct.eqNullSafe(lag(value_struct).over(window)),
            "is_last": lead(POSITION).over(window).isNull(),
        }
    ).filter("opens OR is_last")
    next_boundary = lead(struct("opens", "start", POSITION)).over(window)
    end_position = when(col("next.opens"), col(f"next.{POSITION}")).otherwise(
        coalesce(f"next.{POSITION}", POSITION) + 1
    )
    return (
        boundaries.withColumns(
            {"next": next_boundary, "run": row_number().over(window).cast("long")}
        )
        .filter("opens")
        .select(
            PARTITION_ID,
            key,
            "run",
            value_col,
            "start",
            when(col("next.opens"), col("next.start")).alias("end"),
            (end_position - col(POSITION)).alias("length"),
        )
    )


def _merge_runs_across_partitions(
    runs: DataFrame, key: str, value_col: str
) -> DataFrame:
    partition_stats = runs.groupBy(PARTITION_ID, key).agg(
        count("*").alias("runs"),
        F.min("start").alias("start"),
        min_by(struct(value_col), "run").alias("head"),
        max_by(struct(value_col), "run").alias("tail"),
    )
    window = Window.partitionBy(key).orderBy(PARTITION_ID)
    continues_run = col("head").eqNullSafe(lag("tail").over(window))
    offsets = partition_stats.withColumn(
        "new_runs", col("runs") - continues_run.cast("long")
    ).select(
        PARTITION_ID,
        key,
        (F.sum("new_runs").over(window) - col("runs")).alias("offset"),
        lead("start").over(window).alias("next_start"),
    )
    return (
        lookup_join(runs, offsets, [PARTITION_ID, key])
        .groupBy(key, (col("run") + col("offset")).alias("run"), value_col)
        .agg(
            F.min("start").alias("start"),
            max_by(coalesce("end", "next_start"), PARTITION_ID).alias("end"),
            F.sum("length").alias("length"),
        )
    )
