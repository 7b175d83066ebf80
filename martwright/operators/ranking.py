"""Exact ranks, quantile buckets, medians and running totals over tables of any size.

A window function sorts each group in a single task, or the whole table if there are no groups.
These operators use range partitioning instead, which produces partitions of roughly equal size and
can split a large group across them. Each partition is processed locally and needs only a summary
of the others, with one row per partition and group.

Rows with equal sort keys always share a partition, so every ordering should end in a tie-breaker.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from martwright.functions import ColumnOrName
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize

PARTITION_ID = "_slice"
POSITION = "_position"


def sort_into_partitions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort the table, adding ``_slice`` and ``_position`` columns.

    ``_slice`` is the partition ID, and ``_position`` is consecutive within each partition. The
    result is materialized because range bounds are sampled, so recomputing it would produce
    different partition boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                PARTITION_ID: spark_partition_id(),
                POSITION: monotonically_increasing_id(),
            }
        )
    )


def find_rank_positions(
    sorted_df: DataFrame,
    group_cols: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return the ``_position`` of the requested ranks in each group, with the group's ``_size``.

    ``sorted_df`` must be sorted by ``group_cols`` first. ``ranks_fn`` maps a group's size to the
    requested 1-based ranks. A rank that is requested twice is returned twice.
    """
    group_window = Window.partitionBy(*group_cols)
    partition_stats = (
        sorted_df.groupBy(PARTITION_ID, *group_cols)
        .agg(F.min(POSITION).alias("start"), count("*").alias("rows"))
        .select(
            "start",
            "rows",
            (
                F.sum("rows").over(group_window.orderBy(PARTITION_ID)) - col("rows")
            ).alias("before"),
            F.sum("rows").over(group_window).alias("_size"),
        )
    )
    offset = col("rank") - col("before") - 1
    return (
        partition_stats.withColumn("rank", explode(array(*ranks_fn(col("_size")))))
        .filter((offset >= 0) & (offset < col("rows")))
        .select((col("start") + offset).alias(POSITION), "_size")
    )


def with_ntiles(
    df: DataFrame, measures: Mapping[str, Column], tie_breaker: str, num_buckets: int
) -> DataFrame:
    """Add a column per measure that equals ``ntile(num_buckets)`` over ``(measure, tie_breaker)``.

    Only the last row of each bucket is looked up. Rows are assigned by comparison with these
    boundaries, which avoids joining ranks back. Measures are compared as doubles; null values are
    excluded and get a null bucket. ``df`` is read more than once and should be materialized.
    """

    def get_boundary_ranks(size: Column) -> list[Column]:
        bucket_size = call_function("div", size, lit(num_buckets))
        remainder = size % num_buckets
        return [
            bucket_size * bucket + least(remainder, lit(bucket))
            for bucket in range(1, num_buckets)
        ]

    unpivoted = _unpivot_measures(df, [tie_breaker], measures)
    sorted_df = sort_into_partitions(unpivoted, ["_measure", "_value", tie_breaker])
    # Safe to collect at any table size: both lists have at most num_buckets - 1 rows per measure.
    positions = [
        row[POSITION]
        for row in find_rank_positions(
            sorted_df, ["_measure"], get_boundary_ranks
        ).collect()
    ]
    boundaries = sorted_df.filter(col(POSITION).isin(positions)).collect()

    def assign_bucket(name: str) -> Column:
        value = measures[name].cast("double")
        tie_value = col(tie_breaker)
        bucket = when(value.isNotNull(), 1).cast("long")
        for boundary in boundaries:
            if boundary["_measure"] == name:
                is_tied = value == boundary["_value"]
                is_above = (value > boundary["_value"]) | (
                    is_tied & (tie_value > boundary[tie_breaker])
                )
                bucket += is_above.cast("long")
        return bucket

    return df.withColumns({name: assign_bucket(name) for name in measures})


def compute_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    tie_breaker: Column,
    count_as: str | None = None,
) -> DataFrame:
    """Compute the exact median of each measure per group, ignoring nulls.

    An even count gives the mean of the two middle values. Groups with only nulls are omitted.
    ``count_as`` names an optional column with the group's highest non-null count across measures.
    """

    def get_median_ranks(size: Column) -> list[Column]:
        return [shiftright(size + 1, 1), shiftright(size, 1) + 1]

    unpivoted = _unpivot_measures(
        df, [*group_cols, tie_breaker.alias("_tie")], measures
    )
    sorted_df = sort_into_partitions(
        unpivoted, [*group_cols, "_measure", "_value", "_tie"]
    )
    # Materialize first so that Spark knows whether the positions are small enough to broadcast.
    positions = materialize(
        find_rank_positions(sorted_df, [*group_cols, "_measure"], get_median_ranks)
    )
    median_rows = sorted_df.join(positions, POSITION)
    measure = col("_measure")
    value = col("_value")
    count_exprs = [F.max("_size").alias(count_as)] if count_as else []
    return median_rows.groupBy(*group_cols).agg(
        *count_exprs,
        *(avg(when(measure == name, value)).alias(name) for name in measures),
    )


@dataclass(frozen=True)
class RunningTotal:
    """A cumulative sum of ``value`` through the current row, partitioned by the ``within`` columns.

    A running total of the constant 1 is a row number.
    """

    value: Column
    within: tuple[str, ...] = ()


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Mapping[str, RunningTotal]
) -> DataFrame:
    """Add running totals over one ordering. Intended for the whole table or a few large groups."""
    sorted_df = sort_into_partitions(df, order_by)
    keys = [
        PARTITION_ID,
        *sorted({name for total in totals.values() for name in total.within}),
    ]
    partition_sums = sorted_df.groupBy(*keys).agg(
        *(F.sum(total.value).alias(name) for name, total in totals.items())
    )
    offset_exprs, local_exprs = {}, {}
    for name, total in totals.items():
        offset_window = Window.partitionBy(*total.within).orderBy(PARTITION_ID)
        offset_exprs[name] = F.sum(name).over(
            offset_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        local_window = Window.partitionBy(PARTITION_ID, *total.within).orderBy(POSITION)
        local_exprs[f"_local_{name}"] = F.sum(total.value).over(
            local_window.rowsBetween(Window.unboundedPreceding, 0)
        )
    offsets = materialize(partition_sums.withColumns(offset_exprs))
    joined = lookup_join(
        sorted_df.withColumns(local_exprs), offsets, keys, nulls_match=True
    )
    return joined.select(
        *df.columns,
        *(
            (zeroifnull(name) + zeroifnull(f"_local_{name}")).alias(name)
            for name in totals
        ),
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so no single task has to
    process all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("rank", row_number).filter(col("rank") <= k)
    return top_rows.withColumn("rank", col("rank").cast("long"))


def _unpivot_measures(
    df: DataFrame, id_cols: Sequence[ColumnOrName], measures: Mapping[str, Column]
) -> DataFrame:
    entries = [
        struct(lit(name).alias("_measure"), value.cast("double").alias("_value"))
        for name, value in measures.items()
    ]
    return df.select(*id_cols, inline(array(*entries))).filter("_value IS NOT NULL")
