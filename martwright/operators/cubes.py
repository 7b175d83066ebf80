"""Cube aggregation with exact distinct counts, without replicating rows per grouping set."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    grouping,
    isnotnull,
    lit,
    row_number,
    when,
)


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], distinct_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Build a cube with sums of ``sum_cols`` and a ``distinct_count`` of non-null ``distinct_col``.

    ``by_<dimension>`` distinguishes subtotals from null values. Dimensions must be low-cardinality.

    Spark's native plan shuffles each row twice per grouping set. Instead, this flags one row per
    distinct value and cell in each grouping set. The flags are additive, so only the finest-grained
    cells need to be expanded into subtotals.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    # Pre-aggregate to one row per value and cell, which bounds the window partitions below.
    flagged = df.groupBy(distinct_col, *dimensions).agg(
        *sums, isnotnull(distinct_col).alias("_known")
    )
    flag_cols = {frozenset(dimensions): "_known"}
    # Grouping sets that are prefixes of the same dimension ordering share one sort.
    for ordering in itertools.permutations(dimensions):
        for length in range(len(ordering)):
            grouping_set = frozenset(ordering[:length])
            if grouping_set not in flag_cols:
                flag_cols[grouping_set] = f"_mark_{len(flag_cols)}"
                window = Window.partitionBy(distinct_col, *ordering[:length]).orderBy(
                    *ordering[length:]
                )
                is_first = row_number().over(window) == 1
                flagged = flagged.withColumn(
                    flag_cols[grouping_set], is_first & col("_known")
                )
    cells = flagged.groupBy(*dimensions).agg(
        *sums, *(count_if(flag).alias(flag) for flag in flag_cols.values())
    )

    grouped_by = [grouping(name) == 0 for name in dimensions]
    distinct_counts = [
        when(
            array(*grouped_by) == lit([name in grouping_set for name in dimensions]),
            F.sum(flag),
        )
        for grouping_set, flag in flag_cols.items()
    ]
    return cells.cube(*dimensions).agg(
        *(
            is_grouped.alias(f"by_{name}")
            for name, is_grouped in zip(dimensions, grouped_by)
        ),
        coalesce(*distinct_counts).alias("distinct_count"),
        *sums,
    )
