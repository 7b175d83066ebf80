"""Distributed prefix sums over a global sort order, and interval lookups on those sums."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from martwright.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order: Sequence[str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column for each entry in ``amounts``, and also return the totals.

    Uses a single range sort. Each partition computes its running sums as it is written, and only
    the partition totals are collected. Amounts must be non-null integers. ``order`` should end in a
    unique column so skewed keys can be split across partitions. ``df`` is read twice.
    """
    cumsum_cols = {name: f"_through_{name}" for name in amounts}

    def add_running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotals = dict.fromkeys(cumsum_cols, 0)
        for batch in batches:
            for name, column in cumsum_cols.items():
                values = batch[name].to_numpy()
                batch = batch.append_column(
                    column, pa.array(subtotals[name] + values.cumsum())
                )
                subtotals[name] += values.sum()
            yield batch

    sorted_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({name: amount.cast("long") for name, amount in amounts.items()})
        .withColumn("_slice", spark_partition_id())
    )
    fields = [
        *sorted_df.schema,
        *(StructField(c, LongType()) for c in cumsum_cols.values()),
    ]
    cumsum_df = materialize(sorted_df.mapInArrow(add_running_sums, StructType(fields)))
    sums = cumsum_df.groupBy("_slice").max(*cumsum_cols.values()).collect()

    shifted_sums = np.zeros(
        (max((row[0] for row in sums), default=0) + 2, len(amounts)), np.int64
    )
    for partition_id, *values in sums:
        shifted_sums[partition_id + 1] = values
    prefix_sums, totals = {}, {}
    for name, offsets in zip(amounts, shifted_sums.cumsum(axis=0).T):
        offset_array = expr(f"array({', '.join(f'{value}L' for value in offsets)})")
        prefix_sums[name] = (
            offset_array[col("_slice")] + col(cumsum_cols[name]) - col(name)
        )
        totals[name] = int(offsets[-1])
    return (
        cumsum_df.withColumns(prefix_sums).drop("_slice", *cumsum_cols.values()),
        totals,
    )


def lookup_interval(
    value: str, starts: Sequence[int], **columns: Sequence[int]
) -> Column:
    """Return a struct of the ``columns`` entries for the last interval with start <= ``value``.

    ``starts`` must be in ascending order. The lists are sent to every task, so their length must
    not depend on the row count.
    """
    bounds = np.asarray(starts, np.int64)
    table = {name: np.asarray(entries, np.int64) for name, entries in columns.items()}

    @arrow_udf(", ".join(f"`{name}` long" for name in table))
    def find_interval(values: pa.Array) -> pa.Array:
        idx = bounds.searchsorted(values.to_numpy(), "right") - 1
        return pa.StructArray.from_arrays(
            [entries[idx] for entries in table.values()], list(table)
        )

    return find_interval(value)
