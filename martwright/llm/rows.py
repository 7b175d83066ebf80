"""Helpers for processing documents on a narrow projection and joining back to their full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from martwright.functions import ColumnOrName
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize


def row_key(doc_id: str, *content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    hash_inputs = [expr for name in content_cols for expr in (isnull(name), col(name))]
    return concat_ws(":", xxhash64(*hash_inputs), col(doc_id).cast("string"))


def deduplicate_by_key(docs: DataFrame, key: Column, all_keys: DataFrame) -> DataFrame:
    """Return one packed ``row`` per ``key``. Rows with equal keys are treated as interchangeable.

    ``all_keys`` is a materialized table with the ``key`` of every row. It is used to find duplicate
    keys, so that only their rows, usually none, have to be grouped.
    """
    rows = docs.select(key.alias("key"), pack_row())
    duplicate_keys = materialize(
        all_keys.groupBy("key").count().filter("count > 1").select("key")
    )
    if duplicate_keys.isEmpty():
        return rows
    deduplicated = lookup_join(rows, duplicate_keys, "key", "left_semi").dropDuplicates(
        ["key"]
    )
    return lookup_join(rows, duplicate_keys, "key", "left_anti").unionByName(
        deduplicated
    )


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid column name collisions."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of ``row``, then ``extra_cols``, which replace fields of the same name."""
    replaced = {name.lower() for name in extra_cols}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *extra_cols)


def uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53
