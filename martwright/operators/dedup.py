"""Deterministic deduplication to one row per key, independent of input order.

Rows are selected by aggregation. Each task partially aggregates before the shuffle, so even a
heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, xxhash64

from martwright.operators.joins import try_broadcast, is_small, lookup_join, semi_join


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by ``columns``, with nulls last."""
    fields = ", ".join(
        f"`{name}` IS NULL AS `_no_{name}`, `{name}`" for name in columns
    )
    return expr(f"struct({fields})")


def dedup_rows(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Drop exact duplicates, treating nulls as equal. ``count_as`` adds the number of copies."""
    if count_as is None:
        return df.distinct()
    return df.groupBy(*df.columns).agg(count("*").alias(count_as))


def deduplicate(
    df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the first row per key, ordered by the non-key columns ascending with nulls last.

    Rows with a null in the key are dropped. ``count_as`` adds the input row count per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    valid_rows = df.filter(has_non_null_key(keys))
    if not value_cols:
        return dedup_rows(valid_rows, count_as)
    aggregates = [F.min(nulls_last(value_cols)).alias("_row")]
    columns = [f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns]
    if count_as is not None:
        aggregates.append(count("*").alias(count_as))
        columns.append(count_as)
    return valid_rows.groupBy(*keys).agg(*aggregates).selectExpr(*columns)


def deduplicate_stored(
    table: DataFrame, keys: Sequence[str], count_as: str
) -> DataFrame:
    """Apply :func:`deduplicate` to a materialized table that is cheap to rescan.

    Key hashes identify candidate duplicates. If there are few, only those rows are shuffled.
    """
    hashed = table.filter(has_non_null_key(keys)).withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    broadcast_hashes = None if is_small(table) else try_broadcast(duplicate_hashes)
    if broadcast_hashes is None:
        return deduplicate(table, keys, count_as)
    unique_rows, candidates = (
        lookup_join(hashed, broadcast_hashes, "_hash", how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return deduplicate(candidates, keys, count_as).unionByName(
        unique_rows.withColumn(count_as, lit(1))
    )


def find_new_rows(
    incoming: DataFrame, keys: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Return the deduplicated incoming rows whose keys are not in ``existing``."""
    existing_keys = semi_join(existing.select(*keys), incoming, keys)
    return deduplicate(incoming, keys).join(existing_keys, list(keys), "left_anti")


def insert_if_absent(
    incoming: DataFrame, keys: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Return ``existing`` plus one row per new incoming key. Existing rows are never updated."""
    if existing is None:
        return deduplicate(incoming, keys)
    return existing.unionByName(find_new_rows(incoming, keys, existing))


def backfill_dimension(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Add a placeholder row with null attributes for each fact key missing from the dimension.

    The ``backfilled`` column flags the added rows.
    """
    fact_keys = facts.select(key).filter(has_non_null_key([key])).distinct()
    placeholders = fact_keys.join(dimension, key, "left_anti").withColumn(
        "backfilled", lit(True)
    )
    existing = dimension.withColumn("backfilled", lit(False))
    return existing.unionByName(placeholders, allowMissingColumns=True)
