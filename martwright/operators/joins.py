"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, expr, octet_length, zeroifnull

from martwright.sources.scratch import materialize

# Maximum size of a key set worth broadcasting to avoid shuffling a larger table.
BROADCAST_KEY_BYTES = 128 * 2**20
_OVERHEAD_PER_KEY = 32
# :func:`try_broadcast` has a lower limit because one query may use several of its broadcasts.
FEW_ROWS_BYTES = 32 * 2**20
# Up to this many bytes, shuffling a table costs less than the extra jobs needed to avoid it.
SMALL_TABLE_BYTES = 8 * 2**20
# Broadcasting up to this many narrow rows takes only a few megabytes of driver memory.
BROADCAST_ROWS = 20_000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``dimension`` that is unique on the join key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. A plain join to a freshly
    deduplicated table reuses that table's partitioning and is therefore never split. Joining
    ``greatest(key, key)`` to ``least(key, key)`` satisfies both conditions: the values are the
    same, but no adjacent operator is partitioned by those expressions.

    A dimension under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast as usual.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_matched_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    if not nulls_match:
        dimension = dimension.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    condition = " AND ".join(
        f"greatest(`{key}`, `{key}`) {equality_op} least(`{alias}`, `{alias}`)"
        for key, alias in key_aliases.items()
    )
    joined = facts.join(dimension.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def semi_join(
    table: DataFrame, filter_keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``table`` whose key occurs in ``filter_keys``.

    If the distinct keys fit in ``BROADCAST_KEY_BYTES``, they are broadcast and the table is scanned
    without a shuffle. Use this as the first step when joining a batch of changes to a stored
    table. Larger key sets fall back to a shuffle join.
    """
    return _filter_by_keys(table, filter_keys, on, "left_semi")


def without(
    table: DataFrame, excluded_keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Anti-join a large ``table`` to ``excluded_keys``, at the same cost as :func:`semi_join`."""
    return _filter_by_keys(table, excluded_keys, on, "left_anti")


def prefilter_by_keys(
    table: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply :func:`semi_join` only if ``filter_keys`` is small or much smaller than ``table``.

    Downstream steps must tolerate unmatched rows. With many keys the filter would shuffle more
    than it saves, so ``table`` is returned unchanged.
    """
    if is_small(filter_keys) or 10 * _estimated_bytes(
        filter_keys.select(*on)
    ) < _estimated_bytes(table):
        return semi_join(table, filter_keys, on)
    return table


def enrich(
    batch: DataFrame, dimension: DataFrame, on: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left-join a batch to a large stored dimension using :func:`lookup_join`.

    The dimension is prefiltered to the batch's keys, unless the batch is large and has at least a
    tenth as many rows, in which case extracting and filtering by its keys costs more than the join.
    ``keys_from`` is a DataFrame with the batch's keys that is cheaper to read than the batch.
    """
    keys = batch if keys_from is None else keys_from
    if is_small(keys) or 10 * keys.count() < dimension.count():
        dimension = semi_join(dimension, keys, on)
    return lookup_join(batch, dimension, on)


def is_small(table: DataFrame) -> bool:
    """Return whether a stored table is small enough that avoiding a shuffle is not worthwhile."""
    return _estimated_bytes(table) <= SMALL_TABLE_BYTES


def try_broadcast(rows: DataFrame) -> DataFrame | None:
    """Materialize a typically small DataFrame and add a broadcast hint; return None if too large."""
    materialized = materialize(rows)
    return (
        broadcast(materialized)
        if _measured_bytes(materialized) <= FEW_ROWS_BYTES
        else None
    )


def hint_shuffle_if_large(
    table: DataFrame, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Hint a sort-merge join if ``table`` exceeds ``BROADCAST_ROWS``, so neither side is broadcast.

    Spark estimates size from compressed files, but a broadcast needs many times that in memory.
    ``size_proxy`` is a DataFrame with a similar row count that is cheaper to count than ``table``.
    """
    row_count = (table if size_proxy is None else size_proxy).count()
    return table.hint("merge") if row_count > BROADCAST_ROWS else table


def _filter_by_keys(
    table: DataFrame, filter_keys: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    key_cols = [on] if isinstance(on, str) else list(on)
    keys = filter_keys.select(*key_cols).distinct()
    if _estimated_bytes(table) > BROADCAST_KEY_BYTES >= _measured_bytes(keys):
        keys = broadcast(keys)
    return lookup_join(table, keys, key_cols, how)


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which triggers no job but may be inaccurate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measured_bytes(keys: DataFrame) -> int:
    row_bytes = octet_length(concat_ws("", *keys.columns)) + _OVERHEAD_PER_KEY
    return keys.agg(zeroifnull(F.sum(row_bytes))).first()[0]
