"""Upserts from a change feed of full row images that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from martwright.operators.dedup import has_non_null_key
from martwright.operators.joins import semi_join


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Also supports streaming DataFrames."""
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*version_cols, *value_cols)).alias("_row"))
        .select(*(name if name in keys else f"_row.{name}" for name in df.columns))
    )


def newer_images(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest change for each key that is new or has a higher version than in ``target``.

    Both inputs must have the same columns. A target row with a null version is older than any
    change. Adds ``previous`` (the target row's values) and ``merge_action`` (inserted, updated or
    unchanged).
    """
    value_cols = [
        name for name in changes.columns if name not in (*keys, *version_cols)
    ]
    existing = semi_join(target, changes, keys).select(
        *keys,
        struct(*version_cols).alias("_version"),
        struct(*value_cols).alias("previous"),
    )
    is_new = isnull("previous")
    action = (
        when(is_new, "inserted")
        .when(struct(*value_cols).eqNullSafe(col("previous")), "unchanged")
        .otherwise("updated")
    )
    return (
        latest_per_key(changes.filter(has_non_null_key(keys)), keys, version_cols)
        .join(existing, list(keys), "left")
        .filter(is_new | (struct(*version_cols) > col("_version")))
        .select(*changes.columns, action.alias("merge_action"), "previous")
    )


def replace_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted. ``updates`` must be unique on ``keys``."""
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(updates.select(*target.columns))
