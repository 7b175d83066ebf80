"""Deletion of parent rows while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, isnull, lit, when

from martwright.operators.frames import union_all
from martwright.operators.joins import lookup_join, semi_join
from martwright.schema import RAW_TABLES, OnDelete, Table
from martwright.sources.scratch import materialize


class DeletionResult(NamedTuple):
    """The updated tables, and a ``table_name``, ``row_key`` and ``outcome`` per affected row."""

    tables: dict[Table, DataFrame]
    outcomes: DataFrame


def delete_with_references(
    tables: Mapping[Table, DataFrame], requests: DataFrame
) -> DeletionResult:
    """Delete the rows identified by ``target_table`` and ``key_value`` in ``requests``.

    A request is ``refused`` if a RESTRICT foreign key still references the row; other requests are
    unaffected. Otherwise the row is ``deleted``, and its child rows are ``cascaded`` or ``nulled``
    according to their ON DELETE action. Child tables are processed first, so one run can delete an
    order and then its customer.

    ``tables`` must be unique on their keys. They are read several times and left unchanged.
    """
    updated = dict(tables)
    outcomes = []
    for parent in reversed(RAW_TABLES):
        child_actions = {
            child: foreign_key.on_delete
            for child in updated
            for foreign_key in child.foreign_keys
            if foreign_key.parent == parent
        }
        if parent not in updated or not child_actions:
            continue
        (key,) = parent.key
        parent_requests = requests.filter(col("target_table") == parent.staging_name)
        restricting_tables = [
            updated[child]
            for child, action in child_actions.items()
            if action is OnDelete.RESTRICT
        ]
        parent_outcomes = _resolve_delete_outcomes(
            updated[parent], key, parent_requests, restricting_tables
        )
        outcomes.append(_build_outcome_rows(parent_outcomes, parent, col("outcome")))

        deleted_keys = parent_outcomes.filter(col("outcome") == "deleted")
        updated[parent] = updated[parent].join(deleted_keys, key, "left_anti")
        for child, action in child_actions.items():
            affected = lookup_join(updated[child], deleted_keys, key, "left_semi")
            if action is OnDelete.CASCADE:
                outcomes.append(_build_outcome_rows(affected, child, lit("cascaded")))
                updated[child] = lookup_join(
                    updated[child], deleted_keys, key, "left_anti"
                )
            elif action is OnDelete.SET_NULL:
                outcomes.append(_build_outcome_rows(affected, child, lit("nulled")))
                key_or_null = when(isnull("outcome"), col(key))
                joined = lookup_join(updated[child], deleted_keys, key)
                updated[child] = joined.withColumn(key, key_or_null).drop("outcome")
    return DeletionResult(updated, union_all(outcomes))


def _resolve_delete_outcomes(
    df: DataFrame, key: str, requests: DataFrame, restricting_tables: list[DataFrame]
) -> DataFrame:
    """Return the ``outcome`` for each requested key that exists in ``df``."""
    requested_keys = requests.select(col("key_value").alias(key))
    key_occurrences = union_all(
        [
            df.select(key, lit(False).alias("held")),
            *(
                child.select(key, lit(True).alias("held"))
                for child in restricting_tables
            ),
        ]
    )
    return materialize(
        semi_join(key_occurrences, requested_keys, key)
        .groupBy(key)
        .agg(
            when(bool_or("held"), "refused").otherwise("deleted").alias("outcome"),
            bool_or(~col("held")).alias("found"),
        )
        .filter("found")
        .drop("found")
    )


def _build_outcome_rows(df: DataFrame, table: Table, outcome: Column) -> DataFrame:
    return df.select(
        lit(table.staging_name).alias("table_name"),
        concat_ws(":", *table.key).alias("row_key"),
        outcome.alias("outcome"),
    )
