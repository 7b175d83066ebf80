"""Validation of the constraints that Parquet does not enforce.

The ``check_`` functions summarise a table's violations; :func:`with_violations` flags them per row.
As in SQL, nulls violate only NOT NULL constraints.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)

from martwright.operators.dedup import dedup_rows, has_non_null_key
from martwright.operators.joins import try_broadcast, is_small, lookup_join, semi_join
from martwright.schema import Field, Table
from martwright.sources.scratch import materialize

NULL = "null"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
ORPHAN = "orphan"


class Rule(NamedTuple):
    """A validation rule for a single column."""

    problem: str
    column: str
    broken: Column

    def fault(self) -> Column:
        """Return a label such as ``too_long:seller_city`` for violating rows, otherwise null."""
        return when(self.broken, f"{self.problem}:{self.column}")


def null_rules(columns: Sequence[str]) -> list[Rule]:
    """Build a NOT NULL rule for each column."""
    return [Rule(NULL, name, isnull(name)) for name in columns]


def domain_rules(fields: Sequence[Field]) -> list[Rule]:
    """Build rules from the fields' declared length and range constraints."""
    rules = []
    for field in fields:
        if field.max_length is not None:
            rules.append(
                Rule(TOO_LONG, field.name, length(field.name) > field.max_length)
            )
        if field.bounds is not None:
            rules.append(
                Rule(OUT_OF_RANGE, field.name, ~col(field.name).between(*field.bounds))
            )
    return rules


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report null or duplicate keys, with their total and distinct row counts.

    ``problem`` is ``null_key``, ``conflict`` if the rows differ, or ``exact_repeat``. Duplicate keys
    are found first to avoid comparing every column across the whole table.
    """
    problem = (
        when(~has_non_null_key(keys), "null_key")
        .when(col("distinct_rows") > 1, "conflict")
        .when(col("row_count") > 1, "exact_repeat")
    )
    duplicate_keys = (
        df.filter(has_non_null_key(keys)).groupBy(*keys).count().filter("count > 1")
    )
    invalid_rows = semi_join(df, materialize(duplicate_keys), keys).union(
        df.filter(~has_non_null_key(keys))
    )
    return (
        dedup_rows(invalid_rows, count_as="_copies")
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .select(*keys, problem.alias("problem"), "row_count", "distinct_rows")
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per ``column_name`` and ``row_id`` (the value of the first column of ``df``)."""
    null_columns = array(
        *(when(rule.broken, rule.column) for rule in null_rules(columns))
    )
    return (
        df.filter(~has_non_null_key(columns))
        .select(
            explode(null_columns).alias("column_name"),
            col(df.columns[0]).alias("row_id"),
        )
        .filter(isnotnull("column_name"))
        .transform(dedup_rows, count_as="row_count")
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Count orphaned child rows per ``missing_value``, a foreign key absent from the parent."""
    return (
        dedup_rows(child.select(on).filter(isnotnull(on)), count_as="row_count")
        .join(parent.select(on).distinct(), on, "left_anti")
        .withColumnRenamed(on, "missing_value")
    )


def check_domain(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count rule violations per ``column_name``, ``bad_value`` and ``problem``."""
    violations = [
        when(
            rule.broken,
            struct(
                lit(rule.column).alias("column_name"),
                col(rule.column).cast("string").alias("bad_value"),
                lit(rule.problem).alias("problem"),
            ),
        )
        for rule in rules
    ]
    return (
        df.select(explode(array(*violations)).alias("finding"))
        .filter(isnotnull("finding"))
        .select("finding.*")
        .transform(dedup_rows, count_as="row_count")
    )


def with_violations(
    df: DataFrame,
    table: Table,
    get_parent_keys: Callable[[Table], DataFrame],
    domains: bool = True,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a ``reason`` column listing each row's constraint violations, or null for valid rows.

    ``get_parent_keys`` returns a parent table with one row per key. Set ``domains`` to False to
    skip length and range checks.

    ``keys_from`` is a materialized table containing every foreign key value in ``df``. If given,
    orphaned keys are found from those columns alone, so full rows are not shuffled unless there
    are many orphaned keys.
    """
    rules = null_rules(list(dict.fromkeys([*table.key, *table.required])))
    if domains:
        rules += domain_rules(table.fields)
    joined = df
    precompute_orphans = keys_from is not None and not is_small(keys_from)
    for foreign_key in table.foreign_keys:
        column = foreign_key.column
        match_flag = f"_found_{foreign_key.column}"
        parent = get_parent_keys(foreign_key.parent).select(column)
        orphan_keys = None
        if precompute_orphans:
            orphan_keys = try_broadcast(
                check_foreign_key(keys_from, parent, column).select("missing_value")
            )
        lookup_keys = parent if orphan_keys is None else orphan_keys.toDF(column)
        joined = lookup_join(
            joined, lookup_keys.withColumn(match_flag, lit(True)), column
        )
        is_orphan = isnull(match_flag) if orphan_keys is None else isnotnull(match_flag)
        rules.append(Rule(ORPHAN, column, isnotnull(column) & is_orphan))
    reason = concat_ws(", ", *(rule.fault() for rule in rules))
    validated = joined.select(*df.columns, reason.alias("reason"))
    return validated.withColumn("reason", nullif("reason", lit("")))


def has_violation(violation_type: str) -> Column:
    """Check whether the ``reason`` from :func:`with_violations` includes ``violation_type``."""
    return col("reason").contains(f"{violation_type}:")
