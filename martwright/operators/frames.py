"""Small helpers for shaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import DecimalType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def scalar(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery."""
    return df.agg(aggregate).scalar()


def over_global_window(aggregate: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window to avoid computing the input twice.

    This runs in a single task. Use it only on summaries with one row per calendar period, state,
    segment or category; use :func:`scalar` on anything that grows with order volume.
    """
    return aggregate.over(Window.partitionBy())


def collect_distinct_values(df: DataFrame, column: Column) -> list:
    """Collect a column's distinct values. It must be low-cardinality, like a calendar period."""
    return [value for (value,) in df.select(column).distinct().collect()]


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to doubles for reporting. Stored tables keep their exact decimals."""
    return df.selectExpr(
        *(
            (
                f"double(`{column.name}`) AS `{column.name}`"
                if isinstance(column.dataType, DecimalType)
                else f"`{column.name}`"
            )
            for column in df.schema
        )
    )


def table_row_counts(
    tables: Mapping[str, DataFrame], sum_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables.

    If given, ``sum_cols`` maps table names to a column whose sum is reported as ``total``.
    """
    summaries = []
    for name, table in tables.items():
        columns = [lit(name).alias("table_name"), count("*").alias("row_count")]
        if sum_cols is not None:
            total = F.sum(sum_cols[name]) if name in sum_cols else lit(None)
            columns.append(total.cast("double").alias("total"))
        summaries.append(table.select(*columns))
    return union_all(summaries)
