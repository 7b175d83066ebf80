"""Test helpers for building small input deliveries and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.definitions import definition
from martwright.schema import (
    CAMPAIGN_SENDS,
    CSV_RECORDS,
    DELETE_REQUESTS,
    FOLLOWUP_ORDERS,
    ORDER_UPDATES,
    RAW_TABLES,
    Table,
)
from martwright.sources.staging import staged_path

DELIVERED_TABLES = (
    *RAW_TABLES,
    *(ORDER_UPDATES, CSV_RECORDS, DELETE_REQUESTS, CAMPAIGN_SENDS, FOLLOWUP_ORDERS),
)

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def sample_delivery_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample delivery {scale}."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*"))


def parametrize_deliveries(*fixture_names: str):
    """Parametrize a test over the named delivery fixtures, passing each as ``source``."""
    return pytest.mark.parametrize("source", fixture_names, indirect=True)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of ``table``.

    Timestamps may be ISO strings and decimals may be plain numbers. Omitted trailing columns
    are null.
    """

    def convert(value, data_type):
        if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
            return at(value)
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return value

    records = [
        {
            field.name: convert(value, field.type)
            for field, value in zip(table.fields, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.struct))


def write_delivery(
    output_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write a delivery as Parquet and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in DELIVERED_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            staged_path(str(output_dir), table),
        )
    return str(output_dir)


def run_sql(source: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a delivery and return its schema (in Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in DELIVERED_TABLES:
            path = Path(staged_path(source, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.staging_name} AS FROM '{files}'")
        result = connection.sql(statement)
        types = [str(data_type).lower() for data_type in result.types]
        types = [_SPARK_TYPE_NAMES.get(name, name) for name in types]
        return list(zip(result.columns, types)), result.fetchall()


def query(source: str, name: str, select: str = "SELECT * FROM t") -> list[tuple]:
    """Return the rows of ``select``, with the SQL definition ``name`` available as CTE ``t``."""
    return run_sql(source, f"WITH t AS ({definition(name)}) {select}")[1]


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small float tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(map(_same_value, left, right))
        assert rows_match, f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, source: str, statement: str) -> None:
    expected_dtypes, expected_rows = run_sql(source, statement)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"got {actual_df.dtypes}, expected {expected_dtypes}"
    assert_rows(actual_df, expected_rows)


def executed_plan(df: DataFrame) -> str:
    """Run ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[Callable[[str, str], int]]:
    """Yield a function that sums a SQL metric over the plan nodes matching a regex.

    The function covers queries run inside the ``with`` block and must be called after it exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def sum_metric(metric_name: str, node_pattern: str) -> int:
        counts = []
        for execution_id in range(start_id, end_id):
            text = (
                status_store.executionMetrics(execution_id)
                .mkString(";")
                .replace(",", "")
            )
            metric_values = dict(re.findall(r"(\d+) -> (\d+)", text))
            for node in as_java(status_store.planGraph(execution_id).allNodes()):
                if re.search(node_pattern, node.desc()):
                    accumulator_ids = (
                        m.accumulatorId()
                        for m in as_java(node.metrics())
                        if m.name() == metric_name
                    )
                    counts += [
                        int(metric_values.get(str(accumulator_id), 0))
                        for accumulator_id in accumulator_ids
                    ]
        return sum(counts)

    start_id = get_last_execution_id()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield sum_metric
    end_id = get_last_execution_id()


def _same_value(left, right) -> bool:
    if None not in (left, right) and (
        isinstance(left, float) or isinstance(right, float)
    ):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list:
    def normalise(value):
        return round(float(value), 7) if isinstance(value, (float, Decimal)) else value

    return [(value is None, normalise(value)) for value in row]
