"""Tests that every corpus job accounts for all edge-case rows and accepts empty input."""

from collections import Counter

import pytest

from martwright.catalog import discover_jobs
from martwright.session import run_concurrently
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

JOBS = discover_jobs("martwright.llm.jobs")


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    vectors = [(0, [1.0]), (1, [2.0, 1.0]), (100, None), (None, [1.0])]
    tables = {
        "documents": make_documents_df(spark, make_edge_case_rows()),
        "labels": spark.createDataFrame(
            [(50, 1), (0, 0), (51, None)], "doc_id long, quality int"
        ),
        "embeddings": spark.createDataFrame(
            vectors, "vec_id long, embedding array<float>"
        ),
    }
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{edge_case_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty_dir}/{name}.parquet")
    return str(edge_case_dir), str(empty_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_edge_case_and_empty_tables(spark, deliveries, name):
    edge_case_df, empty_df = run_concurrently(
        spark, lambda source: JOBS[name](spark, source), deliveries
    )
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
    if name == "nearest_embeddings":
        assert edge_case_df.collect() == [(0, 1, 1, 2 * 1024**2)]
    else:
        per_doc_df = (
            edge_case_df.filter("piece = 0")
            if "piece" in edge_case_df.columns
            else edge_case_df
        )
        assert Counter(row[0] for row in per_doc_df.collect()) == Counter(
            row[0] for row in make_edge_case_rows()
        )
