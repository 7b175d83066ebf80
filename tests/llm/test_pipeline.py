"""Per-stage and end-to-end tests for the corpus pipeline. The injected documents are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martwright.llm import jobs
from martwright.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_sequences
from tests.support import assert_rows, list_scratch_tables


def run_stages(spark, docs_df, delivery_path):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, delivery_path))
        results.append(docs_df)
    return results


def is_repetitive(words):
    return sum(a == b for a, b in zip(words, words[1:])) > len(words) / 2


def test_each_stage_applies_its_transformation(spark, sample):
    documents = read_table_rows(sample, "documents")
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    longest_text = max(
        (row["text"] for row in documents if labels.get(row["doc_id"])), key=len
    )
    foreign_text = generate_text(0, 200, "cc")
    injected_rows = [
        (5000, f"{longest_text} more", "en", "src1", 0),
        (5001, foreign_text, None, "src1", 0),
    ]
    docs_df = jobs.read_table(spark, sample, "documents")
    docs_df = docs_df.union(spark.createDataFrame(injected_rows, docs_df.schema))

    *stage_dfs, packed_df = run_stages(spark, docs_df, sample)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    after_quality, after_language, after_dedup, after_mixing = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert (
        np.mean(
            [(doc_id in after_quality) == label for doc_id, label in labels.items()]
        )
        > 0.97
    )
    # Only the foreign text and repetitive texts missed by the classifier may be dropped here.
    words_by_id = {row["doc_id"]: row["text"].split() for row in documents}
    assert [
        doc_id
        for doc_id in after_quality - after_language
        if doc_id > 4999 or not is_repetitive(words_by_id[doc_id])
    ] == [5001]
    assert 5000 in after_language - after_dedup and not after_dedup - after_language
    assert (
        stage_dfs[2].select("text").distinct().count()
        == len(after_dedup)
        > 0.85 * len(after_language)
    )
    assert set(after_mixing) < set(after_dedup) and 1 < max(after_mixing.values()) <= 3

    pieces = packed_df.collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == after_mixing
    num_sequences = count_sequences(pieces, 2048)
    assert num_sequences <= 1.03 * sum(row.length for row in pieces) / 2048
    # The weight of src0 decays over the curriculum, so it must skew toward early sequences.
    src0_doc_ids = {row["doc_id"] for row in documents if row["source"] == "src0"}
    assert (
        np.mean([row.sequence_id for row in pieces if row.doc_id in src0_doc_ids])
        < 0.45 * num_sequences
    )


def test_run_matches_stages_and_cleans_up_intermediate_tables(spark, tmp_path):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(50, 1), (51, None), (None, 0)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    *stage_dfs, packed_df = run_stages(spark, docs_df, str(tmp_path))
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    tables_before = list_scratch_tables(spark)
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), packed_df.collect())
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_preserves_training_order_with_six_digit_part_numbers(spark, tmp_path):
    part_numbers = [7, 20_000, 99_999, 100_000]
    for part_number in part_numbers:
        table = pa.table({"doc_id": [part_number], "text": [generate_text(0)]})
        pq.write_table(table, tmp_path / f"part-{part_number:05d}-c000.parquet")
    packed_df = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(str(tmp_path)), str(tmp_path)
    )
    assert_rows(
        packed_df.select("sequence_id", "doc_id"), list(enumerate(part_numbers))
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample, stage):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    result = stage(spark, docs_df, sample).collect()
    if stage is corpus_pipeline.pack_sequences:
        assert sum(row.piece == 0 for row in result) == len(make_edge_case_rows())
    else:
        assert set() < set(result) <= set(docs_df.collect())
    assert stage(spark, docs_df.limit(0), sample).isEmpty()
