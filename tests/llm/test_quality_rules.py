"""Tests for quality rule counts, quantile sketch accuracy and adaptive outlier thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from martwright.llm import jobs, sketches
from martwright.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def make_symbol_heavy_text(seed):
    return " ".join(f"#{word}" for word in generate_text(seed).split())


def test_job_matches_reference_counts_and_labels(spark, sample):
    rows = jobs.quality_verdicts(spark, sample).collect()
    expected = [
        (doc["doc_id"], *reference_counts(doc["text"]))
        for doc in read_table_rows(sample, "documents")
    ]
    assert_rows([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    for label in (0, 1):
        eligible_rows = [
            row
            for row in rows
            if not row.base_failed and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.kept == label for row in eligible_rows]) > 0.97


def test_counts_and_filters_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (60, "a b c a b c a b x a b c"), (61, "a a a a")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    verdicts_df = evaluate_quality_rules(docs_df)
    expected = [(row[0], *reference_counts(row[1])) for row in rows]
    assert_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    valid_rows = [
        row for row in docs_df.collect() if not reference_counts(row.text)[-1]
    ]
    assert_rows(filter_by_quality_rules(docs_df, verdicts_df), valid_rows)


def test_outlier_thresholds_adapt_to_language_and_source(spark):
    rows = [(n, generate_text(n), "aa", "web") for n in range(120)]
    rows += [(n, make_symbol_heavy_text(n), "aa", None) for n in range(120, 145)]
    group_by_doc_id = {
        201: ("aa", "web"),
        202: ("aa", None),
        203: ("aa", "rare"),
        204: ("zz", "rare"),
    }
    rows += [
        (doc_id, make_symbol_heavy_text(0), *group)
        for doc_id, group in group_by_doc_id.items()
    ]
    rows += [
        (205, " ".join(generate_text(1, 40).replace(" ", "")[:150:2]), "aa", "web")
    ]
    verdicts_df = evaluate_quality_rules(
        make_documents_df(spark, rows), min_documents=20, max_repeat_percent=100
    )
    drop_reasons = {
        row.doc_id: row.outliers.split(",")[0]
        for row in verdicts_df.collect()
        if not row.kept
    }
    assert drop_reasons == {
        201: "symbols",
        203: "symbols",
        204: "symbols",
        205: "word_length",
    }


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 4) for _ in range(1700)]
    rows = [(n % 5, value) for n, value in enumerate([*values, None])]
    df = spark.createDataFrame(rows, "batch int, value double")
    merged_df = sketches.merge(sketches.build_sketches(df, ["batch"], "value"), [])
    assert_rows(merged_df, sketches.build_sketches(df, [], "value").collect())
    probabilities = {"low": 0.125, "middle": 0.5, "high": 0.875, "top": 1.0}
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    count, *estimates = sketches.estimate_quantiles(
        merged_df, [], probabilities
    ).first()
    assert count == 2000 and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality_rules(
        make_documents_df(spark, []),
        evaluate_quality_rules(make_documents_df(spark, [])),
    ).isEmpty()
