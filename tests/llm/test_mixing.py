"""Tests mix targets against a reference implementation, and positions against schedule integrals."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from martwright.llm import jobs
from martwright.llm.mixing import apply_mix, plan_mix, schedule_by_source
from martwright.llm.texts import word_count
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3.0 * sizes[source]
            del weights[source]


def assert_mix_matches_targets(plan, documents):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, size, source in documents:
        sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_targets(sizes)
    rows = plan.collect()
    expected = [
        (doc_id, size, sizes[source], targets[source])
        for doc_id, size, source in documents
    ]
    assert_rows([row[:4] for row in rows], expected)
    source_by_doc_id = {doc_id: source for doc_id, _, source in documents}
    for row in rows:
        assert row.taken in [epochs * row.size for epochs in range(4)]
        sampled_sizes[source_by_doc_id[row.doc_id]] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in sizes
    )


def test_job_meets_source_targets(spark, sample):
    rows = read_table_rows(sample, "documents")
    documents = [
        (row["doc_id"], len(words(row["text"])), row["source"]) for row in rows
    ]
    assert_mix_matches_targets(jobs.source_mix(spark, sample), documents)


def test_plan_redistributes_excess_and_is_deterministic(spark):
    counts = {"B": 300, "a": 2, "b": 35, "": 9, "～": 21, "\U0001f600": 60, None: 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    documents = [(n, n % 9, source) for n, source in enumerate(sources)] + [
        (999, 0, "mute")
    ]
    docs = make_documents_df(
        spark, [(n, "w " * size or None, None, source) for n, size, source in documents]
    )
    plan = jobs.plan_curriculum(docs)
    assert_mix_matches_targets(plan, documents)
    assert sorted(jobs.plan_curriculum(docs.repartition(3)).collect()) == sorted(
        plan.collect()
    )


def test_each_source_follows_its_schedule(spark):
    schedules = {
        "early": [4, 0],
        "late": [0, 0, 6],
        "paused": [3, 0, 0, 3],
        "level": [1],
    }
    rows = [(n, "w", None, [*schedules, "unlisted"][n % 5]) for n in range(2000)]
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, lit(1), schedule_by_source(schedules), share=0.5)
    mixed = apply_mix(docs, plan, "position").collect()
    assert [row.position for row in mixed] == sorted(row.position for row in mixed)

    times = (np.arange(6000) + 0.5) / 6000
    rates = {
        s: np.interp(times, np.linspace(0, 1, len(w)), w) for s, w in schedules.items()
    }
    scale = 1000 / sum(rate.sum() for rate in rates.values())
    for cutoff in (0.1, 0.4, 0.6, 0.85, 1.0):
        actual = Counter(row.source for row in mixed if row.position <= cutoff)
        expected = {
            source: scale * rate[times < cutoff].sum() for source, rate in rates.items()
        }
        assert dict.fromkeys(rates, 0) | actual == pytest.approx(expected, abs=0.501)


def test_edge_case_rows_are_upsampled_unchanged(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    plan = plan_mix(docs, word_count("text"), array(lit(1)), share=2, max_epochs=2)
    assert all(row.taken == 2 * row.size for row in plan.collect())
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    non_blank_rows = [row for row in docs.collect() if words(row.text)]
    assert_rows([row for row in mixed.collect() if words(row.text)], non_blank_rows * 2)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_corpus_has_zero_targets(spark, rows):
    plan = jobs.plan_curriculum(make_documents_df(spark, rows))
    assert_rows(
        plan.select("doc_id", "target", "taken"), [(row[0], 0.0, 0) for row in rows]
    )
