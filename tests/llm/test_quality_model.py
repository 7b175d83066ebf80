"""Tests for the quality classifier's update rule and holdout accuracy. Low-quality text is synthetic."""

import numpy as np
import pytest

from martwright.llm import jobs
from martwright.llm.quality_model import (
    Ftrl,
    classify_quality,
    filter_by_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    assign_fold,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def make_repetitive_text(text):
    return " ".join(word for word in text.split()[::8] for _ in range(8))


def make_training_data(spark, end_id=240):
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_text(n) if n % 3 else make_repetitive_text(generate_text(n)))
            for n in range(100, end_id)
        ],
    )
    return docs_df, labels(spark, [(n, int(n % 3 > 0)) for n in range(100, end_id)])


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_ftrl_minimises_regularised_loss_at_each_step():
    """The weights match a grid search that minimises past gradients, proximal terms and penalties."""
    ftrl = Ftrl(0.7, 0.4, 0.15, 0.3)
    state = np.zeros((2, 1))
    feature_indices = np.array([0])
    grid = np.linspace(-3, 3, 60_001)
    loss = ftrl.l1 * abs(grid) + (ftrl.l2 + ftrl.beta / ftrl.alpha) / 2 * grid**2
    squared_gradient_sum = 0
    for value, label in [(0.2, 1), (1.0, 1), (0.5, 1), (2.0, 0), (0.7, 0), (1.0, 1)]:
        (weight,) = ftrl.weights(*state)
        assert weight == pytest.approx(grid[loss.argmin()], abs=1e-4)
        gradient = (1 / (1 + np.exp(-weight * value)) - label) * value
        sigma = (
            (squared_gradient_sum + gradient**2) ** 0.5 - squared_gradient_sum**0.5
        ) / ftrl.alpha
        loss = loss + gradient * grid + sigma / 2 * (grid - weight) ** 2
        squared_gradient_sum += gradient**2
        ftrl.update(state, feature_indices, np.array([value]), label)


def test_job_is_accurate_on_held_out_documents(spark, sample):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    rows = jobs.quality_scores(spark, sample).collect()
    assert len(rows) == len(read_table_rows(sample, "documents"))
    for row in rows:
        assert row.held_out == (assign_fold(row.doc_id, 5) == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_training_excludes_held_out_labels(spark):
    docs_df, _ = make_training_data(spark)
    held_out_labels_df = labels(
        spark, [(n, 0) for n in range(240) if assign_fold(n, 5) == 0]
    )
    assert not jobs.fit_quality(docs_df, held_out_labels_df).weights.any()


def test_detects_repetition_in_unseen_vocabulary_and_at_end_of_long_text(spark):
    model = train_quality_model(*make_training_data(spark))
    clean_rows = [(1, generate_text(1, 80, "cc")), (1, generate_text(1, 80, "cc"))]
    repetitive_rows = [
        (2, make_repetitive_text(generate_text(2, 80, "cc"))),
        (
            3,
            f"{generate_text(3, 2000)} {make_repetitive_text(generate_text(4, 80_000))}",
        ),
    ]
    filtered_df = filter_by_quality(
        with_conflicting_columns(
            make_documents_df(spark, clean_rows + repetitive_rows)
        ),
        model,
    )
    assert_rows(
        filtered_df,
        with_conflicting_columns(make_documents_df(spark, clean_rows)).collect(),
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, [(n, f"word{n}") for n in range(300)])
    labels_df = labels(spark, [(n, n % 2) for n in range(900)])
    first_model, second_model = (
        train_quality_model(docs_df.repartition(n), labels_df.repartition(n), 20, 2, 10)
        for n in (1, 5)
    )
    assert (first_model.weights == second_model.weights).all()
    # Each example has a unique word feature; all share one shape feature and the bias.
    assert 20 <= np.count_nonzero(first_model.weights) <= 22


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    label_rows = [
        (0, 0),
        (1, 0),
        (50, 1),
        (54, 1),
        (54, 0),
        (51, None),
        (52, 7),
        (None, 1),
        (999, 1),
    ]
    model = train_quality_model(
        docs_df, with_conflicting_columns(labels(spark, label_rows)), passes=1
    )
    rows = classify_quality(docs_df, model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < row.score < 1 for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


def test_empty_training_set_produces_neutral_scores(spark):
    model = train_quality_model(make_documents_df(spark, []), labels(spark, []))
    assert (
        classify_quality(make_documents_df(spark, [(1, "text")]), model).first().score
        == 0.5
    )
    assert classify_quality(make_documents_df(spark, []), model).isEmpty()
