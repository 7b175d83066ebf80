"""Tests for top-k inner product search against a brute-force reference."""

import random

import duckdb
import numpy as np
import pytest

from martwright.llm import jobs, search
from martwright.llm.search import quantize, top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    )


def reference_search(corpus, queries, k):
    for query_id, query_vector in queries.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query_vector, vector))
            for vec_id, vector in corpus.items()
        }
        ranking = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranking[:k], 1)
        )


def test_job_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet'"
        )
        expected = connection.sql(jobs.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert len(expected) == 50
    assert_rows(jobs.nearest_embeddings(spark, sample), expected)


@pytest.mark.parametrize(
    ("low", "high", "lists", "tile_rows"),
    [
        (-1, 1, 2, 25),
        (-500, 500, 3, 1000),
        (-500, 500, 9, 4),
        (10**9, 10**9 + 1, 2, 60),
    ],
    ids=["ties", "one tile", "more lists than dimensions", "beyond doubles"],
)
def test_search_matches_brute_force(spark, low, high, lists, tile_rows):
    rng = random.Random(high)
    corpus = {
        vec_id: [rng.randint(low, high) for _ in range(7)] for vec_id in range(-20, 130)
    }
    corpus |= dict.fromkeys(range(200, 260), corpus[0])
    queries = {vec_id: corpus[vec_id] for vec_id in corpus if vec_id % 5 == 0} | {
        999: [-high] * 7
    }
    input_dfs = vectors(spark, corpus.items()), vectors(spark, queries.items())
    assert_rows(
        top_inner_products(*input_dfs, 6, lists, tile_rows),
        reference_search(corpus, queries, 6),
    )


def test_threshold_prunes_most_candidates():
    matrix = np.random.default_rng(0).integers(-200, 200, (4000, 64))
    cutoffs = np.sort(matrix[:20] @ matrix[20:].T)[:, [-10]].astype(float)
    queries = search._Vectors(np.arange(20), matrix[:20], cutoffs)
    corpus = search._Vectors(np.arange(20, 4000), matrix[20:], None)
    assert (
        search._select_candidates(queries, corpus, lists=2, k=10, slack=0.01).mean()
        < 0.06
    )


def test_handles_edge_case_vectors(spark):
    rows = [(1, [0.5, -0.0001]), (2, [1.0]), (3, []), (4, [2.0, 2.0]), (4, [1.0, 9.0])]
    rows += [(2, [1.0]), (None, [1.0]), (5, None), (6, [None, 1.0])]
    rows += [(7, [float("nan"), 1.0]), (8, [float("-inf"), 1.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    quantized_df = embeddings_df.select(
        "vec_id", quantize("embedding", 4).alias("vector")
    )
    valid_vectors = {1: [2, -1], 2: [4], 3: [], 4: [4, 36]}
    assert_rows(
        top_inner_products(quantized_df, quantized_df, 10),
        reference_search(valid_vectors, valid_vectors, 10),
    )


def test_empty_corpus_or_queries_return_no_matches(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert top_inner_products(non_empty_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, non_empty_df, 3).isEmpty()


def test_raises_when_scores_could_overflow(spark):
    large_values_df = vectors(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(ValueError, match="overflow"):
        top_inner_products(large_values_df, large_values_df, 1)
