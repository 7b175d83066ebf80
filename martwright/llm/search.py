"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The method follows Cao and Wang (PODC 2004). The dimensions are split into slices, and each slice
produces a list of partial scores per query. The partial scores sum to the full inner products.

1. Gather the top entries of every list. Their k-th best score is a safe cutoff.
2. Send the cutoff to all lists. A row can only reach it by scoring ``cutoff / lists`` in at least
   one list, so collect those entries and use them to compute an upper bound on each row's score.
3. Compute exact integer scores for the rows whose upper bound still reaches the cutoff.

Queries and rows are cogrouped into tiles of bounded size. A tile holds all lists for its rows, so
the last two phases need no shuffle between them, and clusters of similar rows are pruned locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from martwright.operators.ranking import top_per_group
from martwright.sources.scratch import materialize_all

_SCORE_LIMIT = 9 * 10**18
_SCORE_BATCH_SIZE = 2**19
_PAIR_BATCH_SIZE = 2**13
_RESULT_COLUMNS = ["query_id", "vec_id", "score"]


def quantize(vector: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))

    return transform(vector, quantize_component)


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    lists: int = 2,
    tile_rows: int = 8192,
    vec_id: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return each query's top ``k`` rows: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have integer ids and integer vectors; see :func:`quantize`. A row with the query's
    own id is excluded, ties go to the smaller id, and a query with fewer than ``k`` candidates
    returns all of them.

    Rows with a null id, vector or component are ignored. Duplicate ids use the minimum vector.
    Short or empty vectors are zero-padded. Raises ``ValueError`` if the vector norms are large
    enough that a score could overflow 64 bits.
    """
    if min(k, lists, tile_rows) < 1:
        raise ValueError("k, lists and tile_rows must be at least 1")
    rows, queries = materialize_all(
        *(_clean_vectors(df, vec_id, vector) for df in (rows, queries))
    )
    row_stats = _compute_vector_stats(rows)
    query_stats = _compute_vector_stats(queries)
    if row_stats.norm * query_stats.norm > _SCORE_LIMIT:
        raise ValueError("scores may overflow 64 bits; quantize with a smaller scale")
    num_dims = max(row_stats.width, query_stats.width)
    # Partial scores use floating point. This tolerance exceeds their worst-case rounding error.
    slack = (num_dims + lists) * 2.0**-50 * row_stats.norm * query_stats.norm
    row_blocks, query_blocks = (
        max(ceil(stats.rows / tile_rows), 1) for stats in (row_stats, query_stats)
    )

    def find_top_k(
        query_df: DataFrame, selector: Callable[[_Vectors, _Vectors], np.ndarray]
    ) -> DataFrame:
        def search_tile(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
            return _search(
                _Vectors.of(query_table, num_dims),
                _Vectors.of(row_table, num_dims),
                selector,
                k,
            )

        left = query_df.withColumns(
            {"across": _own(query_blocks), "down": _explode_block_ids(row_blocks)}
        )
        right = rows.withColumns(
            {"across": _explode_block_ids(query_blocks), "down": _own(row_blocks)}
        )
        tiles = left.groupBy("across", "down").cogroup(right.groupBy("across", "down"))
        tile_results = tiles.applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        )
        return top_per_group(tile_results, ["query_id"], [desc("score"), "vec_id"], k)

    initial_top_k = find_top_k(
        queries, partial(_select_top_k_per_list, lists=lists, k=k)
    )
    cutoffs = initial_top_k.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS cutoff"
    )
    queries_with_cutoff = queries.join(cutoffs, "id", "left").fillna(
        {"cutoff": -_SCORE_LIMIT}
    )
    top_k = find_top_k(
        queries_with_cutoff, partial(_select_candidates, lists=lists, k=k, slack=slack)
    )
    return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _clean_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors = df.select(
        col(vec_id).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    valid = vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _compute_vector_stats(vectors: DataFrame):
    return vectors.selectExpr(
        "count(*) AS rows",
        "zeroifnull(max(size(vector))) AS width",
        "zeroifnull(sqrt(max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)))) AS norm",
    ).first()


def _own(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray
    cutoffs: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, num_dims: int) -> _Vectors:
        vectors = table["vector"].combine_chunks()
        matrix = np.zeros((len(table), num_dims), np.int64)
        value_mask = np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]
        matrix[value_mask] = vectors.flatten().to_numpy()
        cutoffs = (
            table["cutoff"] if "cutoff" in table.column_names else np.zeros(len(table))
        )
        return cls(table["id"].to_numpy(), matrix, np.asarray(cutoffs, float)[:, None])


def _search(
    queries: _Vectors,
    rows: _Vectors,
    selector: Callable[[_Vectors, _Vectors], np.ndarray],
    k: int,
) -> pa.Table:
    """Compute exact scores for the pairs selected by ``selector``, in batches of queries."""
    results = [np.empty((3, 0), np.int64)]
    if len(rows.ids):
        batch_size = max(_SCORE_BATCH_SIZE // len(rows.ids), 1)
        for start in range(0, len(queries.ids), batch_size):
            batch = _Vectors(*(array[start : start + batch_size] for array in queries))
            results.append(_rerank_candidates(batch, rows, selector(batch, rows), k))
    return pa.table(list(np.concatenate(results, axis=1)), _RESULT_COLUMNS)


def _score_lists(queries: _Vectors, rows: _Vectors, lists: int) -> Iterator[np.ndarray]:
    is_self_match = queries.ids[:, None] == rows.ids
    slices = (
        np.array_split(vectors.matrix, lists, axis=1) for vectors in (queries, rows)
    )
    for query_slice, row_slice in zip(*slices):
        scores = query_slice.astype(float) @ row_slice.astype(float).T
        scores[is_self_match] = -np.inf
        yield scores


def _select_top_k_per_list(
    queries: _Vectors, rows: _Vectors, lists: int, k: int
) -> np.ndarray:
    """Select each list's top ``k`` rows for full scoring, since partial scores can be negative."""
    mask = np.zeros((len(queries.ids), len(rows.ids)), bool)
    effective_k = min(k, len(rows.ids))
    for scores in _score_lists(queries, rows, lists):
        np.put_along_axis(
            mask, scores.argpartition(-effective_k)[:, -effective_k:], True, axis=1
        )
    return mask


def _select_candidates(
    queries: _Vectors, rows: _Vectors, lists: int, k: int, slack: float
) -> np.ndarray:
    """Select the rows that pass the uniform threshold in any list and can still reach the cutoff."""
    cutoffs = queries.cutoffs
    threshold = cutoffs / lists - slack
    pass_counts, upper_bounds = 0, 0.0
    for scores in _score_lists(queries, rows, lists):
        pass_counts = pass_counts + (scores >= threshold)
        upper_bounds = upper_bounds + np.maximum(scores, threshold)
    if len(rows.ids) >= k:
        # A row that passed in every list has a known score; the k-th best can tighten the cutoff.
        known_scores = np.where(pass_counts == lists, upper_bounds, -np.inf)
        cutoffs = np.maximum(cutoffs, np.partition(known_scores, -k)[:, [-k]] - slack)
    return (pass_counts > 0) & (upper_bounds + slack >= cutoffs)


def _rerank_candidates(
    queries: _Vectors, rows: _Vectors, mask: np.ndarray, k: int
) -> np.ndarray:
    """Return the query ids, row ids and exact scores of each query's top ``k`` rows in ``mask``."""
    query_idx, row_idx = np.nonzero(mask & (queries.ids[:, None] != rows.ids))
    scores = np.empty(len(query_idx), np.int64)
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = np.einsum(
            "ij,ij->i", queries.matrix[query_idx[batch]], rows.matrix[row_idx[batch]]
        )
    order = np.lexsort((rows.ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k]
    return np.stack(
        [queries.ids[query_idx[top_k]], rows.ids[row_idx[top_k]], scores[top_k]]
    )
