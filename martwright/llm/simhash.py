"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and a range join on bit counts.

Each fingerprint is split into segments, whose bit counts map it to a point on an integer grid.
Flipping a bit moves the point by one step, so the Manhattan distance between two points never
exceeds the Hamming distance between their fingerprints. An equi-join on grid cells finds nearby
points, and the exact Hamming distance is computed only for those candidate pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct
from xxhash import xxh64_intdigest

from martwright.llm.rows import row_key, deduplicate_by_key, unpack_row
from martwright.llm.texts import map_texts
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join, without
from martwright.sources.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, including duplicates. A text shorter than a shingle is
    treated as one shingle, and a text without words has fingerprint zero.
    """
    return map_texts(partial(_fingerprint, shingle_words=shingle_words), "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its group.

    A group is a connected component, with edges between fingerprints at most ``max_distance`` bits
    apart. Null and empty texts share fingerprint zero and are linked as usual. Duplicate rows are
    preserved. Rows with a null id are also linked; ``component_id`` is null if all of a group's ids
    are null.
    """
    simhash = fingerprint(text, shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(col(doc_id).alias("id"), simhash))
    return _with_group_minimum(fingerprints, "id", max_distance).select(
        col("id").alias(doc_id), "fingerprint", col("minimum").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group from :func:`near_duplicate_groups`.

    The row with the minimum id (nulls last) is kept once, even if that row or its id is duplicated.
    Null and empty texts are deduplicated to a single row.
    """
    key = row_key(doc_id, text)
    sort_key = struct(
        isnull(doc_id).alias("unnamed"), col(doc_id).alias("id"), key.alias("key")
    )
    fingerprints = materialize(
        docs.select(
            sort_key.alias("claim"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    duplicates = _with_group_minimum(fingerprints, "claim", max_distance).filter(
        "claim.key <> minimum.key"
    )
    rows = deduplicate_by_key(docs, key, fingerprints.select("claim.key"))
    return unpack_row(without(rows, materialize(duplicates.select("claim.key")), "key"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Two points are within a given Manhattan distance if and only if their neighborhoods of half that
    radius share a cell. Narrow segments give a finer grid: with two bits, unrelated fingerprints
    collide with probability about 2^-35, and even a dense cluster of near-duplicates is spread over
    many cells.
    """
    if segment_bits not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segment_bits must be 2, 4, 8, 16 or 32, and max_distance at least 0"
        )
    cells_by_radius = [
        fingerprints.select("fingerprint", _grid_cell_id(segment_bits).alias("cell"))
    ]
    for radius in range((max_distance + 1) // 2):
        expanded = _expand_to_adjacent_cells(cells_by_radius[-1], segment_bits)
        cells_by_radius.append(expanded.distinct() if radius else expanded)
    left = cells_by_radius[-1].withColumnRenamed("fingerprint", "a")
    right = cells_by_radius[max_distance // 2].withColumnRenamed("fingerprint", "b")
    # Force a sort-merge join: Spark estimates one cell per point, not dozens, and would broadcast.
    candidates = left.join(right.hint("merge"), "cell")
    verified = candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    return verified.select("a", "b").distinct()


def _with_group_minimum(
    fingerprints: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """Add each group's ``minimum`` of ``value_col``. Fingerprints are deduplicated before joining."""
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value_col).alias("own"))
    )
    components = connected_components(
        vertices, "fingerprint", find_near_duplicate_pairs(vertices, max_distance)
    )
    minima = components.groupBy("component").agg(F.min("own").alias("minimum"))
    # Force sort-merge joins: each side has about one row per document, but its files are small
    # enough that Spark would broadcast it.
    labels = lookup_join(components, minima.hint("merge"), "component", "inner")
    labels = labels.select("fingerprint", "minimum")
    return lookup_join(fingerprints, labels.hint("merge"), "fingerprint", "inner")


def _grid_cell_id(segment_bits: int) -> Column:
    """Encode the segments' bit counts as the digits of one number in base ``segment_bits + 1``."""
    digits = (
        f"bit_count(shiftrightunsigned(fingerprint, {shift}) & {2**segment_bits - 1}L)"
        f" * {(segment_bits + 1) ** axis}L"
        for axis, shift in enumerate(range(0, 64, segment_bits))
    )
    return expr(" + ".join(digits))


def _expand_to_adjacent_cells(points: DataFrame, segment_bits: int) -> DataFrame:
    """Replicate each point to its own cell and every adjacent grid cell."""
    base = segment_bits + 1
    offsets = [(1, 0)] + [
        (base**axis, step) for axis in range(64 // segment_bits) for step in (-1, 1)
    ]
    offsets_sql = ", ".join(f"({stride}L, {step})" for stride, step in offsets)
    return (
        points.selectExpr("*", f"inline(array({offsets_sql})) AS (stride, step)")
        .filter(f"(cell div stride) % {base} + step BETWEEN 0 AND {segment_bits}")
        .selectExpr("fingerprint", "cell + step * stride AS cell")
    )


def _fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
