"""Count and connect items that share large baskets without materializing every pair.

Items with identical basket sets form an equivalence class. Each basket's classes are hashed into
tiles, and each task compares two tiles by matrix multiplication, emitting only a count and one
spanning edge per class. The computation is still quadratic in the number of classes per basket,
but the row count is reduced by a factor of the tile size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, explode

from martwright.operators.frames import union_all
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_CLASSES = 2048
_BASKET_BLOCK_SIZE = 1024


def build_overlap_edges(items: DataFrame, min_shared: int) -> DataFrame:
    """Build edges that connect items sharing at least ``min_shared`` baskets.

    Each ``item`` has a ``mask``, a sorted array of its baskets. The returned ``(a, b)`` edges
    preserve the connected components of the full overlap graph. Summing ``partners`` by ``a``
    gives each item's degree in that graph.
    """

    def compare_tile_pair(tiles: pa.Table) -> pa.Table:
        return _compare_tiles(tiles, min_shared)

    eligible = items.filter(F.size("mask") >= min_shared)
    classes = materialize(
        eligible.groupBy("mask").agg(
            F.min("item").alias("leader"), count("*").alias("members")
        )
    )
    # Prefix filter: a pair is counted in its first shared basket, which cannot be among the last
    # min_shared - 1 baskets of either mask.
    prefix = F.slice("mask", 1, F.size("mask") - min_shared + 1)
    class_baskets = classes.withColumn("basket", explode(prefix))
    tile_counts = class_baskets.groupBy("basket").agg(
        ceil(count("*") / TILE_CLASSES).alias("tiles")
    )
    tiled = lookup_join(class_baskets, tile_counts, "basket", "inner").selectExpr(
        "*",
        "pmod(xxhash64(leader), tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    item_type = classes.schema["leader"].dataType.simpleString()
    comparisons = materialize(
        tiled.selectExpr(
            "*", "least(tile, other) AS low", "greatest(tile, other) AS high"
        )
        .groupBy("basket", "low", "high")
        .applyInArrow(
            compare_tile_pair, f"leader {item_type}, root {item_type}, reach long"
        )
    )
    degrees = comparisons.groupBy("leader").agg((F.sum("reach") - 1).alias("partners"))
    member_edges = lookup_join(
        eligible, classes.join(degrees, "leader"), "mask", "inner"
    )
    return union_all(
        [
            member_edges.selectExpr("item AS a", "leader AS b", "partners"),
            comparisons.selectExpr("leader AS a", "root AS b").distinct(),
        ]
    )


def _compare_tiles(tiles: pa.Table, min_shared: int) -> pa.Table:
    """Return each linked class's count of overlapping items (``reach``) and component ``root``."""
    basket, low, high = (tiles[name][0].as_py() for name in ("basket", "low", "high"))
    tile_rows = [
        np.flatnonzero(tiles["tile"].to_numpy() == tile) for tile in (low, high)
    ]
    masks = [tiles["mask"].combine_chunks().take(indices) for indices in tile_rows]
    common_baskets = np.intersect1d(*(mask.flatten().to_numpy() for mask in masks))

    def count_shared(baskets: np.ndarray) -> np.ndarray:
        counts = np.zeros(list(map(len, tile_rows)), np.float32)
        for left, right in zip(
            *(_iter_incidence_blocks(mask, baskets) for mask in masks)
        ):
            counts += left @ right.T
        return counts

    is_first_shared = count_shared(common_baskets[common_baskets < basket]) == 0
    adjacency = is_first_shared & (
        count_shared(common_baskets[common_baskets >= basket]) >= min_shared
    )
    class_sizes = tiles["members"].to_numpy()
    overlap_counts = np.zeros(len(tiles), np.int64)
    overlap_counts[tile_rows[0]] = np.einsum(
        "ij,j", adjacency, class_sizes[tile_rows[1]]
    )
    overlap_counts[tile_rows[1]] = np.einsum(
        "ij,i", adjacency, class_sizes[tile_rows[0]]
    )
    roots = tiles["leader"].take(
        _find_component_roots(adjacency, *tile_rows, len(tiles))
    )
    return pa.table(
        {"leader": tiles["leader"], "root": roots, "reach": overlap_counts}
    ).filter(overlap_counts > 0)


def _iter_incidence_blocks(
    masks: pa.ListArray, baskets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the class-by-basket incidence matrix, one block of baskets at a time."""
    row_indices = masks.value_parent_indices().to_numpy()
    basket_ids = masks.flatten().to_numpy()
    for start in range(0, len(baskets), _BASKET_BLOCK_SIZE):
        block = baskets[start : start + _BASKET_BLOCK_SIZE]
        matrix = np.zeros((len(masks), len(block)), np.float32)
        in_block = np.isin(basket_ids, block)
        matrix[row_indices[in_block], block.searchsorted(basket_ids[in_block])] = 1
        yield matrix


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, size: int
) -> np.ndarray:
    """Find the lowest index in each class's connected component using label propagation."""
    roots = np.arange(size, dtype=np.int32)
    while True:
        previous_roots = roots.copy()
        for nodes, neighbours, matrix in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            min_labels = np.where(matrix, roots[neighbours], size).min(
                axis=1, initial=size
            )
            np.minimum.at(roots, roots[nodes], min_labels)
            roots = roots[roots]
        if (roots == previous_roots).all():
            return roots
