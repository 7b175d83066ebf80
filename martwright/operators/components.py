"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from martwright.operators.joins import lookup_join, hint_shuffle_if_large
from martwright.sources.scratch import materialize


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component`` (the component's minimum node ID) and ``component_size`` to ``nodes``.

    ``edges`` has the columns ``a`` and ``b``. Each iteration maps every node to whichever of itself
    and its neighbours has the lowest hash. This removes a constant fraction of the nodes for any
    graph topology, so even a long chain converges in a few iterations, each cheaper than the last.
    """
    mappings = []
    edges = materialize(_normalise_edges(edges))
    while not edges.isEmpty():
        mapping = hint_shuffle_if_large(
            materialize(_min_neighbours(edges, seed=len(mappings)))
        )
        mappings.append(mapping)
        edges = materialize(
            _normalise_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    # Compose the mappings in reverse so that each join is bounded by the size of its iteration.
    labelled = nodes.withColumn("_label", col(node_col))
    if mappings:
        composed_mapping = mappings.pop()
        while mappings:
            composed_mapping = _relabel_nodes(mappings.pop(), "to", composed_mapping)
        labelled = _relabel_nodes(labelled, "_label", composed_mapping)
    labelled = materialize(labelled)
    components = labelled.groupBy("_label").agg(
        F.min(node_col).alias("component"), count("*").alias("component_size")
    )
    return lookup_join(labelled, components.hint("merge"), "_label", "inner").drop(
        "_label"
    )


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node (``at``) to the lowest-hash node (``to``) among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("at"), least(*hashed_endpoints).alias("best")
        )
        .groupBy("at")
        .agg(F.min("best")["node"].alias("to"))
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return ordered.distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply ``mapping`` to the nodes in ``column``, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("at").alias(column), col("to").alias("_to"))
    return (
        lookup_join(df, lookup, column)
        .withColumn(column, coalesce("_to", column))
        .drop("_to")
    )
