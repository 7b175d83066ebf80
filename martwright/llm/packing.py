"""Bin packing of document pieces into training sequences, using linear grouping and best fit.

The plan is built from the length histogram (:mod:`martwright.llm.configurations`). Its slots,
sorted by length, map one-to-one to the pieces sorted by length. A range sort assigns each piece a
rank that determines its slot, regardless of how many pieces share a length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    call_function,
    col,
    collect_list,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from martwright.functions import ColumnOrName
from martwright.llm.configurations import SequenceRun, plan_sequences
from martwright.llm.prefix import lookup_interval, with_prefix_sums
from martwright.llm.rows import unpack_row, pack_row
from martwright.sources.scratch import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    order: Sequence[ColumnOrName],
    phases: int = 1,
    groups: int = 512,
    small_share: float = 1 / 16,
    length: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Lengths above ``small_share`` of the capacity are rounded up within groups of equal cardinality,
    to at most ``groups`` sizes, and packed by the configuration linear program. Shorter pieces fill
    the remaining space by best fit.

    ``order`` breaks ties between equal lengths, nulls first. To preserve a curriculum, use a few
    ``phases``: the order is split into that many equal ranges, packed separately and numbered
    consecutively. Every row is placed, including duplicates, except that pieces whose length is
    null or below 1 get nulls. Raises ``ValueError`` if a piece exceeds the capacity.
    """
    if min(capacity, phases, groups) < 1:
        raise ValueError("capacity, phases and groups must be at least 1")
    materialized_df = materialize(
        pieces.select(
            pack_row(),
            col(length).cast("long").alias("length"),
            struct(*order).alias("order"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    lengths_df = _with_phase(materialized_df.drop("row").filter("length > 0"), phases)
    counts_df = lengths_df.groupBy("phase", least("length", lit(capacity + 1))).count()
    histograms = defaultdict(dict)
    for phase, size, count in counts_df.collect():
        if size > capacity:
            raise ValueError(
                f"{count} pieces are longer than the capacity of {capacity}"
            )
        histograms[phase][size] = count
    plans = {
        phase: plan_sequences(histogram, capacity, groups, small_share)
        for phase, histogram in sorted(histograms.items())
    }
    ranked_df, _ = with_prefix_sums(
        lengths_df, ["phase", "length", "order", "serial"], {"rank": lit(1)}
    )
    placements_df = ranked_df.select("serial", *_placement_for_rank(plans))
    packed_df = materialized_df.select("serial", "row").join(
        placements_df, "serial", "left"
    )
    return unpack_row(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and ordered piece ``lengths``.

    No padding is added. A sequence has at most ``capacity`` pieces, so group sizes stay small.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    by_sequence = packed_df.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return by_sequence.agg(sorted_pieces.alias("pieces")).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
        "pieces.length AS lengths",
    )


def _with_phase(df: DataFrame, phases: int) -> DataFrame:
    if phases == 1:
        return df.withColumn("phase", lit(0))
    offsets_df, totals = with_prefix_sums(
        df, ["order", "serial"], {"before": col("length")}
    )
    phase_size = max(totals["before"] - 1, 0) // phases + 1
    return offsets_df.withColumn("phase", expr(f"before div {phase_size}L")).drop(
        "before"
    )


def _placement_for_rank(plans: Mapping[int, list[SequenceRun]]) -> list[Column]:
    """Return expressions that map a piece's ``rank`` to its ``sequence_id`` and ``offset``."""
    slot_groups, sequence = [], 0
    for phase, runs in plans.items():
        for run in runs:
            offset = 0
            for length, copies in run.contents:
                slot_groups.append(
                    (phase, length, sequence, offset, copies, copies * run.count)
                )
                offset += length * copies
            sequence += run.count
    _, length, sequence, offset, copies, num_slots = (
        np.array(sorted(slot_groups), np.int64).reshape(-1, 6).T
    )
    starts = num_slots.cumsum() - num_slots
    group = lookup_interval(
        "rank",
        starts,
        first=starts,
        length=length,
        sequence=sequence,
        offset=offset,
        copies=copies,
    )
    slot = col("rank") - group["first"]
    return [
        (group["sequence"] + call_function("div", slot, group["copies"])).alias(
            "sequence_id"
        ),
        (group["offset"] + slot % group["copies"] * group["length"]).alias("offset"),
    ]
