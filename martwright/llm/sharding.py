"""Partition ordered groups of rows into contiguous shards, minimizing the maximum shard size."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, monotonically_increasing_id

from martwright.llm.prefix import lookup_interval, with_prefix_sums
from martwright.llm.rows import unpack_row, pack_row
from martwright.sources.scratch import materialize

# Number of group boundaries fetched per page.
PAGE = 256


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a gapless position in the shard. Both start at 0.

    Rows with the same ``group_key`` stay together, and shards are contiguous in group order; pass a
    hash to shuffle the groups. The total ``size`` of the largest shard is minimized, and shards are
    balanced within that capacity. Slots are ordered by ``group_key``, then ``sort_key``, nulls
    first. Duplicate rows get consecutive slots.

    Null keys form their own group, and a size that is null or below 1 counts as 1. With too few
    groups, the last shards stay empty. Groups of any size are summed and numbered in parallel.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = materialize(
        df.select(
            pack_row(),
            greatest(size.cast("long"), lit(1)).alias("size"),
            group_key.alias("group"),
            sort_key.alias("order"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    groups, totals = with_prefix_sums(
        rows.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        ),
        ["group"],
        {"rank": lit(1), "start": col("size"), "first_row": col("rows")},
    )
    boundaries = _Boundaries(groups, totals["rank"], totals["start"], num_shards)
    starts = _shard_starts(
        boundaries, num_shards, _find_min_capacity(boundaries, num_shards)
    )
    first_groups = sorted(
        groups.filter(groups.start.isin(starts)).select("start", "first_row").collect()
    )

    rows_with_offsets, _ = with_prefix_sums(
        rows, ["group", "order", "serial"], {"start": col("size"), "number": lit(1)}
    )
    shard_info = lookup_interval(
        "start",
        [group.start for group in first_groups],
        shard=range(len(first_groups)),
        first_row=[group.first_row for group in first_groups],
    )
    shard_cols = {
        "shard": shard_info["shard"].cast("int"),
        "slot": col("number") - shard_info["first_row"],
    }
    return unpack_row(rows_with_offsets.withColumns(shard_cols), *shard_cols)


def write_shards(sharded_df: DataFrame, target: str) -> None:
    """Write a new Parquet directory partitioned by shard, with each shard's files in slot order.

    A large shard is written by multiple tasks in parallel.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(target)


class _Boundaries:
    """A cache of group start offsets, fetched lazily around candidate split points.

    A lookup in an unfetched range assumes a split is allowed anywhere and records a cache miss.
    This can only overestimate feasibility, and a pass with no misses is exact. Each :meth:`refine`
    fetches at most two pages per missed range and narrows it by a factor of ``PAGE``.
    """

    def __init__(self, groups: DataFrame, count: int, total: int, num_shards: int):
        self.total = total
        self.missed: set[tuple[int, int]] = set()
        self._groups = groups.select("rank", "start", "size")
        self.largest = self._groups.orderBy(desc("size"), "rank").take(
            num_shards + PAGE
        )
        self._starts = {0: 0, count: total}
        self._learn(self.largest)

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or below, and at or above, ``offset``."""
        offset = min(max(offset, 0), self.total)
        idx = bisect_right(self._ranks, offset, key=self._starts.get) - 1
        if self._starts[self._ranks[idx]] < offset:
            low, high = self._ranks[idx : idx + 2]
            if high == low + 1:
                return self._starts[low], self._starts[high]
            self.missed.add((low, high))
        return offset, offset

    def refine(self) -> bool:
        """Fetch boundaries within the missed ranges. Return False if there were no cache misses."""
        pages_by_stride = defaultdict(set)
        while self.missed:
            low, high = self.missed.pop()
            stride = 1
            while stride * PAGE < high - low:
                stride *= PAGE
            pages_by_stride[stride] |= {
                low // (stride * PAGE),
                (high - 1) // (stride * PAGE),
            }
        predicate = " OR ".join(
            f"rank % {stride} = 0 AND rank div {stride * PAGE} IN ({', '.join(map(str, pages))})"
            for stride, pages in pages_by_stride.items()
        )
        if predicate:
            self._learn(self._groups.filter(predicate).collect())
        return bool(predicate)

    def _learn(self, groups: list[tuple[int, int, int]]) -> None:
        for rank, start, size in groups:
            self._starts.update({rank: start, rank + 1: start + size})
        self._ranks = sorted(self._starts)


def _find_min_capacity(boundaries: _Boundaries, num_shards: int) -> int:
    """Binary search for the minimum capacity at which greedily filled shards hold all groups."""

    def is_feasible(capacity: int) -> bool:
        boundaries.missed.clear()
        offset = 0
        for _ in range(num_shards):
            offset, _ = boundaries.around(offset + capacity)
        return offset == boundaries.total

    capacity = 0
    while True:
        capacity = bisect_left(
            range(boundaries.total), True, lo=capacity, key=is_feasible
        )
        if is_feasible(capacity) and not boundaries.refine():
            return capacity


def _shard_starts(boundaries: _Boundaries, num_shards: int, capacity: int) -> list[int]:
    """Return start offsets for a feasible capacity, balanced to avoid underfilling the last shards.

    Filling greedily from the end gives the earliest offset for each split, and filling from the
    previous split gives the latest. Within that range, the boundary nearest an even split is used.
    """
    while True:
        earliest = [boundaries.total]
        for _ in range(num_shards - 1):
            earliest.append(boundaries.around(earliest[-1] - capacity)[1])
        starts = [0]
        for remaining_shards in range(num_shards, 1, -1):
            start = starts[-1]
            ideal_end = start + _balanced_shard_size(
                boundaries, start, remaining_shards
            )
            below, above = boundaries.around(ideal_end)
            nearest = (
                below
                if below > start and ideal_end - below <= above - ideal_end
                else above
            )
            latest, _ = boundaries.around(start + capacity)
            starts.append(min(max(nearest, earliest[remaining_shards - 1]), latest))
        if not boundaries.refine():
            return starts


def _balanced_shard_size(boundaries: _Boundaries, start: int, num_shards: int) -> int:
    """Return the mean shard size from ``start`` on, after giving oversized groups their own shards."""
    remaining_size = boundaries.total - start
    for group in boundaries.largest:
        if group.size * num_shards <= remaining_size:
            break
        if group.start >= start:
            remaining_size = remaining_size - group.size
            num_shards = num_shards - 1
    return max(remaining_size // num_shards, 1)
