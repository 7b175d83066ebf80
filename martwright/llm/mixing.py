"""Data source mixing with weights that change over the course of training.

A source's *schedule* is an array of weights at equally spaced times from 0 to 1, linearly
interpolated. Its integral is the source's overall weight, which determines how much of it is
sampled. Its running integral is the cumulative demand for the source. A document is positioned at
the time when cumulative demand reaches the document's midpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.llm.prefix import with_prefix_sums
from martwright.llm.rows import row_key, deduplicate_by_key, unpack_row
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize


def schedule_by_source(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0,)
) -> Column:
    """Build an expression mapping a few named sources to schedules, and the rest to ``default``."""
    result = lit([float(weight) for weight in default])
    for source, weights in schedules.items():
        source_schedule = lit([float(weight) for weight in weights])
        result = when(col("source").eqNullSafe(source), source_schedule).otherwise(
            result
        )
    return result


def plan_mix(
    docs: DataFrame,
    size: Column,
    schedule: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Plan how many times each row is sampled, and at which positions in training.

    ``schedule`` is an expression over ``source`` and ``source_rank``, the source's zero-based rank
    in code point order, nulls last. A budget of ``share`` times the total ``size`` is allocated to
    the sources by weight. Each target is capped at ``max_epochs`` times the source's size, and the
    excess is redistributed. Each source is then shuffled using ``seed`` and repeated until it is
    within half a document of its target.

    Returns the id, ``size``, ``source_size``, the source's ``target``, the sampled size as
    ``taken``, the row's ``positions`` between 0 and 1, and its ``key``.

    A null source is treated as a regular source. Null or negative sizes and weights count as 0, and
    sources with no schedule or zero size are not sampled. Empty documents are sampled as often as
    adjacent ones. Duplicate rows and rows without an id are treated as separate documents.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    sizes_df = materialize(
        docs.select(
            col(doc_id).alias("id"),
            col(source).alias("source"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            row_key(doc_id, text, source).alias("key"),
        ).withColumns(
            {
                "draw": xxhash64("key", lit(seed)),
                "serial": monotonically_increasing_id(),
            }
        )
    )
    ordered_df, totals = with_prefix_sums(
        sizes_df, ["source", "draw", "serial"], {"before": col("size")}
    )
    sources_df = ordered_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("source_start")
    )
    targets_df = _with_targets(
        _with_demand(sources_df, schedule), share * totals["before"], max_epochs
    )

    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size")
        + expr("before - source_start + size / 2"),
    )
    positions = transform(
        F.filter(midpoints, lambda midpoint: midpoint < col("target")),
        lambda midpoint: _invert_cumulative_demand(
            midpoint / col("target") * col("weight")
        ),
    )
    joined_df = lookup_join(ordered_df, targets_df, "source", nulls_match=True)
    plan_df = joined_df.withColumn("positions", positions)
    sampled_size = (F.size("positions") * col("size")).alias("taken")
    return plan_df.select(
        col("id").alias(doc_id),
        "size",
        "source_size",
        "target",
        sampled_size,
        "positions",
        "key",
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a materialized :func:`plan_mix` result into one row per position, range-sorted.

    Returns ``key``, ``size``, ``position``, the zero-based row number ``turn``, and ``start``, the
    total size of all preceding rows. Ties in position are broken by key.
    """
    exploded_df = plan.select("key", "size", explode("positions").alias("position"))
    ordered_df, _ = with_prefix_sums(
        materialize(exploded_df.withColumn("serial", monotonically_increasing_id())),
        ["position", "key", "serial"],
        {"turn": lit(1), "start": col("size")},
    )
    return ordered_df.drop("serial")


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    position: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return full rows, repeated per :func:`plan_mix` and sorted by :func:`build_training_order`.

    ``position`` optionally names an output column for the positions.
    """
    plan = materialize(plan.select("key", "size", "positions"))
    deduplicated_df = deduplicate_by_key(docs, row_key(doc_id, text, source), plan)
    mixed_df = lookup_join(
        build_training_order(plan), deduplicated_df, "key", "inner"
    ).orderBy("turn")
    if position is not None:
        mixed_df = mixed_df.withColumn(
            "row", col("row").withField(position, col("position"))
        )
    return unpack_row(mixed_df)


def _with_demand(sources_df: DataFrame, schedule: Column) -> DataFrame:
    """Add the schedule's ``knots``, cumulative ``demand`` at each knot, and total ``weight``."""
    ranked_df, _ = with_prefix_sums(
        sources_df.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        {"source_rank": lit(1)},
    )
    weights = transform(schedule.cast("array<double>"), lambda w: greatest(w, lit(0.0)))
    constant = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)
    cumulative_trapezoid_sql = """aggregate(
        sequence(1, size(knots) - 1), array(0D),
        (sums, i) -> array_append(sums, sums[i - 1] + (knots[i - 1] + knots[i]) / 2 * step))"""
    return materialize(
        ranked_df.withColumn(
            "knots", when(F.size(weights) > 1, weights).otherwise(constant)
        )
        .withColumn("step", 1 / (F.size("knots") - 1))
        .withColumn("demand", expr(cumulative_trapezoid_sql))
        .withColumn("weight", element_at("demand", -1))
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` size using water-filling.

    The size allocated per unit of weight is raised until no more sources reach their cap.
    """
    cap = col("source_size").cast("double") * max_epochs
    weight = col("weight")
    level, prev_count = 0.0, -1
    while True:
        is_capped = cap <= level * weight
        # Sum weights as decimals so the result is independent of row order.
        count, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, col("source_size")))) * max_epochs,
            F.sum(when(~is_capped, weight.cast("decimal(38, 20)"))),
        ).first()
        if count == prev_count or not uncapped_weight:
            return sources_df.withColumn("target", least(cap, level * weight))
        level = max(level, (budget - capped_size) / float(uncapped_weight))
        prev_count = count


def _invert_cumulative_demand(target: Column) -> Column:
    """Return the time at which the piecewise quadratic cumulative demand reaches ``target``."""
    knots = col("knots")
    demand = col("demand")
    step = col("step")
    num_knots_reached = F.size(F.filter(demand, lambda x: x <= target))
    i = least(num_knots_reached, F.size(knots) - 1) - 1
    remainder = (target - demand[i]) / step
    rate = knots[i]
    slope = knots[i + 1] - knots[i]
    root = sqrt(greatest(rate * rate + 2 * slope * remainder, lit(0.0)))
    return (i + zeroifnull(try_divide(2 * remainder, rate + root))) * step
