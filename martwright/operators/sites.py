"""Weighted geometric medians: the point that minimizes mean great-circle distance per group.

Spark first aggregates each group onto a polar grid around its weighted centroid. Cell size grows
with distance from the centroid, so about 620,000 cells cover the globe and each approximates its
points to within 1% of that distance. The solver then runs on the non-empty cells only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    degrees,
    floor,
    hypot,
    log1p,
    radians,
    sin,
)

from martwright.functions.geo import bearing, distance_km
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize

_CELL_WIDTH = 0.01


def compute_geometric_medians(points: DataFrame, group_col: str) -> DataFrame:
    """Return each group's total ``weight``, geometric median (``lat``, ``lng``) and ``mean_km``.

    ``points`` must have ``lat``, ``lng``, ``weight`` and a string ``group_col``. ``mean_km`` is the
    weighted mean distance to the median, computed from the original points rather than the grid.
    """
    points = materialize(points.select(group_col, "lat", "lng", "weight"))
    lat = radians("lat")
    lng = radians("lng")
    weight = col("weight")
    weighted_sums = [
        F.sum(weight * cos(lat) * cos(lng)).alias("x"),
        F.sum(weight * cos(lat) * sin(lng)).alias("y"),
        F.sum(weight * sin(lat)).alias("z"),
    ]
    total_weight = F.sum("weight").alias("weight")
    coord_cols = ("site_lat", "site_lng", "lat", "lng")

    centroids = (
        points.groupBy(group_col)
        .agg(*weighted_sums)
        .select(group_col, *_site_in_degrees())
    )
    cells = (
        lookup_join(points, centroids, group_col, "inner")
        .groupBy(
            group_col,
            floor(log1p(distance_km(*coord_cols)) / _CELL_WIDTH).alias("ring"),
            floor(bearing(*coord_cols) / _CELL_WIDTH).alias("sector"),
        )
        .agg(total_weight, *weighted_sums)
    )
    medians = (
        cells.groupBy(group_col)
        .applyInArrow(
            _make_weiszfeld_solver(group_col),
            f"`{group_col}` string, x double, y double, z double",
        )
        .select(group_col, *_site_in_degrees())
    )
    mean_km = F.sum(weight * distance_km(*coord_cols)) / F.sum("weight")
    return (
        lookup_join(points, medians, group_col, "inner")
        .groupBy(group_col, "site_lat", "site_lng")
        .agg(total_weight, mean_km.alias("mean_km"))
        .selectExpr(
            f"`{group_col}`", "weight", "site_lat AS lat", "site_lng AS lng", "mean_km"
        )
    )


def _site_in_degrees() -> list[Column]:
    return [
        degrees(atan2("z", hypot("x", "y"))).alias("site_lat"),
        degrees(atan2("y", "x")).alias("site_lng"),
    ]


def _make_weiszfeld_solver(
    group_col: str, num_starts: int = 8, max_iter: int = 200
) -> Callable[[pa.Table], pa.Table]:
    """Build a solver that runs Weiszfeld's algorithm on the sphere.

    It uses multiple starting points because widely dispersed data can have several local minima.
    The solver is a closure, which Spark pickles by value: executors need NumPy but not this package.
    """
    epsilon = 1e-5

    def minimize(
        estimate: np.ndarray, points: np.ndarray, weights: np.ndarray
    ) -> tuple[float, list]:
        for _ in range(max_iter):
            sines = np.sqrt(np.maximum(1 - (points @ estimate) ** 2, epsilon**2))
            weighted_sum = (weights / sines) @ points + estimate * epsilon
            previous = estimate
            estimate = weighted_sum / np.linalg.norm(weighted_sum)
            if np.linalg.norm(estimate - previous) < epsilon / 1000:
                break
        return (
            float(weights @ np.arccos(np.clip(points @ estimate, -1, 1))),
            estimate.tolist(),
        )

    def solve(cells):
        cells = cells.sort_by([("ring", "ascending"), ("sector", "ascending")])
        weights = cells["weight"].to_numpy().astype(float)
        points = np.column_stack([cells[axis].to_numpy() for axis in "xyz"])
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        quantiles = (np.arange(num_starts) + 0.5) / num_starts
        start_indices = np.unique(
            np.searchsorted(np.cumsum(weights), quantiles * weights.sum())
        )
        _, (x, y, z) = min(
            minimize(points[start], points, weights) for start in start_indices
        )
        return pa.table({group_col: cells[group_col][:1], "x": [x], "y": [y], "z": [z]})

    return solve
