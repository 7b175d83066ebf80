"""Tests comparing geometric medians and warehouse sites with a global grid search."""

import numpy as np
import pytest

from martwright.definitions import definition
from martwright.operators.sites import compute_geometric_medians
from martwright.reports.jobs.geography import warehouse_sites
from tests.support import parametrize_deliveries, query


def mean_km(points, lat, lng):
    lat1 = np.radians(points[:, 0])
    lat2 = np.radians(np.atleast_1d(lat))[:, None]
    dlng = np.radians(points[:, 1] - np.atleast_1d(lng)[:, None])
    haversine = (
        np.sin((lat1 - lat2) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin(dlng / 2) ** 2
    )
    distances_km = 2 * 6371 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
    return distances_km @ points[:, 2] / points[:, 2].sum()


def reference_min_mean_km(points):
    lat = lng = 0.0
    for radius_deg in (180, 12, 1, 0.05):
        offsets = np.linspace(-radius_deg, radius_deg, 61)
        lats, lngs = (
            axis.ravel() for axis in np.meshgrid(lat + offsets, lng + offsets)
        )
        means = mean_km(points, lats, lngs)
        lat, lng = lats[means.argmin()], lngs[means.argmin()]
    return min(means.min(), mean_km(points, points[:, 0], points[:, 1]).min())


def assert_near_optimal(sites, rows):
    assert {site[0] for site in sites} == {row[0] for row in rows}
    for group, weight, lat, lng, reported_km in sites:
        points = np.array([row[1:] for row in rows if row[0] == group], dtype=float)
        assert weight == points[:, 2].sum()
        assert reported_km == pytest.approx(mean_km(points, lat, lng)[0], abs=1e-3)
        assert reported_km <= 1.01 * reference_min_mean_km(points) + 1, group


def test_geometric_medians_handle_edge_cases(spark):
    rng = np.random.default_rng(0)
    groups = {
        "single": [(10, 20, 3)],
        "antipodes": [(0, 0, 1), (0, 180, 1)],
        "date line": [(5, 179, 2), (-5, -179, 2), (0, 178, 1)],
        "pole": [(89, lng, 1) for lng in (0, 120, -120)],
        "outweighed": [(0, 0, 101), (30, 30, 50), (31, 30, 50)],
        "mirrored": [(-20, -118, 5), (-21, -119, 5), (20, 118, 4), (0, 0, 3)],
        **{
            f"scattered {n}": list(
                zip(
                    rng.uniform(-80, 80, n),
                    rng.uniform(-180, 180, n),
                    rng.integers(1, 9, n),
                )
            )
            for n in range(3, 40)
        },
    }
    rows = [
        (g, float(y), float(x), int(w))
        for g, points in groups.items()
        for y, x, w in points
    ]
    points = spark.createDataFrame(
        rows, "name string, lat double, lng double, weight long"
    )
    assert_near_optimal(compute_geometric_medians(points, "name").collect(), rows)


@parametrize_deliveries("sample", "messy", "empty")
def test_warehouse_sites_are_near_optimal(spark, source):
    weighted_points = query(
        source,
        "delivered_orders",
        f"""SELECT customer_state, lat, lng, count(*)
            FROM t
            JOIN ({definition("zip_centroids")}) ON zip_code_prefix = customer_zip_code_prefix
            WHERE customer_state IS NOT NULL GROUP BY ALL""",
    )
    assert_near_optimal(warehouse_sites(spark, source).collect(), weighted_points)
