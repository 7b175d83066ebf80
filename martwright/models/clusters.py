"""K-means customer segmentation, complementing the rule-based RFM segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    first,
    floor,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
    transform,
    when,
)

from martwright.models.training import coalesce_for_training
from martwright.operators.frames import scalar
from martwright.sources.scratch import materialize

_AXES = range(3)

# K-means runs on weighted grid cells of this width, in standard deviations. The cell count plateaus
# as customers are added, and customer rows are scanned once instead of once per iteration.
_CELL_WIDTH = 0.02


def fit_clusters(measures: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Fit k-means and return one row with per-feature ``mean`` and ``scale``, and the ``centres``.

    The features are recency, log frequency and log spend. Centres are standardised and sorted by
    descending spend, so cluster 1 is always the most valuable.
    """
    points = measures.select(_feature_vector().alias("point")).dropna()
    features = [F.col("point")[axis] for axis in _AXES]
    stddevs = [
        when(F.min(col) < F.max(col), stddev_pop(col)).otherwise(1) for col in features
    ]
    stats = points.agg(array(*map(avg, features)), array(*stddevs)).first()
    mean, scale = (lit(values).cast("array<double>") for values in stats)

    centroid = array_to_vector(array(*map(avg, features)))
    cells = materialize(
        points.withColumn("point", _standardise(F.col("point"), mean, scale))
        .groupBy(array(*(floor(col / _CELL_WIDTH) for col in features)).alias("cell"))
        .agg(count("*").alias("persons"), centroid.alias("features"))
    )
    cell_count = cells.count()
    if cell_count > k:
        kmeans = KMeans(k=k, seed=seed, weightCol="persons", maxIter=100, tol=5e-3)
        raw_centres = kmeans.fit(
            coalesce_for_training(cells, cell_count)
        ).clusterCenters()
    else:
        raw_centres = [cell.features for cell in cells.collect()]
    centres = sorted(
        (centre.tolist() for centre in raw_centres), key=lambda centre: -centre[2]
    )
    return measures.sparkSession.range(0, 1, numPartitions=1).select(
        mean.alias("mean"),
        scale.alias("scale"),
        lit(centres).cast("array<array<double>>").alias("centres"),
    )


def with_clusters(measures: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the nearest ``cluster`` (1-based), or null for rows lacking recency or positive spend."""
    model = F.col("model")
    distances = transform(
        model["centres"],
        lambda centre: sum(
            (centre[axis] - F.col("point")[axis]) ** 2 for axis in _AXES
        ),
    )
    return (
        measures.withColumn("model", scalar(model_df, first(struct("*"))))
        .withColumn(
            "point", _standardise(_feature_vector(), model["mean"], model["scale"])
        )
        .withColumn("distances", distances)
        .withColumn("cluster", array_position("distances", array_min("distances")))
        .select(*measures.columns, "cluster")
    )


def _feature_vector() -> Column:
    features = array(F.col("recency_days"), log("frequency"), log("monetary"))
    return when(isnotnull("recency_days") & (F.col("monetary") > 0), features)


def _standardise(point: Column, mean: Column, scale: Column) -> Column:
    return array(*((point[axis] - mean[axis]) / scale[axis] for axis in _AXES))
