"""Deterministic k-means clustering.

MLlib's k-means initialises from a sample, so its clusters depend on how the input is partitioned.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from castlake.operators.ranking import with_row_numbers
from castlake.sources.scratch import materialize_with_metrics

Centroids = dict[int, tuple[float, ...]]

# Squared distances below this are treated as rounding error.
_SQUARED_DISTANCE_EPSILON = 1e-18


class _ClusterAssignment(NamedTuple):
    """The expression that assigns points to clusters, each cluster's mean, and the number of reassigned points."""

    segment: Column
    means: Centroids
    moved: int


def k_means(
    points: DataFrame,
    id_col: str,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each point's `id_col`, zero-based cluster id as `segment`, and `distance` from the cluster mean.

    Lloyd's algorithm starts from `k` equal-sized buckets ordered by the sum of the features, and stops
    when the fraction of points that are closer to another cluster's mean is at most `tolerance`. It runs
    on the distinct points weighted by count, and only the `k` means are collected to the driver.
    Feature values must be less than one million in absolute value.
    """
    ranked = with_row_numbers(
        points.withColumn("_sum", sum(map(col, features))),
        [],
        ["_sum", id_col],
        "_rank",
        size="_size",
    )
    bucketed = ranked.withColumn(
        "_slice", expr(f"(_rank - 1) * {k} div _size").cast("int")
    )
    weighted, metrics = materialize_with_metrics(
        bucketed.groupBy(*features, "_slice").agg(count("*").alias("_weight")),
        points=F.sum("_weight"),
    )
    if not metrics["points"]:
        return points.select(
            id_col, lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    def run_iteration(assignment: _ClusterAssignment) -> _ClusterAssignment:
        centroids = _reseed_empty_clusters(weighted, features, assignment.means, k)
        return _summarize_assignment(
            weighted,
            features,
            _nearest_centroid(features, centroids)["segment"],
            assignment.segment,
        )

    current = run_iteration(
        _summarize_assignment(weighted, features, col("_slice"), col("_slice"))
    )
    updated = run_iteration(current)
    while updated.moved > tolerance * metrics["points"] or len(updated.means) > len(
        current.means
    ):
        current, updated = updated, run_iteration(updated)

    squared_distances = [
        when(col("segment") == cluster_id, _squared_distance(features, mean))
        for cluster_id, mean in current.means.items()
    ]
    distance = sqrt(coalesce(*squared_distances))
    return ranked.withColumn("segment", current.segment).select(
        id_col, "segment", distance.alias("distance")
    )


def _squared_distance(features: Sequence[str], centroid: Sequence[float]) -> Column:
    """Return a point's squared Euclidean distance from a centroid."""
    return expr(
        " + ".join(
            f"pow(`{feature}` - {value!r}D, 2)"
            for feature, value in zip(features, centroid)
        )
    )


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return a point's nearest centroid as a struct of squared distance (`square`) and cluster id (`segment`)."""
    candidates = [
        struct(
            _squared_distance(features, centroid).alias("square"),
            lit(cluster_id).alias("segment"),
        )
        for cluster_id, centroid in centroids.items()
    ]
    return array_min(array(*candidates))


def _summarize_assignment(
    weighted: DataFrame,
    features: Sequence[str],
    cluster: Column,
    previous_cluster: Column,
) -> _ClusterAssignment:
    # Decimal sums are exact, so the result doesn't depend on the order in which partitions are aggregated.
    sums = [
        expr(
            f"sum(cast(`{feature}` as decimal(18, 12)) * cast(_weight as decimal(15, 0)))"
        )
        for feature in features
    ]
    cluster_stats = (
        weighted.withColumns({"_segment": cluster, "_former": previous_cluster})
        .groupBy(col("_segment").alias("number"))
        .agg(
            array(*sums).alias("sums"),
            F.sum("_weight").alias("weight"),
            expr("sum(if(_segment = _former, 0, _weight))").alias("moved"),
        )
        .collect()
    )
    means = {
        row.number: tuple(float(total / row.weight) for total in row.sums)
        for row in sorted(cluster_stats)
    }
    return _ClusterAssignment(cluster, means, sum(row.moved for row in cluster_stats))


def _reseed_empty_clusters(
    weighted: DataFrame, features: Sequence[str], means: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid, until every point is on a centroid."""
    centroids = dict(means)
    for cluster_id in sorted(set(range(k)) - set(means)):
        distances = weighted.select(
            _nearest_centroid(features, centroids)["square"].alias("square"), *features
        )
        farthest = (
            distances.filter(col("square") > _SQUARED_DISTANCE_EPSILON)
            .orderBy(desc("square"), *features)
            .first()
        )
        if farthest is None:
            break
        centroids[cluster_id] = tuple(farthest[feature] for feature in features)
    return centroids
