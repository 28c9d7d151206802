"""Customer segmentation using k-means on standardised features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import add, and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    desc,
    get,
    lit,
    stddev_pop,
    struct,
    when,
)

from keepline.functions.columns import column, with_pushdown_barrier
from keepline.functions.measures import churn_label, is_finite
from keepline.schema import KEY
from keepline.session import checkpoint_and_count
from keepline.sources import files

CLUSTER_MEASURES = ("tenure", "monthlycharges", "supportcalls")

_POINTS_PER_TASK = 50_000
_MAX_ITERATIONS = 100
# Centroids that move less than this many standard deviations have converged.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SegmentationModel:
    """Per-feature scaling parameters and the cluster centroids in standardised units."""

    measures: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SegmentationModel:
        """Load a model written by :meth:`save`."""
        return cls(
            **files.read_json(
                spark, f"{files.resolve_path(spark, folder)}/segments.json"
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaling parameters and centroids to a new folder."""
        params = asdict(self)
        files.publish(
            spark,
            folder,
            lambda staging_dir: files.write_json(
                spark, f"{staging_dir}/segments.json", params
            ),
            params,
        )

    def point(self) -> list[Column]:
        """Return the standardised feature columns. Constant features map to 0."""
        scaling = zip(self.measures, self.means, self.deviations)
        return [
            (column(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in scaling
        ]

    def nearest(self) -> Column:
        """Return the nearest centroid's squared ``distance`` and ``cluster_no``; null unless all features are finite."""
        candidates = [
            struct(
                reduce(
                    add, [(x - c) * (x - c) for x, c in zip(self.point(), centroid)]
                ).alias("distance"),
                lit(cluster_no).alias("cluster_no"),
            )
            for cluster_no, centroid in enumerate(self.centres, start=1)
        ]
        null_struct = lit(None).cast("struct<distance: double, cluster_no: int>")
        return when(
            _all_finite(self.measures), array_min(array(*candidates or [null_struct]))
        )


def _all_finite(measures: Sequence[str]) -> Column:
    return reduce(and_, [is_finite(column(name)) for name in measures])


def fit_segments(
    processed_df: DataFrame,
    k: int = 5,
    measures: Sequence[str] = CLUSTER_MEASURES,
    seed: int = 42,
) -> SegmentationModel:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    Points are deduplicated and weighted by their frequency.
    """
    feature_cols = [column(name).cast("double").alias(name) for name in measures]
    features_df = processed_df.filter(_all_finite(measures)).select(*feature_cols)
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
        for name in measures
    ]
    means, stddevs = features_df.agg(
        array(*map(avg, measures)), array(*stddev_exprs)
    ).first()
    model = SegmentationModel(list(measures), means, stddevs, [])

    points_df, num_points = checkpoint_and_count(
        features_df.groupBy(*measures).agg(count("*").cast("double").alias("weight"))
    )
    if num_points == 0:
        return model
    if num_points <= k:
        return replace(
            model, centres=sorted(map(list, points_df.select(*model.point()).collect()))
        )
    vectorized_df = points_df.select(
        array_to_vector(array(*model.point())).alias("features"), "weight"
    )
    estimator = KMeans(
        k=k,
        weightCol="weight",
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    kmeans_model = estimator.fit(
        vectorized_df.coalesce(math.ceil(num_points / _POINTS_PER_TASK))
    )
    return _refine_centroids(
        points_df,
        replace(
            model,
            centres=[centroid.tolist() for centroid in kmeans_model.clusterCenters()],
        ),
        k,
    )


def _refine_centroids(
    points_df: DataFrame, model: SegmentationModel, k: int
) -> SegmentationModel:
    """Run k-means iterations until each centroid is the mean of its assigned points.

    MLlib can leave a cluster empty. Its centroid is reinitialised at the point farthest from its nearest centroid.
    """
    weighted_sums = [
        F.sum(col("weight") * get("point", i)) for i in range(len(model.measures))
    ]
    weighted_mean = array(*[total / F.sum("weight") for total in weighted_sums])
    for _ in range(_MAX_ITERATIONS):
        assignments_df = points_df.select(
            "weight",
            model.nearest().alias("nearest"),
            array(*model.point()).alias("point"),
        )
        clusters = (
            assignments_df.groupBy("nearest.cluster_no")
            .agg(weighted_mean.alias("mean"))
            .collect()
        )
        centroids = [cluster.mean for cluster in clusters]
        if len(clusters) < k:
            centroids.append(
                assignments_df.orderBy(desc("nearest.distance"), "point").first().point
            )
        elif all(
            math.dist(mean, model.centres[cluster_no - 1]) <= _CONVERGENCE_TOLERANCE
            for cluster_no, mean in clusters
        ):
            break
        model = replace(model, centres=centroids)
    return replace(model, centres=sorted(model.centres))


def segment_customers(processed_df: DataFrame, model: SegmentationModel) -> DataFrame:
    """Return each customer's cluster assignment, if any, and that cluster's churn rate."""
    cluster_no = with_pushdown_barrier(model.nearest()["cluster_no"])
    assignments_df = processed_df.select(
        KEY, cluster_no.alias("cluster_no"), churn_label().alias("label")
    )
    # There is one row per cluster, so the table is safe to broadcast.
    churn_rates_df = assignments_df.groupBy("cluster_no").agg(
        avg("label").alias("cluster_churn_rate")
    )
    return assignments_df.join(broadcast(churn_rates_df), "cluster_no", "left").select(
        KEY,
        col("cluster_no").isNotNull().alias("clustered"),
        "cluster_no",
        "cluster_churn_rate",
    )
