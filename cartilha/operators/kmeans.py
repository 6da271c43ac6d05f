"""Deterministic k-means for several values of k at once.

MLlib fits one k at a time, uses a random initialisation that depends on the partitioning, and may
leave a cluster empty. Clusters used to allocate public funds must be reproducible, so centroids are
initialised from equal-sized buckets of a given ordering. Each pass over the points updates every k.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.functions.literals import literal
from cartilha.functions.numeric import sum_columns, square
from cartilha.operators.ordered import with_running_totals
from cartilha.schemas import to_ddl

type Centres = list[list[float]]

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and summary statistics of the points nearest to each."""

    centres: Centres
    means: Centres
    sizes: list[int]
    squares_to_centres: float

    def variance_ratio(self) -> float:
        """Return the Calinski-Harabasz score. Higher values indicate better-separated clusters."""
        sizes = np.array(self.sizes)
        means = np.array(self.means)
        between_ss = sizes @ np.square(
            means - np.average(means, axis=0, weights=sizes)
        ).sum(axis=1)
        within_ss = self.squares_to_centres - sizes @ np.square(
            means - self.centres
        ).sum(axis=1)
        return float(
            (between_ss / (len(sizes) - 1)) / (within_ss / (sizes.sum() - len(sizes)))
        )

    def label(self, features: Sequence[str]) -> Column:
        """Return each point's cluster, numbered from 1 by ascending mean of the first feature."""
        labels = [sorted(self.means).index(mean) + 1 for mean in self.means]
        distances = _squared_distances(self.centres, features)
        nearest = F.array_position(distances, F.array_min(distances)).cast("int")
        return F.element_at(literal(labels, "array<int>"), nearest)


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    init_order: Sequence[str],
    k_values: Sequence[int],
    tolerance: float = 0.005,
) -> dict[int, Clustering]:
    """Cluster the materialized `points` for each k in `k_values`.

    No k may exceed the number of distinct points. A fit converges when no cluster is empty and the
    fraction of points closer to another cluster's mean than to their own is at most `tolerance`.
    Only cluster statistics are collected to the driver.
    """
    centres = (
        _initial_centres(points, features, init_order, k_values) if k_values else {}
    )
    models: dict[int, Clustering] = {}
    for _ in range(_MAX_ITERATIONS):
        if not centres:
            return dict(sorted(models.items()))
        prev_centres = {k: model.centres for k, model in models.items()}
        for k, clusters in _assign_clusters(
            points.select(*features), centres, prev_centres
        ).items():
            means = [row.mean for row in clusters]
            sizes = [row.size for row in clusters]
            num_reassigned = sum(row.moved for row in clusters)
            if k in models and num_reassigned <= tolerance * sum(sizes):
                del centres[k]
            elif len(clusters) == k:
                models[k] = Clustering(
                    centres[k], means, sizes, sum(row.squares for row in clusters)
                )
                centres[k] = means
            else:
                models.pop(k, None)
                centres[k] = [*means, _farthest_point(points, features, means)]
    raise ArithmeticError(f"k-means did not settle for {list(centres)} clusters")


def _initial_centres(
    points: DataFrame,
    features: Sequence[str],
    order_by: Sequence[str],
    k_values: Sequence[int],
) -> dict[int, Centres]:
    bucket_means = (
        with_running_totals(points, [], order_by, points=F.lit(1))
        .withColumn("k", F.explode(F.lit(list(k_values))))
        .groupBy("k", F.expr("(points_through - 1) * k DIV points_total"))
        .agg(F.array(*map(F.avg, features)))
    )
    rows = sorted(bucket_means.collect())
    return {k: [mean for row_k, _, mean in rows if row_k == k] for k in k_values}


def _assign_clusters(
    points: DataFrame,
    centres: Mapping[int, Centres],
    prev_centres: Mapping[int, Centres],
) -> dict[int, list[Row]]:
    """Compute statistics and reassignment counts for each k's non-empty clusters in one pass."""
    features = points.columns
    sum_cols = ("size", "moved", "squares", *features)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def compute_sq_distances(
        columns: list[np.ndarray], centroids: list[list[float]]
    ) -> np.ndarray:
        pairs = zip(columns, np.transpose(centroids), strict=True)
        return sum(np.subtract.outer(values, coords) ** 2 for values, coords in pairs)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            for k, current_centres in centres.items():
                sq_distances = compute_sq_distances(columns, current_centres)
                labels = sq_distances.argmin(axis=1)
                is_reassigned = labels != compute_sq_distances(
                    columns, prev_centres.get(k, current_centres)
                ).argmin(axis=1)
                measures = [
                    np.ones(len(labels)),
                    is_reassigned,
                    sq_distances.min(axis=1),
                    *columns,
                ]
                sums = [
                    np.bincount(labels, measure, minlength=k) for measure in measures
                ]
                group_keys = [np.full(k, k), np.arange(k)]
                yield pa.record_batch([*group_keys, *sums], ["k", "cluster", *sum_cols])

    schema = to_ddl(
        {"k": "bigint", "cluster": "bigint"} | dict.fromkeys(sum_cols, "double")
    )
    cluster_stats = (
        points.mapInArrow(aggregate_batches, schema)
        .filter("size > 0")
        .groupBy("k", "cluster")
        .agg(
            F.sum("size").cast("bigint").alias("size"),
            F.sum("moved").alias("moved"),
            F.sum("squares").alias("squares"),
            F.array(*[F.sum(feature) / F.sum("size") for feature in features]).alias(
                "mean"
            ),
        )
    )
    clusters_by_k = defaultdict(list)
    for row in sorted(cluster_stats.collect()):
        clusters_by_k[row.k].append(row)
    return clusters_by_k


def _farthest_point(
    points: DataFrame, features: Sequence[str], centres: Centres
) -> list[float]:
    """Return the point farthest from its nearest centre, used to reinitialise an empty cluster."""
    distance = F.array_min(_squared_distances(centres, features))
    [[_, *point]] = points.agg(F.max(F.struct(distance, *features))).first()
    return point


def _squared_distances(centres: Centres, features: Sequence[str]) -> Column:
    return F.transform(
        literal(centres, "array<array<double>>"),
        lambda centre: sum_columns(
            square(F.col(feature) - centre[i]) for i, feature in enumerate(features)
        ),
    )
