"""Customer segmentation with k-means on recency, frequency and monetary value (RFM).

MLlib's k-means can converge to a poor local optimum or leave clusters empty. Its result is therefore compared with a
spend quartile baseline, and the better of the two is refined with a few exact iterations of Lloyd's algorithm.
"""

from collections import Counter, defaultdict

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    expr,
    lit,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from worthcast.errors import ConvergenceError
from worthcast.models.layout import (
    default_partition_count,
    repartition_deterministically,
)
from worthcast.operators.diagnostics import standardize
from worthcast.operators.quantiles import (
    unpivot_to_series,
    count_edges_below,
    quantiles,
)

_Z_SCORE_FEATURES = {
    "z_recency": "recency",
    "z_frequency": "frequency",
    "z_monetary": "monetary_value",
}
# Squared distances this small are floating-point error from averaging identical points.
_SAME_POINT_TOLERANCE = 1e-20
_CENTROID_TOLERANCE = 0.005
_MAX_STEPS = 100

Centroids = dict[int, list[float]]


def cluster_customers(
    features: DataFrame, seed: int, n_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each customer's standardized log features, cluster number and distance to the centroid.

    Converges when the fraction of customers closer to another centroid is at most ``tolerance``. Clusters are numbered
    from 1 in ascending order of spend. There are fewer than ``n_clusters`` only if there are too few distinct points.
    """
    points = standardize(
        features, {z_col: log1p(name) for z_col, name in _Z_SCORE_FEATURES.items()}
    )
    assignment, centroids = _run_lloyd_iterations(
        points, _initialize_clusters(points, n_clusters, seed), n_clusters, tolerance
    )

    clusters_by_spend = sorted(centroids, key=lambda cluster: centroids[cluster][::-1])
    cluster_numbers = {
        cluster: lit(number)
        for number, cluster in enumerate(clusters_by_spend, start=1)
    }
    return points.withColumn("cluster", assignment).select(
        "customer_id",
        *_Z_SCORE_FEATURES,
        _lookup_by_cluster(cluster_numbers).cast("int").alias("cluster_no"),
        sqrt(_distance_to_assigned_centroid(centroids)).alias("distance"),
    )


def _initialize_clusters(points: DataFrame, n_clusters: int, seed: int) -> Column:
    """Assign clusters by MLlib k-means or spend quantiles, whichever has the lower within-cluster sum of squares."""
    probabilities = [k / n_clusters for k in range(1, n_clusters)]
    spend_bucket = count_edges_below(
        col("z_monetary"),
        quantiles(unpivot_to_series(points, ["z_monetary"]), probabilities)[
            "z_monetary"
        ],
    )
    sum_of_squares = count("*") * sum(var_pop(z_col) for z_col in _Z_SCORE_FEATURES)
    bucket_stats = (
        points.groupBy(spend_bucket.alias("group"))
        .agg(sum_of_squares.alias("cost"), count("*").alias("size"))
        .collect()
    )
    baseline_cost, n_points = (
        sum(row[name] for row in bucket_stats) for name in ("cost", "size")
    )
    if baseline_cost == 0:
        return spend_bucket
    vectors = points.select(
        "customer_id", array_to_vector(array(*_Z_SCORE_FEATURES)).alias("features")
    )
    vectors = repartition_deterministically(vectors, default_partition_count(n_points))
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=_MAX_STEPS, tol=_CENTROID_TOLERANCE
    ).fit(vectors)
    centroids = {
        cluster: centroid.tolist()
        for cluster, centroid in enumerate(model.clusterCenters())
    }
    return (
        _nearest_centroid(centroids)
        if model.summary.trainingCost <= baseline_cost
        else spend_bucket
    )


def _run_lloyd_iterations(
    points: DataFrame, proposed_assignment: Column, n_clusters: int, tolerance: float
) -> tuple[Column, Centroids]:
    """Run Lloyd's algorithm from ``proposed_assignment`` and return the final cluster assignment and centroids."""
    assignment, centroids = lit(-1), {}
    for _ in range(_MAX_STEPS):
        transitions = (
            points.withColumns({"cluster": assignment, "proposed": proposed_assignment})
            .withColumn("distance", _distance_to_assigned_centroid(centroids))
            .groupBy("cluster", "proposed")
            .agg(
                count("*").alias("size"),
                array(*[F.sum(z_col) for z_col in _Z_SCORE_FEATURES]).alias("sums"),
                F.max("distance").alias("reach"),
            )
            .collect()
        )
        sizes, sums = Counter(), defaultdict(float)
        for row in sorted(transitions):
            sizes[row["proposed"]] += row["size"]
            sums[row["proposed"]] += np.array(row["sums"])
        n_reassigned = sum(
            row["size"] for row in transitions if row["cluster"] != row["proposed"]
        )
        if n_reassigned > tolerance * sizes.total() or len(sizes) > len(centroids):
            assignment = proposed_assignment
            centroids = {
                cluster: (sums[cluster] / sizes[cluster]).tolist() for cluster in sizes
            }
            proposed_assignment = _nearest_centroid(centroids)
        elif len(centroids) < n_clusters and any(
            row["reach"] > _SAME_POINT_TOLERANCE for row in transitions
        ):
            proposed_assignment = _split_off_farthest(points, assignment, centroids)
        else:
            return assignment, centroids
    raise ConvergenceError(
        f"customers still change clusters after {_MAX_STEPS} steps; allow a larger tolerance"
    )


def _split_off_farthest(
    points: DataFrame, assignment: Column, centroids: Centroids
) -> Column:
    """Reassign the point farthest from its centroid, along with any identical points, to a new cluster."""
    assigned_points = points.withColumn("cluster", assignment)
    _, *farthest = assigned_points.agg(
        F.max(struct(_distance_to_assigned_centroid(centroids), *_Z_SCORE_FEATURES))
    ).first()[0]
    return when(expr(_squared_distance(farthest)) == 0, max(centroids) + 1).otherwise(
        assignment
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = ", ".join(
        _squared_distance(centroid) for centroid in centroids.values()
    )
    nearest_position = expr(
        f"int(array_position(array({distances}), array_min(array({distances}))))"
    )
    return element_at(lit(list(centroids)), nearest_position)


def _distance_to_assigned_centroid(centroids: Centroids) -> Column:
    distances = {
        cluster: expr(_squared_distance(centroid))
        for cluster, centroid in centroids.items()
    }
    return _lookup_by_cluster(distances).cast("double")


def _lookup_by_cluster(values: dict[int, Column]) -> Column:
    return coalesce(
        *[when(col("cluster") == cluster, value) for cluster, value in values.items()],
        lit(None),
    )


def _squared_distance(centroid: list[float]) -> str:
    diffs = [
        f"({z_col} - double('{coordinate!r}'))"
        for z_col, coordinate in zip(_Z_SCORE_FEATURES, centroid, strict=True)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)
