"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, collect_set, expr, lit, struct

from tillworks.operators.rfm import compute_rfm_values
from tillworks.session import get_shuffle_partitions
from tillworks.sources.scratch import materialize

# Log-transform the long-tailed order counts and spend, so the largest buyers do not get clusters of their own.
FEATURE_EXPRESSIONS = (
    "CAST(recency_days AS double)",
    "ln(frequency)",
    "ln(1 + greatest(monetary, 0))",
)

MAX_ITERATIONS = 50

# Fitting stops when no centre moves further than this many standard deviations.
TOLERANCE = 0.01


def cluster_customers(
    orders: DataFrame, as_of: date, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's RFM values and 1-based ``cluster``. No cluster is empty, given enough distinct points."""
    rfm = materialize(compute_rfm_values(orders, as_of))
    if rfm.isEmpty():
        return rfm.withColumn("cluster", lit(1))
    points = rfm.withColumn("point", _standardise_features(rfm))
    # Initial centres are sampled by row position, so fix the partitioning and sort order for a reproducible fit.
    vectors = (
        points.repartition(get_shuffle_partitions(orders.sparkSession), "customer_id")
        .sortWithinPartitions("customer_id")
        .select(array_to_vector(col("point")).alias("features"))
    )
    # The block solver fails when it starts with fewer distinct centres than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    ).fit(vectors)
    centres = _reseed_empty_clusters(
        points,
        sorted(centre.tolist() for centre in model.clusterCenters()),
        num_clusters,
    )
    return points.select(
        *rfm.columns, _nearest_centre(centres)["cluster"].alias("cluster")
    )


def _standardise_features(rfm: DataFrame) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    moments = rfm.selectExpr(
        *(
            f"struct(avg({feature}), stddev_pop({feature}))"
            for feature in FEATURE_EXPRESSIONS
        )
    ).first()
    feature_stats = zip(map(expr, FEATURE_EXPRESSIONS), moments)
    return array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in feature_stats
        )
    )


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` from ``point`` to the nearest centre and that centre's ``cluster``."""

    def build_distance_struct(cluster: int, centre: list[float]) -> Column:
        distance_sql = " + ".join(
            f"pow(point[{axis}] - ({coordinate!r}D), 2)"
            for axis, coordinate in enumerate(centre)
        )
        return expr(f"struct({distance_sql} AS distance, {cluster} AS cluster)")

    return array_min(
        array(
            *(
                build_distance_struct(cluster, centre)
                for cluster, centre in enumerate(centres, 1)
            )
        )
    )


def _reseed_empty_clusters(
    points: DataFrame, centres: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Reseed each cluster that k-means left empty at the point farthest from its nearest centre."""
    while True:
        assigned = points.select("point", _nearest_centre(centres).alias("nearest"))
        non_empty_clusters, (max_distance, farthest_point) = assigned.agg(
            collect_set("nearest.cluster"), F.max(struct("nearest.distance", "point"))
        ).first()
        centres = [centres[cluster - 1] for cluster in sorted(non_empty_clusters)]
        if len(centres) == num_clusters or max_distance == 0:
            return centres
        centres.append(farthest_point)
