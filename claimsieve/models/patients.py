"""Patient peer-group clustering and anomaly ranking."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import money
from claimsieve.functions.text import pad_patient_id
from claimsieve.operators.ordered import with_global_row_number
from claimsieve.session import materialize, shuffle_partitions

log = logging.getLogger(__name__)

PEER_MEASURES = ("claim_count", "billed_amount", "group_count")
BEHAVIOUR_FEATURES = (
    "claim_count",
    "mean_amount",
    "peak_ratio",
    "claims_per_rx",
    "rx_per_group",
    "names_per_group",
    "doctor_count",
)

_CLUSTERING_STEPS = 100
# Added to the correlation matrix diagonal to keep its inverse stable with collinear features.
_RIDGE = 0.05


def compute_patient_measures(claims: DataFrame, resolved: DataFrame) -> DataFrame:
    """Compute `PEER_MEASURES` for each patient with at least one claim."""
    positive_amount = F.when(F.col("amount") > 0, F.col("amount"))
    group_counts = resolved.groupBy("patient_id").agg(F.count_distinct("grp"))
    return (
        claims.groupBy("patient_id")
        .agg(
            F.count("*").alias("claim_count"),
            money.sum_amounts(positive_amount).alias("billed_amount"),
        )
        .withColumn("patient_key", pad_patient_id("patient_id"))
        .join(group_counts.toDF("patient_key", "group_count"), "patient_key", "left")
        .fillna(0, "group_count")
        .select("patient_id", *PEER_MEASURES)
    )


def assign_peer_groups(measures: DataFrame, n_groups: int = 5) -> DataFrame:
    """Add each patient's k-means `peer_group` and `distance` from that group's centroid."""
    patients = materialize(measures)
    if patients.isEmpty():
        return patients.withColumns({"peer_group": F.lit(0), "distance": F.lit(0.0)})
    points = patients.withColumn("point", _standardise(patients, PEER_MEASURES)[0])
    # Fixed partitioning and sort order make the random initialisation and the result reproducible.
    train_df = (
        points.groupBy("point")
        .count()
        .repartition(shuffle_partitions(measures.sparkSession), "point")
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector("point"))
    )

    dims = range(len(PEER_MEASURES))
    mean_point = F.array(*[F.avg(F.col("point")[dim]) for dim in dims])
    # Spark's block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=n_groups, weightCol="count", initSteps=n_groups - 1, solver="row", seed=0
    )
    model = kmeans.setMaxIter(_CLUSTERING_STEPS).setTol(0.01).fit(train_df)
    if model.summary.numIter == _CLUSTERING_STEPS:
        log.warning(
            "The peer groups were still moving after %d steps", _CLUSTERING_STEPS
        )
    centroids = model.clusterCenters()
    while True:
        distances = _centroid_distances("point", centroids)
        nearest = F.array_position(distances, F.array_min(distances)) - 1
        assigned = points.withColumn("peer_group", nearest.cast("int"))
        means = dict(assigned.groupBy("peer_group").agg(mean_point).collect())
        if len(means) == n_groups or len(means) == train_df.count():
            break
        # A cluster reseeded at a data point always keeps it, so this ends in a few iterations.
        log.warning(
            "A peer group is empty; it starts anew at the patient farthest from all centres"
        )
        farthest = points.orderBy(F.array_min(distances).desc(), "point").first().point
        centroids = [*(centroids[group] for group in sorted(means)), np.array(farthest)]
    final_distances = _centroid_distances(
        "point",
        [means.get(group, centroid) for group, centroid in enumerate(centroids)],
    )
    return assigned.withColumn("distance", final_distances[F.col("peer_group")]).drop(
        "point"
    )


def build_behaviour_features(claims: DataFrame, resolved: DataFrame) -> DataFrame:
    """Compute `BEHAVIOUR_FEATURES` for each patient key in either feed."""
    positive_amount = F.when(F.col("amount") > 0, F.col("amount").cast("double"))
    claim_stats = claims.groupBy(pad_patient_id("patient_id").alias("patient_key")).agg(
        F.count("*").alias("claim_count"),
        F.avg(positive_amount).alias("mean_amount"),
        (F.max(positive_amount) / F.avg(positive_amount)).alias("peak_ratio"),
    )
    rx_stats = resolved.groupBy(F.col("patient_id").alias("patient_key")).agg(
        F.count("*").alias("rx_count"),
        (F.count("*") / F.count_distinct("grp")).alias("rx_per_group"),
        (F.count_distinct("rxe_drug") / F.count_distinct("grp")).alias(
            "names_per_group"
        ),
        F.count_distinct("doctor_id").alias("doctor_count"),
    )
    return (
        claim_stats.join(rx_stats, "patient_key", "full")
        .fillna(1.0, ["peak_ratio", "rx_per_group", "names_per_group"])
        .fillna(0, ["claim_count", "rx_count", "doctor_count"])
        .withColumn("claims_per_rx", F.col("claim_count") / (F.col("rx_count") + 1))
        .select("patient_key", *BEHAVIOUR_FEATURES)
    )


def rank_anomalies(features: DataFrame) -> DataFrame:
    """Add each patient's `anomaly_score`, its top contributing feature and the rank (`place`).

    The score is the Mahalanobis distance from the mean. It accounts for feature correlations, so
    a high doctor count is normal with many claims but anomalous with few.
    """
    patients = materialize(features)
    point, correlation = _standardise(patients, BEHAVIOUR_FEATURES)
    precision = np.linalg.inv(correlation + _RIDGE * np.eye(len(BEHAVIOUR_FEATURES)))
    weighted_point = F.transform(
        _matrix_literal(precision),
        lambda row: _array_sum(_elementwise_product(row, F.col("point"))),
    )
    top_feature_pos = F.array_position("shares", F.array_max("shares")).cast("int")
    scored = materialize(
        patients.withColumn("point", point)
        .withColumn("shares", _elementwise_product(weighted_point, F.col("point")))
        .withColumn(
            "anomaly_score", F.sqrt(F.greatest(_array_sum(F.col("shares")), F.lit(0.0)))
        )
        .withColumn(
            "main_signal",
            F.element_at(F.lit(list(BEHAVIOUR_FEATURES)), top_feature_pos),
        )
        .drop("point", "shares")
    )
    return with_global_row_number(
        scored, [-F.round("anomaly_score", 9), F.col("patient_key")]
    )


def _standardise(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[Column, np.ndarray]:
    """Return an array column of z-scored log1p features, and their correlation matrix.

    Constant features and null values get a z-score of 0.
    """
    log_cols = [F.log1p(F.col(name).cast("double")) for name in feature_cols]
    n_features = len(log_cols)
    pairs = [(i, j) for i in range(n_features) for j in range(i + 1)]
    means, has_variance, covariances = df.agg(
        F.array(*[F.avg(col) for col in log_cols]),
        F.array(*[F.min(col) < F.max(col) for col in log_cols]),
        F.array(*[F.covar_pop(log_cols[i], log_cols[j]) for i, j in pairs]),
    ).first()
    covariance = np.zeros((n_features, n_features))
    for (i, j), value in zip(pairs, covariances):
        covariance[i, j] = covariance[j, i] = value or 0.0
    scales = [
        float(covariance[i, i] ** -0.5) if has_variance[i] else 0.0
        for i in range(n_features)
    ]
    z_scores = [
        F.zeroifnull((col - mean) * scale)
        for col, mean, scale in zip(log_cols, means, scales)
    ]
    return F.array(*z_scores), covariance * np.outer(scales, scales)


def _centroid_distances(point_col: str, centroids: Sequence[Sequence[float]]) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        return F.sqrt(
            _array_sum(F.zip_with(point_col, centroid, lambda a, b: (a - b) * (a - b)))
        )

    return F.transform(_matrix_literal(centroids), euclidean_distance)


def _matrix_literal(rows: Sequence[Sequence[float]]) -> Column:
    return F.lit(np.asarray(rows).tolist())


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
