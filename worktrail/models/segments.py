"""Career segmentation using k-means clustering on four features per person."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from worktrail.models.evaluation import MAX_ITERATIONS, require_convergence
from worktrail.pay.spread import filter_paid_jobs
from worktrail.sources.scratch import materialize, scratch_scope

CAREER_FEATURES = ("n_jobs", "n_locations", "span_days", "max_salary")

# A within-cluster variance ratio above this may indicate a poor initialisation.
_GOOD_FIT_THRESHOLD = 0.28
_MAX_STARTS = 8
_EPSILON = 1e-12

_log = logging.getLogger(__name__)


def build_career_features(jobs: DataFrame) -> DataFrame:
    """Compute ``CAREER_FEATURES`` per non-null id from jobs with a start date and positive salary."""
    return (
        filter_paid_jobs(jobs, "id", "fromDate")
        .groupBy("id")
        .agg(
            count("*").alias("n_jobs"),
            count_distinct("location").alias("n_locations"),
            datediff(F.max("fromDate"), F.min("fromDate")).alias("span_days"),
            F.max("salary").alias("max_salary"),
        )
    )


def _fit_best_kmeans(
    points: DataFrame, n_people: int, k: int, seed: int
) -> KMeansModel:
    """Run k-means|| to convergence up to ``_MAX_STARTS`` times and return the best model."""
    weighted = points.select(array_to_vector(col("point")).alias("features"), "count")
    kmeans = KMeans(
        k=k,
        initSteps=3,
        maxIter=MAX_ITERATIONS,
        tol=1e-2,
        weightCol="count",
        predictionCol="segment",
    )
    models = {}
    for attempt in range(_MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(weighted)
        require_convergence(model.summary.numIter)
        n_empty_clusters = k - sum(map(bool, model.summary.clusterSizes))
        unexplained_variance = model.summary.trainingCost / (
            n_people * len(CAREER_FEATURES)
        )
        if not n_empty_clusters and unexplained_variance <= _GOOD_FIT_THRESHOLD:
            return model
        models[n_empty_clusters, unexplained_variance] = model
    _log.warning(
        "the best fit has %d unused segments and leaves %.2f of the variance",
        *min(models),
    )
    return models[min(models)]


def _with_segments(
    people: DataFrame, point: Column, n_people: int, k: int, seed: int
) -> DataFrame:
    """Cluster distinct points weighted by count. With ``k`` or fewer, each is its own segment."""
    with scratch_scope():
        points = materialize(people.groupBy(point.alias("point")).count())
        sample = sorted(row.point for row in points.take(k + 1))
        if len(sample) <= k:
            position = array_position(lit(sample).cast("array<array<double>>"), point)
            return people.withColumn("segment", position.cast("int") - 1)
        model = _fit_best_kmeans(points, n_people, k, seed)
    return model.transform(people.withColumn("features", array_to_vector(point))).drop(
        "features"
    )


def career_segments(
    jobs: DataFrame, output_path: str, k: int = 6, seed: int = 1
) -> DataFrame:
    """Return each person's features and ``segment``, and save the cluster ``centres`` and sizes.

    Features are log1p-transformed and standardised across all people so that no single feature
    dominates. The centres use the same scale.
    """
    people = materialize(build_career_features(jobs))
    stats = people.select(
        count("*").alias("n"),
        *(array(avg(log1p(c)), stddev_pop(log1p(c))).alias(c) for c in CAREER_FEATURES),
    ).first()

    def standardise(name: str) -> Column:
        mean, stddev = stats[name]
        return (log1p(name) - mean) / stddev if (stddev or 0) > _EPSILON else lit(0.0)

    people = _with_segments(
        people, array(*map(standardise, CAREER_FEATURES)), stats["n"], k, seed
    )
    people.groupBy("segment").agg(
        count("*").alias("n_people"),
        *(avg(standardise(c)).alias(c) for c in CAREER_FEATURES),
    ).write.parquet(f"{output_path}/centres")
    return people
