"""Predict the probability that a job ends within two years, using features known at its start."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    dense_rank,
    first,
    floor,
    lit,
    log2,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from worktrail.functions.columns import all_not_null
from worktrail.models.evaluation import (
    MAX_ITERATIONS,
    held_out,
    report_metrics,
    require_convergence,
)
from worktrail.models.features import (
    build_token_hasher,
    job_tokens,
    plausible_start_year,
)
from worktrail.operators.skew import SkewedGroups, repartition_across_cores
from worktrail.sources.scratch import materialize

EARLY_EXIT_DAYS = 730

# L2 regularization strength, expressed as a zero-effect prior worth this many jobs.
_PRIOR_JOBS = 10
# Rounding the scores caps the ROC curve at 10,001 points, regardless of test set size.
_SCORE_DIGITS = 4


def with_history(jobs: DataFrame) -> DataFrame:
    """Add job history features from each person's earlier start dates. End dates are not used.

    ``n_earlier`` counts the distinct earlier start dates, ``days_since_last`` is the time since the
    latest of them, and ``usual_days`` is the mean interval between starts so far.
    """
    person_window = Window.partitionBy("id").orderBy(unix_date("fromDate"))
    preceding = person_window.rangeBetween(Window.unboundedPreceding, -1)
    is_valid = all_not_null("id", "fromDate")
    start = when(is_valid, col("fromDate"))
    has_undated_job = first("fromDate").over(person_window).isNull()
    n_earlier = when(
        is_valid, dense_rank().over(person_window) - 1 - has_undated_job.cast("int")
    )
    return SkewedGroups.probe(jobs, "id").with_timeline(
        jobs,
        "fromDate",
        n_earlier=n_earlier,
        days_since_last=datediff(start, F.max("fromDate").over(preceding)),
        usual_days=try_divide(
            datediff(start, F.min("fromDate").over(preceding)), n_earlier
        ),
    )


def _feature_buckets() -> dict[str, Column]:
    """Return the expressions that bucket the start year, salary and job history features."""

    def log_bucket(name: str, buckets_per_doubling: int = 1) -> Column:
        return floor(buckets_per_doubling * log2(name))

    return {
        "start_band": floor(plausible_start_year() / 10),
        "pay_band": log_bucket("salary"),
        "experience_band": log_bucket("n_earlier"),
        "recency_band": log_bucket("days_since_last"),
        "pace_band": log_bucket("usual_days", 2),
    }


def _with_tokens(bucketed: DataFrame) -> DataFrame:
    return bucketed.withColumn(
        "tokens", job_tokens(**{name: col(name) for name in _feature_buckets()})
    )


def label_early_exits(jobs: DataFrame, as_of: date) -> DataFrame:
    """Add the ``left_early`` label, keeping jobs old enough for it to be known on ``as_of``."""
    tenure_days = datediff("toDate", "fromDate")
    return (
        jobs.where(col("fromDate") <= as_of - timedelta(days=EARLY_EXIT_DAYS))
        .where(col("toDate").isNull() | (tenure_days >= 0))
        .withColumn("left_early", coalesce(tenure_days < EARLY_EXIT_DAYS, lit(False)))
    )


def aggregate_examples(labelled_jobs: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``label_early_exits`` rows with the same features and label into weighted examples.

    Requires the ``with_history`` columns. Aggregating gives the optimizer a much smaller table to
    scan on each iteration. ``n_jobs`` is the number of rows in each example.
    """
    examples = (
        labelled_jobs.withColumns(_feature_buckets())
        .groupBy(*keys, "left_early", "title", *_feature_buckets())
        .agg(count("*").alias("n_jobs"))
    )
    return _with_tokens(examples).drop("title", *_feature_buckets())


def train_exit_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of ``aggregate_examples``."""
    # One featureless row per class keeps the fit defined for single-class or empty input.
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).select(
        array(), "id", lit(1)
    )
    training = examples.select(
        "tokens", col("left_early").cast("double"), "n_jobs"
    ).union(dummy_rows)
    (total_weight,) = training.select(F.sum("n_jobs")).first()
    regression = LogisticRegression(
        labelCol="left_early",
        weightCol="n_jobs",
        regParam=_PRIOR_JOBS / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[build_token_hasher(), regression]).fit(training)
    require_convergence(model.stages[1].summary.totalIterations)
    return model


def _exit_probability() -> Column:
    return vector_to_array(col("probability"))[1].alias("exit_probability")


def predict_exits(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add ``exit_probability`` to each job. Requires the ``with_history`` columns."""
    scored = model.transform(_with_tokens(jobs.withColumns(_feature_buckets())))
    return scored.select(*jobs.columns, _exit_probability())


def evaluate_exit_model(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Compute the ROC AUC, mean predicted probability and observed exit rate."""
    score = col("score")
    positives = col("exits")
    negatives = col("stays")
    negatives_below = F.sum(negatives).over(Window.orderBy(score)) - negatives / 2
    n_tested = F.sum(positives + negatives)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    n_exits = F.sum(when(col("left_early"), col("n_jobs")).otherwise(0))
    return (
        model.transform(examples)
        .groupBy(F.round(_exit_probability(), _SCORE_DIGITS).alias("score"))
        .agg(n_exits.alias("exits"), (F.sum("n_jobs") - n_exits).alias("stays"))
        .withColumn("outranked", negatives_below)
        .select(
            zeroifnull(n_tested).alias("n_tested"),
            try_divide(F.sum(positives * col("outranked")), n_pairs).alias(
                "area_under_roc"
            ),
            (F.sum(score * (positives + negatives)) / n_tested).alias(
                "mean_probability"
            ),
            (F.sum(positives) / n_tested).alias("exit_share"),
        )
    )


def score_early_exits(jobs: DataFrame, as_of: date, output_path: str) -> DataFrame:
    """Fit on the training split, save the ``model`` and its metrics, and score all labelled jobs."""
    inputs = jobs.select("id", "title", "salary", "fromDate", "toDate")
    labelled_jobs = materialize(
        label_early_exits(with_history(inputs), as_of).drop("toDate")
    )
    examples = materialize(aggregate_examples(labelled_jobs, held_out()))
    model = train_exit_model(examples.where(~col("held_out")))
    model.save(f"{output_path}/model")
    report_metrics(evaluate_exit_model(model, examples.where("held_out")), output_path)
    scored = predict_exits(model, repartition_across_cores(labelled_jobs))
    return scored.select(
        "id", "title", "fromDate", "left_early", held_out(), "exit_probability"
    )
