"""Predict salary from title, location and start date using ridge regression on log salary."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    regr_slope,
    trunc,
    xxhash64,
    zeroifnull,
)

from worktrail.functions.text import normalize_text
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
from worktrail.operators.skew import repartition_across_cores, lookup
from worktrail.pay.spread import filter_paid_jobs
from worktrail.sources.scratch import materialize

# Huber threshold for the log residual. Hourly rates and amounts in cents far exceed it.
_RESIDUAL_SCALE = 0.5
# L2 regularization strength, expressed as a zero-effect prior worth this many jobs.
_PRIOR_JOBS = 3
# Reference year for the trend, also imputed when the start date is unknown.
_BASE_YEAR = 2010


def _with_features(jobs: DataFrame) -> DataFrame:
    year = plausible_start_year()
    tokens = job_tokens(location=normalize_text("location"), year=year)
    return jobs.withColumns({"tokens": tokens, "years": zeroifnull(year - _BASE_YEAR)})


def approx_median_salary(jobs: DataFrame) -> int | None:
    """Return the approximate median of the positive salaries, or None if there are none."""
    return filter_paid_jobs(jobs).select(percentile_approx("salary", 0.5)).first()[0]


def _aggregate_weighted_examples(jobs: DataFrame) -> DataFrame:
    """Compute ``weight`` and weighted mean log salary (``label``) per title, location and year.

    Each job gets a Huber weight based on its distance from the median salary for its title. This
    limits the influence of outliers without downweighting titles with consistently unusual pay.
    """
    paid = filter_paid_jobs(jobs).withColumns(
        {"kind": xxhash64("title"), "pay": log("salary")}
    )
    medians = paid.groupBy("kind").agg(
        percentile_approx("pay", [0.499, 0.501]).alias("middle")
    )
    residual = F.abs(col("pay") - (col("middle")[0] + col("middle")[1]) / 2)
    weight = _RESIDUAL_SCALE / greatest(residual, lit(_RESIDUAL_SCALE))
    label = F.sum(weight * col("pay")) / F.sum(weight)
    return (
        lookup(paid, medians, "kind")
        .groupBy("title", "location", trunc("fromDate", "year").alias("fromDate"))
        .agg(label.alias("label"), F.sum(weight).alias("weight"))
    )


def train_salary_model(jobs: DataFrame) -> PipelineModel:
    """Fit the model on the ``jobs`` with a positive salary. At least one is required.

    Jobs with identical features are first aggregated into one weighted row, which gives the same
    fit with a much smaller table to scan on each iteration. The regression is fitted after removing
    constant annual growth, so the model extrapolates to unseen years.
    """
    inputs = _with_features(_aggregate_weighted_examples(jobs))
    examples = materialize(inputs.select("tokens", "years", "label", "weight"))
    slope = zeroifnull(regr_slope("label", "years"))
    total_weight, growth = examples.agg(F.sum("weight"), slope).first()
    regression = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_JOBS / total_weight,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    add_trend = SQLTransformer(
        statement=f"SELECT *, prediction + {growth:.17e} * years AS log_pay FROM __THIS__"
    )
    detrended = examples.withColumn("label", col("label") - growth * col("years"))
    model = Pipeline(stages=[build_token_hasher(), regression, add_trend]).fit(
        detrended
    )
    require_convergence(model.stages[1].summary.totalIterations)
    return model


def predict_salaries(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add ``predicted_salary``, which is finite and positive even for null or unseen inputs."""
    limit = math.log(2**63)
    log_pay = least(greatest("log_pay", lit(-limit)), lit(limit))
    scored = model.transform(_with_features(jobs))
    return scored.select(*jobs.columns, exp(log_pay).alias("predicted_salary"))


def benchmark_salaries(jobs: DataFrame, output_path: str) -> DataFrame:
    """Fit on the training split, save the ``model`` and its metrics, and score all jobs.

    Reports the mean absolute log error on held-out salaries for the model and for a baseline that
    always predicts the median. Predictions are null if there is no training data.
    """
    jobs = jobs.select("id", "title", "location", "fromDate", "salary", held_out())
    training = jobs.where(~col("held_out"))
    median = approx_median_salary(training)
    if median is None:
        return jobs.withColumn("predicted_salary", lit(None).cast("double"))
    model = train_salary_model(training)
    model.save(f"{output_path}/model")

    def mean_abs_log_error(prediction):
        return avg(F.abs(log(prediction / col("salary"))))

    scored = predict_salaries(model, repartition_across_cores(jobs))
    metrics = filter_paid_jobs(scored.where("held_out")).select(
        count("*").alias("n_tested"),
        mean_abs_log_error(col("predicted_salary")).alias("error"),
        mean_abs_log_error(lit(median)).alias("baseline_error"),
    )
    report_metrics(metrics, output_path)
    return scored
