"""Classify titles into occupations with a model trained on manually labelled titles.

The features are words and character trigrams, which are robust to typos.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    concat,
    count,
    length,
    lit,
    regexp_extract_all,
    zeroifnull,
)

from worktrail.functions.columns import all_not_null
from worktrail.functions.text import words
from worktrail.models.evaluation import report_metrics
from worktrail.models.features import build_token_hasher
from worktrail.operators.skew import repartition_across_cores
from worktrail.sources.scratch import materialize


def _with_tokens(titles: DataFrame) -> DataFrame:
    text = concat(lit(" "), array_join("tokens", " "), lit(" "))
    trigrams = regexp_extract_all(text, lit("(?=(...))."), 1)
    return titles.withColumn("tokens", words("title")).withColumn(
        "tokens", concat("tokens", trigrams)
    )


def train_occupation_model(labels: DataFrame) -> PipelineModel:
    """Fit naive Bayes. Requires non-empty input with no null ``title`` or ``occupation_id``."""
    stages = [
        StringIndexer(inputCol="occupation_id", outputCol="label"),
        build_token_hasher(n_features=2**13),
        NaiveBayes(smoothing=0.01),
    ]
    return Pipeline(stages=stages).fit(_with_tokens(labels))


def predict_occupations(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """Add the predicted ``occupation_id`` for each row's ``title``."""
    decoder = IndexToString(
        inputCol="prediction", outputCol="code", labels=model.stages[0].labels
    )
    scored = decoder.transform(model.transform(_with_tokens(titles)))
    return scored.select(
        *titles.columns, col("code").cast("bigint").alias("occupation_id")
    )


def classify_titles(jobs: DataFrame, labels: DataFrame, output_path: str) -> DataFrame:
    """Save and return the ``mapping`` for all titles in ``jobs`` or ``labels``, and save metrics.

    Labelled titles whose length is a multiple of five are held out. Accuracy is the fraction of
    these whose prediction matches one of their labels.
    """
    labels = labels.where(all_not_null("title", "occupation_id")).select(
        "title", "occupation_id"
    )
    is_held_out = length("title") % 5 == 0
    titles = (
        labels.select("title", is_held_out.alias("held_out"))
        .union(jobs.where(all_not_null("title")).select("title", lit(False)))
        .groupBy("title")
        .agg(bool_or("held_out").alias("held_out"))
    )
    training = labels.where(~is_held_out)
    if training.isEmpty():
        mapping = titles.withColumn("occupation_id", lit(None).cast("bigint"))
    else:
        model = train_occupation_model(training)
        mapping = predict_occupations(
            model, repartition_across_cores(materialize(titles))
        )
    mapping.write.parquet(f"{output_path}/mapping")
    mapping = jobs.sparkSession.read.schema(mapping.schema).parquet(
        f"{output_path}/mapping"
    )

    ground_truth = labels.distinct().withColumn("correct", lit(1))
    test_results = mapping.where("held_out").join(
        ground_truth, ["title", "occupation_id"], "left"
    )
    accuracy = avg(zeroifnull("correct")).alias("accuracy")
    report_metrics(
        test_results.select(count("*").alias("n_tested"), accuracy), output_path
    )
    return mapping
