"""Title embeddings in which titles from similar careers have high cosine similarity.

Each word has a pseudo-random vector, and a title is initialised to the sum of its word vectors. It
is then iteratively smoothed with the titles that directly precede or follow it in careers (Chen,
Sultan, Tian, Chen and Skiena, "Fast and Accurate Network Embeddings via Very Sparse Random
Projection", 2019). Unlike word2vec, this never collects the vocabulary on one machine, so it
scales to a long tail of rare titles.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    lit,
    sequence,
    size,
    sqrt,
    stack,
    struct,
    transform,
    when,
    zip_with,
)

from worktrail.careers.networks import build_transition_graph
from worktrail.functions.text import words
from worktrail.operators.ranking import ranked_top
from worktrail.operators.skew import SkewedGroups
from worktrail.sources.scratch import Relay, materialize, scratch_scope
from worktrail.titles.spelling import count_jobs_by_field

# Weight of a title's own vector in each pass, relative to 1 for all its neighbours combined.
_SELF_WEIGHT = 0.5
# Extra self-weight, divided by the title's job count, since a rare title's neighbours are noisy.
_RARE_TITLE_SELF_WEIGHT = 5


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


def _l2_normalise(vector: str) -> Column:
    return aggregate(
        vector,
        lit(0.0),
        lambda sum_squares, value: sum_squares + value * value,
        lambda sum_squares: transform(vector, lambda value: value / sqrt(sum_squares)),
    )


def _with_word_vectors(titles: DataFrame, dimensions: int) -> DataFrame:
    """Add ``vector``, the normalised sum of word vectors. A title with no words is one token."""
    terms = when(size("terms") > 0, col("terms")).otherwise(array("title"))

    def coordinate(axis: Column) -> Column:
        return aggregate(
            terms, lit(0.0), lambda total, term: total + F.hash(term, axis) + 0.5
        )

    return (
        titles.withColumn("terms", words("title"))
        .withColumn("vector", transform(sequence(lit(1), lit(dimensions)), coordinate))
        .select(*titles.columns, _l2_normalise("vector").alias("vector"))
    )


def _smooth_vectors(
    vectors: DataFrame, neighbours: DataFrame, dimensions: int
) -> DataFrame:
    """Blend each title's vector with its ``neighbours``, which need ``vector`` and ``n_jobs``."""
    # Downweight frequent titles, which are adjacent to many others and carry little signal.
    weight = col("weight") / sqrt("n_jobs")
    weighted_sum = array(
        *(F.sum(weight * col("vector")[axis]) for axis in range(dimensions))
    )
    self_weight = _SELF_WEIGHT + _RARE_TITLE_SELF_WEIGHT / col("n_jobs")
    smoothed = zip_with(
        _l2_normalise("around"), "vector", lambda a, b: a + self_weight * b
    )
    return (
        vectors.join(
            neighbours.groupBy("title").agg(weighted_sum.alias("around")),
            "title",
            "left",
        )
        .withColumn("vector", coalesce(smoothed, "vector"))
        .select("title", "n_jobs", _l2_normalise("vector").alias("vector"))
    )


def title_embeddings(
    jobs: DataFrame, dimensions: int = 32, n_passes: int = 2
) -> DataFrame:
    """Return each non-null ``title`` with its ``n_jobs`` and a unit-length ``vector``.

    A title with no incoming or outgoing transitions is embedded from its words alone.
    """
    endpoints = stack(lit(2), "source", "target", "target", "source").alias(
        "title", "neighbour"
    )
    checkpoint = Relay()
    vectors = checkpoint.advance(
        _with_word_vectors(count_jobs_by_field(jobs, "title"), dimensions)
    )
    with scratch_scope():
        edges = materialize(
            build_transition_graph(jobs, "title").select(endpoints, "weight")
        )
        by_neighbour = SkewedGroups.probe(edges, "neighbour")
        for _ in range(n_passes):
            neighbours = by_neighbour.lookup(
                edges, vectors.withColumnRenamed("title", "neighbour")
            )
            vectors = checkpoint.advance(
                _smooth_vectors(vectors, neighbours, dimensions)
            )
    return vectors


@scratch_scope()
def store_vectors(jobs: DataFrame, output_path: str) -> None:
    """Compute ``title_embeddings`` and write them to Parquet for later similarity searches."""
    title_embeddings(jobs).write.parquet(f"{output_path}/vectors")


def read_vectors(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the embeddings written by ``store_vectors``."""
    reader = spark.read.schema("title string, n_jobs long, vector array<double>")
    return reader.parquet(f"{output_path}/vectors")


def related_titles(
    embeddings: DataFrame, title: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` titles by cosine similarity to ``title`` (default: the most common)."""
    matches = embeddings if title is None else embeddings.where(col("title") == title)
    query = (
        matches.orderBy(desc("n_jobs"), "title")
        .limit(1)
        .select(struct("title", "vector"))
    )
    candidates = (
        embeddings.withColumn("query", query.scalar())
        .where(col("title") != col("query.title"))
        .select(
            col("query.title").alias("query_title"),
            "title",
            "n_jobs",
            _dot("vector", "query.vector").alias("similarity"),
        )
    )
    return ranked_top(candidates, [desc("similarity"), "title"], k)
