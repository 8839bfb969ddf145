"""Full-text search for people by their job titles, ranked by BM25."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    try_divide,
    zeroifnull,
)

from worktrail.functions.columns import all_not_null, isin_with_pushdown
from worktrail.functions.text import normalize_nfkc
from worktrail.operators.ranking import top_per_group
from worktrail.operators.skew import (
    SkewedGroups,
    repartition_by_keys,
    estimate_task_count,
)
from worktrail.sources.files import require_path_absent
from worktrail.sources.scratch import materialize, scratch_scope
from worktrail.titles.spelling import count_jobs_by_field

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75
# Rank on scores rounded to this many decimals so floating-point summation order cannot break ties.
_SCORE_DIGITS = 6
# This many tokenized titles take a few MB, which is within Spark's default broadcast threshold.
_FEW_TITLES = 100_000

_POSTINGS_SCHEMA = "word string, id string, n_occurrences long, n_words long"
_TOTALS_SCHEMA = "n_people long, mean_words double"


def _words(text: str) -> Column:
    """Tokenize column ``text`` into NFKC-normalized, lowercase alphanumeric words."""
    normalized = lower(normalize_nfkc(col(text)))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _prepare_title_lookup(titles: DataFrame) -> DataFrame:
    """Prepare materialized ``titles`` for a hash join, which avoids sorting the jobs side."""
    lookup = titles.select("title", "words")
    return lookup if titles.count() <= _FEW_TITLES else lookup.hint("shuffle_hash")


def _sort_postings(postings: DataFrame) -> DataFrame:
    """Range-partition and sort materialized ``postings``, scaling the task count by row count."""
    sort_keys = ("word", "id")
    n_tasks = estimate_task_count(postings.sparkSession, postings.count())
    if n_tasks is None:
        return postings.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return postings.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


class CareerIndex:
    """An inverted index in Parquet, sorted by word so a search reads only its terms' postings."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def _postings(self) -> DataFrame:
        return self._spark.read.schema(_POSTINGS_SCHEMA).parquet(
            f"{self._path}/postings"
        )

    @scratch_scope()
    def create(self, jobs: DataFrame) -> None:
        """Index each non-null id by its title words, counting a title once per start date."""
        require_path_absent(self._spark, self._path)
        titles = materialize(
            count_jobs_by_field(jobs, "title").withColumn("words", _words("title"))
        )
        job_starts = jobs.where(all_not_null("id", "title")).select(
            "id", "title", "fromDate"
        )
        title_groups = SkewedGroups.from_counts(titles, "title", size="n_jobs")
        person_groups = SkewedGroups.probe(job_starts, "id")

        def count_words(df: DataFrame) -> DataFrame:
            words = df.distinct().select("id", explode("words").alias("word"))
            return words.groupBy("id", "word").agg(count("*").alias("n_occurrences"))

        word_counts = person_groups.condense(
            title_groups.lookup(job_starts, _prepare_title_lookup(titles)), count_words
        )
        postings = materialize(
            person_groups.with_totals(word_counts, n_words=F.sum("n_occurrences"))
        )
        _sort_postings(postings).write.parquet(f"{self._path}/postings")
        n_people = count_distinct("id")
        corpus_stats = postings.select(
            n_people, try_divide(F.sum("n_occurrences"), n_people)
        )
        corpus_stats.toDF("n_people", "mean_words").write.parquet(
            f"{self._path}/totals"
        )

    def search(self, searches: Sequence[str], k: int = 20) -> DataFrame:
        """Return the ``rank``, ``id`` and ``score`` of the top ``k`` matches per ``search``.

        A match contains at least one search term. Ties are broken by ascending id.
        """
        spark = self._spark
        queries = spark.range(1).select(
            explode(lit(list(searches)).cast("array<string>"))
        )
        terms = queries.toDF("search").select(
            "search", explode(_words("search")).alias("word")
        )
        terms = materialize(terms.distinct())
        n_people, mean_words = (
            spark.read.schema(_TOTALS_SCHEMA).parquet(f"{self._path}/totals").first()
        )
        postings = self._postings().where(
            isin_with_pushdown("word", {term.word for term in terms.collect()})
        )
        doc_freq = count("*")
        term_freq = col("n_occurrences")
        idf = log1p((n_people - doc_freq + 0.5) / (doc_freq + 0.5))
        term_stats = postings.groupBy("word").agg(
            idf.alias("rarity"), doc_freq.alias("n_holders")
        )
        weights = materialize(term_stats.join(terms, "word"))
        n_matches = weights.select(zeroifnull(F.sum("n_holders"))).first()[0]
        length_norm = 1 - _BM25_B + _BM25_B * col("n_words") / mean_words
        tf_weight = (_BM25_K1 + 1) * term_freq / (term_freq + _BM25_K1 * length_norm)
        # The weights are small enough to broadcast: at most one row per term of each search.
        matches = postings.join(broadcast(weights), "word").select(
            "search", "id", (col("rarity") * tf_weight).alias("score")
        )
        scores = (
            repartition_by_keys(matches, "search", "id", n_rows=n_matches)
            .groupBy("search", "id")
            .agg(F.sum("score").alias("score"))
        )
        top_matches = top_per_group(
            scores, ["search"], [F.round("score", _SCORE_DIGITS).desc(), "id"], k
        )
        return top_matches.select("search", "rank", "id", "score")
