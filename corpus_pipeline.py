"""From raw documents to token ids: filter by language, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of column names.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from worktrail.llm import tables
from worktrail.llm.decontamination import find_contamination
from worktrail.llm.duplicates.groups import drop_near_duplicates
from worktrail.llm.language import UNDETERMINED, fit_language_model, identify_language
from worktrail.llm.pii.detection import fit_tagger, redact_personal_data
from worktrail.llm.tokens.pieces import encode_and_verify
from worktrail.operators.skew import repartition_across_cores
from worktrail.session import get_or_create_session
from worktrail.sources.files import require_path_absent
from worktrail.sources.scratch import Relay, scratch_scope

# Minimum margin, in encoding cost, by which the best language must beat the runner-up.
MIN_LANGUAGE_SCORE = 0.01


def _filter_by_annotations(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns added by ``annotate`` without overwriting any column of ``docs``."""
    aliases = [
        name if name == "text" else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    annotated_df = annotate(repartition_across_cores(docs).toDF(*aliases))
    return annotated_df.where(condition).select(*aliases).toDF(*docs.columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language.

    The model is trained on rows with a ``lang`` label; if there are none, all rows are dropped.
    """
    model = fit_language_model(docs)
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _filter_by_annotations(
        docs, lambda df: identify_language(df, model), is_identified
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest id per group."""
    return drop_near_duplicates(repartition_across_cores(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    benchmark_df = tables.benchmark(spark, sf_dir)
    return _filter_by_annotations(
        docs, lambda df: find_contamination(df, benchmark_df), ~col("contaminated")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    redacted_df = redact_personal_data(repartition_across_cores(docs), fit_tagger(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, count and round-trip flag. Null text has no tokens."""
    encoded_df = encode_and_verify(
        repartition_across_cores(docs), tables.tokenizer_file(tables.PIECE_MODEL)
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    recomputes only the current stage. The previous checkpoint is then deleted.
    """
    docs = tables.documents(spark, sf_dir)
    checkpointer = Relay()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input-path", required=True, help="holds the documents and the benchmark"
    )
    parser.add_argument(
        "--output-path", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    spark = get_or_create_session()
    require_path_absent(spark, args.output_path)
    run(spark, args.input_path).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
