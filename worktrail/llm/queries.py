"""Queries that apply the corpus operators to a data directory and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from worktrail.llm import tables
from worktrail.llm.decontamination import find_contamination
from worktrail.llm.duplicates.groups import find_near_duplicate_groups
from worktrail.llm.language import fit_language_model, identify_language
from worktrail.llm.licenses.scan import scan_licenses
from worktrail.llm.pii.detection import find_personal_data, fit_tagger
from worktrail.llm.pii.patterns import PATTERN_KINDS
from worktrail.llm.tokens.counts import count_tokens
from worktrail.llm.tokens.pieces import encode_and_verify
from worktrail.llm.tokens.store import TokenStore, write_token_store
from worktrail.operators.skew import repartition_across_cores
from worktrail.sources.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 4096
N_FOLDS = 5


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_across_cores(
        tables.documents(spark, sf_dir).select("doc_id", "text")
    )


def _join_with_commas(values: Column | str) -> Column:
    return array_join(values, ",")


def _format_spans(spans: Column | str) -> Column:
    return _join_with_commas(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    )


def token_store(
    spark: SparkSession, sf_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read each one back by key."""
    docs_df = tables.documents(spark, sf_dir)
    path = store_path or new_scratch_path(spark, "token-store")
    tokenizer_path = tables.tokenizer_file(tables.WORD_TOKENIZER)
    store = write_token_store(docs_df, path, tokenizer_path, END_OF_DOCUMENT_ID)
    fetched_df = TokenStore.open(store.folder).fetch(docs_df, packed=True)
    return fetched_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matched items."""
    contamination_df = find_contamination(
        _read_texts(spark, sf_dir), tables.benchmark(spark, sf_dir)
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_with_commas(sorted_item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the regex-matched spans."""
    tagger = fit_tagger(tables.documents(spark, sf_dir))
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(_read_texts(spark, sf_dir), tagger).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its minimum document id."""
    return find_near_duplicate_groups(_read_texts(spark, sf_dir))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and the positions of the key phrases."""
    return scan_licenses(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _join_with_commas(sort_array(array_distinct("mentions.label"))).alias(
            "base_labels"
        ),
        _join_with_commas("labels").alias("labels"),
        "score",
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 4,096-token context length."""
    counts_df = count_tokens(
        _read_texts(spark, sf_dir), tables.tokenizer_file(tables.PIECE_MODEL)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = encode_and_verify(
        _read_texts(spark, sf_dir), tables.tokenizer_file(tables.PIECE_MODEL)
    )
    return encoded_df.select("doc_id", "n_tokens", "ids", "round_trip")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the document ids are held out from training."""
    held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
    model = fit_language_model(tables.documents(spark, sf_dir).where(~held_out))
    predictions_df = identify_language(_read_texts(spark, sf_dir), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
