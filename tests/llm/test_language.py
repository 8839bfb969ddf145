"""Tests for cross-parsing against greedy longest matching, and for held-out language detection."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.llm.support import corpus
from tests.support import assert_rows_equal, make_df, collect_rows, read_table_rows
from worktrail.llm import queries, tables
from worktrail.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    encode_words,
)

LABELLED_SCHEMA = "lang string, text string"


def count_greedy_phrases(text: str, sample: str) -> int:
    text, sample = (encode_words([raw_text])[:-1] for raw_text in (text, sample))
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@given(
    st.text("abä ", min_size=1),
    st.lists(st.text("abcÄ .", max_size=40), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_reference(sample, texts):
    texts = [text * 30 for text in texts] + texts
    counts = LanguageModel({"x": [sample]}).count_phrases(texts)[:, 0]
    assert counts.tolist() == [count_greedy_phrases(text, sample) for text in texts]


def test_long_non_synchronizing_input_is_parsed_in_linear_time():
    assert LanguageModel({"x": ["aaa"]}).count_phrases(["a" * 6_000_000]).tolist() == [
        [2_000_000]
    ]


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    docs = tables.documents(spark, sample_corpus)
    predictions_df = queries.languages(spark, sample_corpus)
    joined_df = predictions_df.join(docs, "doc_id")
    is_correct = collect_rows(
        joined_df.where("held_out").selectExpr("lang = lang_pred")
    )
    assert is_correct.count((True,)) >= 0.98 * len(is_correct) > 150
    mislabelled_df = joined_df.withColumn(
        "lang", expr("if(held_out, 'zz', lang)")
    ).select(docs.columns)
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.languages(spark, str(tmp_path)), collect_rows(predictions_df)
    )


def test_only_texts_without_letters_are_undetermined(spark, any_corpus):
    docs = read_table_rows(any_corpus, "documents", "doc_id", "coalesce(text, '')")
    predictions_df = queries.languages(spark, any_corpus)
    assert_rows_equal(
        predictions_df.selectExpr(
            "doc_id", "lang_pred <> 'und'", "score BETWEEN 0 AND 1"
        ),
        [(doc_id, any(map(str.isalpha, text)), True) for doc_id, text in docs],
    )


def test_prediction_uses_full_text_and_breaks_ties_by_label_order(spark):
    examples = [
        ("en", "the cat"),
        ("ru", "кот и пёс"),
        ("nb", "en katt"),
        ("nn", "en katt"),
    ]
    labelled_df = make_df(
        spark, [*examples, (None, "кот"), ("xx", "123"), ("yy", None)], LABELLED_SCHEMA
    )
    texts = ["the cat " * 2_000 + "КОТ и пёс " * 9_000, "En katt!", "42"]
    predictions_df = identify_language(
        corpus(spark, texts), fit_language_model(labelled_df)
    )
    expected = [(0, "ru", True), (1, "nb", False), (2, "und", False)]
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0"), expected
    )
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(labelled_df, max_languages=3)


def test_training_sample_is_bounded_and_may_be_empty(spark):
    model = fit_language_model(
        make_df(spark, [("en", "abcdefgh")] * 50, LABELLED_SCHEMA), sample_chars=4
    )
    assert model.count_phrases(["abcd", "efgh"]).tolist() == [[1], [5]]
    predictions_df = identify_language(
        corpus(spark, ["text"]), fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    )
    assert_rows_equal(predictions_df, [("und", 0.0)], "lang_pred", "score")


def test_long_texts_do_not_dominate_training_sample(spark):
    short_examples = [
        ("en", "the quick brown fox"),
        ("de", "der schnelle braune fuchs"),
    ]
    examples = [
        (label, f"{text} {i}") for label, text in short_examples for i in range(10)
    ]
    # Synthetic noise documents, each longer than the total sample size limit.
    examples += [("en", f"{i} " + "z" * 3_000) for i in range(10)]
    for seed in range(5):
        labelled_df = make_df(
            spark,
            [(label, f"{text} {seed}") for label, text in examples],
            LABELLED_SCHEMA,
        )
        model = fit_language_model(labelled_df, sample_chars=2_000)
        assert model(pa.array([text for _, text in short_examples]))[0].tolist() == [
            "en",
            "de",
        ]
