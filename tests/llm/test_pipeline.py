"""Tests for the corpus pipeline, stage by stage and end to end."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import ITEM_SCHEMA
from tests.support import make_df, collect_rows, read_table_rows
from worktrail.llm import tables
from worktrail.sources.scratch import materialize


def test_each_stage_filters_or_transforms_target_docs(
    spark, sample_corpus, piece_model, tmp_path
):
    docs = tables.documents(spark, sample_corpus).where("doc_id < 150")
    prose = (
        docs.where("lang = 'en' AND n_chars > 3000 AND text NOT RLIKE '[0-9@|%!]'")
        .first()
        .text
    )
    words = prose.split()[::-1]
    clean, benchmark, prefix = (" ".join(words[start::3]) for start in range(3))
    # The injected texts, including the email address in the last one, are synthetic.
    texts = [
        clean,
        "404 --- 500",
        clean,
        f"{clean} again",
        benchmark,
        f"{prefix} kim@example.org and",
    ]
    injected = [
        (doc_id, text, None, "planted", len(text))
        for doc_id, text in enumerate(texts, 900)
    ]
    docs = docs.union(make_df(spark, injected, docs.schema))
    make_df(spark, [(1, benchmark)], ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    retained_ids = []
    for _, stage in corpus_pipeline.STAGES:
        stage_input, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        retained_ids.append(
            sorted(row.doc_id - 900 for row in docs.where("doc_id >= 900").collect())
        )
    assert retained_ids == [[0, 2, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5], [0, 5]]
    assert stage_input.where("n_chars <> length(text)").isEmpty()
    assert docs.where("round_trip").count() > 125
    ids = dict(collect_rows(docs, "doc_id", "ids"))
    decoded = SentencePieceProcessor(model_file=piece_model).decode(
        [ids[900], ids[905]]
    )
    assert decoded == [clean, f"{prefix} [EMAIL] and"]


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, awkward_corpus):
    docs = tables.documents(spark, awkward_corpus)
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = stage(spark, docs, awkward_corpus)
        assert stage_output.dtypes == docs.dtypes
        rows = collect_rows(stage_output)
        assert {row[-6:] for row in rows} == {tuple("abcdef")}
        row_counts.append(len(rows))
    assert row_counts == [13, 15, 14, 17]
    assert (
        corpus_pipeline.encode(spark, docs, awkward_corpus).where("round_trip").count()
        == 17
    )


def test_end_to_end_run_encodes_most_documents(spark, any_corpus):
    n_docs = len(read_table_rows(any_corpus, "documents", "doc_id"))
    rows = collect_rows(
        corpus_pipeline.run(spark, any_corpus), "n_tokens", "ids", "round_trip"
    )
    assert all(
        n_tokens == len(ids) > 0 and round_trip for n_tokens, ids, round_trip in rows
    )
    assert 0.5 * n_docs <= len(rows) <= 0.95 * n_docs
