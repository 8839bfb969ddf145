"""Tests for PII patterns, tagging and redaction. All addresses, numbers and credentials are fake."""

import hashlib
import re
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, corpus
from tests.support import assert_rows_equal, make_df, collect_rows, read_table_rows
from worktrail.llm import queries, tables
from worktrail.llm.pii.decoding import STRIDE, viterbi_decode, tag_spans
from worktrail.llm.pii.detection import (
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from worktrail.llm.pii.examples import generate_example
from worktrail.llm.pii.network import PADDING, TaggerNetwork
from worktrail.llm.pii.patterns import Span, find_pattern_spans
from worktrail.llm.pii.training import TrainingSettings, train_tagger

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111 1111 1111 1111"
FRAGMENTS = [*"a@._-+ ()é٣", "a@b.c", "0", "1.2", "255.", "256", "0000", CARD, "+49"]


def is_valid_match(kind: str, text: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", text))]
    if kind == "card":
        checksum = sum(
            int(c) for n, digit in enumerate(digits) for c in str(digit << n % 2)
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_corpus):
    return fit_tagger(tables.documents(spark, sample_corpus).where("doc_id < 500"))


@pytest.fixture(scope="module")
def unseen_prose(sample_corpus):
    docs = read_table_rows(sample_corpus, "documents", "doc_id", "text")
    return [
        text for doc_id, text in docs if doc_id >= 500 and not re.search("[0-9@]", text)
    ]


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_patterns_handle_very_long_character_runs():
    assert find_pattern_spans("a" * 10**6 + "@ " + "0" * 10**6 + ".1.2.3") == [
        Span("ip", 10**6 + 2, 2 * 10**6 + 8)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = TaggerNetwork(
        *(param.astype(float) for param in TaggerNetwork.random(3, 4, 2, rng))
    )
    batch = rng.integers(45, 70, (7, 5)), rng.integers(3, size=(7, 5))
    for name, gradient in network.gradients(*batch)[1]._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + d})
            for d in (delta, -delta)
        )
        loss_diff = plus.gradients(*batch)[0] - minus.gradients(*batch)[0]
        assert loss_diff == pytest.approx(2 * (gradient * delta).sum(), rel=1e-4)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("margin", [0, 7])
@pytest.mark.parametrize("bias", [0, 100, -100])
def test_inference_scores_match_training_even_with_saturated_gates(margin, bias):
    rng = np.random.default_rng(0)
    network = TaggerNetwork.random(3, 4, 2, rng)
    symbols = rng.integers(130, size=(STRIDE, 5))
    network.recurrent[:, ::2, -1] += bias
    expected = network._read_out(network._steps(symbols), *symbols.shape)[
        margin : STRIDE - margin
    ]
    np.testing.assert_allclose(
        network.scores(symbols, margin), expected, rtol=0, atol=1e-4
    )


def test_inference_avoids_expensive_tanh_and_exp(tagger):
    text = 'the token = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1" is it'
    with patch.multiple(np, tanh=None, exp=None):
        actual = tag_spans(tagger, [text])
    assert actual == [[Span("secret", 13, 53, True)]]


@pytest.mark.parametrize("margin", [0, 7])
@pytest.mark.parametrize("way", [1, -1])
def test_skipping_padding_does_not_change_window_scores(margin, way):
    rng = np.random.default_rng(0)
    network = TaggerNetwork.random(3, 4, 2, rng)
    symbols = rng.integers(130, size=(60, 150))
    symbols[np.arange(60)[:, None] >= np.sort(rng.integers(61, size=150))[::way]] = (
        PADDING
    )
    scored = slice(margin, 60 - margin)
    expected = network._read_out(network._steps(symbols), *symbols.shape)[scored]
    is_text = symbols[scored, None] != PADDING
    actual = network.scores(symbols, margin)
    np.testing.assert_allclose(actual * is_text, expected * is_text, rtol=0, atol=1e-4)


def test_short_texts_take_fewer_steps_than_full_windows():
    network = TaggerNetwork.random(2, 4, 2, np.random.default_rng(0))

    def count_steps(texts: list[str]) -> int:
        with patch.object(np, "matmul", wraps=np.matmul) as matmul:
            tag_spans(network, texts)
        return sum(call.args[1].shape[1] for call in matmul.call_args_list)

    long, short = "a" * 350, "a" * 10
    assert (
        2 * 200 * 360
        <= count_steps([long, short] * 200)
        < 0.7 * count_steps([long, long] * 200)
    )


@given(st.integers(0, 999), st.sampled_from([5, 300]))
def test_windowed_viterbi_finds_globally_optimal_path(seed, penalty_limit):
    rng = np.random.default_rng(seed)
    scores = -rng.integers(40, size=(60, 3), dtype=np.int16)
    scores[[0, -1], 1:] = -9_000
    transitions = -rng.integers(penalty_limit, size=(3, 3), dtype=np.int16) * ~np.eye(
        3, dtype=bool
    )
    best = scores[0].astype(int)
    for emissions in scores[1:]:
        best = (best[:, None] + transitions).max(axis=0) + emissions
    tags = viterbi_decode(scores.reshape(12, 5, 3).transpose(1, 2, 0), transitions)
    assert (
        scores[np.arange(60), tags].sum() + transitions[tags[:-1], tags[1:]].sum()
        == best.max()
    )


def test_tagger_finds_formats_missed_by_patterns_in_held_out_text(
    spark, tagger, unseen_prose
):
    rng, texts, expected_spans = Random(99), [], []
    for prose in unseen_prose:
        before, example, after, kind = generate_example(
            ["maria", "keller", "studio", "northwind"], rng
        )
        prefix = prose[: prose.find(" ", rng.randrange(len(prose))) + 1] + before
        texts.append(f"{prefix}{example}{after} {prose}")
        expected_spans.append(
            [(kind, len(prefix), len(prefix + example))] if kind else []
        )
    actual = collect_rows(
        find_personal_data(corpus(spark, texts), tagger).orderBy("doc_id"), "spans"
    )
    is_correct = [
        [(span["kind"], span["start"], span["end"]) for span in spans] == expected
        for text, (spans,), expected in zip(texts, actual, expected_spans)
        if not find_pattern_spans(text)
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 200


def test_redaction_leaves_clean_text_unchanged(spark, tagger, unseen_prose):
    numeric_text = "On 2021-03-04, 1,200 of order 4111111111111112 cost $9.50."
    texts = [*unseen_prose, *EDGE_CASE_TEXTS, numeric_text]
    assert_rows_equal(
        redact_personal_data(corpus(spark, texts), tagger), enumerate(texts)
    )


def test_detects_full_span_across_window_boundaries(tagger):
    secret = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"
    starts = range(50 * STRIDE - len(secret), 50 * STRIDE + 1)
    prefix = "and the " * STRIDE * 9 + 'token = "'
    texts = [f'{prefix[-start:]}{secret}" is it' for start in starts]
    assert tag_spans(tagger, texts) == [
        [Span("secret", pos, pos + 40, True)] for pos in starts
    ]


def test_tagger_learns_from_labelled_spans(spark):
    def make_labelled_row(number: int) -> tuple:
        prefix = "see " * (number % 5) + "code "
        span = {"kind": "secret", "start": len(prefix), "end": len(prefix) + 7}
        return f"{prefix}#{number}# on page {number + 7} here", [span]

    schema = "text string, spans array<struct<kind string, start int, end int>>"
    rows = [
        *map(make_labelled_row, range(10_000, 99_000, 997)),
        (None, None),
        ("plain", None),
    ]
    network = train_tagger(
        make_df(spark, rows, schema), TrainingSettings(invented_share=0, n_steps=150)
    )
    assert tag_spans(network, ["code #55555# on page 55555"]) == [
        [Span("secret", 5, 12, True)]
    ]


def test_redaction_replaces_spans_and_merges_overlaps(spark, tagger):
    cases = {
        "\U0001f600 to kim@example.org, from 192.0.2.7 now": "\U0001f600 to [EMAIL], from [IP] now",
        "as 4111111111111111@example.org is": "as [EMAIL] is",
        "call the office on (202) 555-0143 at ten": "call the office on [PHONE] at ten",
    }
    assert_rows_equal(
        redact_personal_data(corpus(spark, cases), tagger), enumerate(cases.values())
    )


def test_query_includes_all_pattern_spans(spark, any_corpus):
    actual = queries.personal_data(spark, any_corpus)
    expected = []
    spans_by_doc = dict(collect_rows(actual.where("spans <> ''"), "doc_id", "spans"))
    for doc_id, text in read_table_rows(
        any_corpus, "documents", "doc_id", "coalesce(text, '')"
    ):
        spans = reference_spans(text)
        formatted = [f"{span.kind}:{span.start}:{span.end}" for span in spans]
        assert set(formatted) <= set(spans_by_doc.get(doc_id, "").split(","))
        counts = (
            sum(span.kind == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(formatted).encode()).hexdigest())
        )
    assert_rows_equal(actual.drop("spans"), expected)
