"""Detect and redact PII by combining pattern matches with tagger predictions."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from worktrail.functions.columns import named, unique_column_name
from worktrail.llm.batches import annotate
from worktrail.llm.pii.decoding import tag_spans
from worktrail.llm.pii.network import TaggerNetwork
from worktrail.llm.pii.patterns import KINDS, Span, is_valid, find_pattern_spans
from worktrail.llm.pii.training import TrainingSettings, sample_texts, train_tagger
from worktrail.sources.scratch import materialize, scratch_scope

_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, learned boolean>>"
)


def _combine_spans(text: str, tagged: list[Span]) -> list[Span]:
    """Return pattern spans, plus valid tagger spans less than half covered by pattern spans."""
    spans = find_pattern_spans(text)
    if tagged:
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        for span in tagged:
            span_slice = slice(span.start, span.end)
            if (
                is_valid(span.kind, text[span_slice])
                and covered[span_slice].mean() < 0.5
            ):
                spans.append(span)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _label_with_patterns(column: pa.Array) -> tuple[list[list[Span]]]:
    return ([find_pattern_spans(text or "") for text in column.to_pylist()],)


def _detect_batch_spans(
    tagger: TaggerNetwork, column: pa.Array
) -> tuple[list[list[Span]]]:
    texts = column.fill_null("").to_pylist()
    return (list(map(_combine_spans, texts, tag_spans(tagger, texts))),)


def redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def _redact_batch(tagger: TaggerNetwork, column: pa.Array) -> tuple[list[str | None]]:
    """Return the redacted text for each row, or ``None`` for rows with no detected PII."""
    (spans_by_row,) = _detect_batch_spans(tagger, column)
    redacted_texts = [None] * len(column)
    for row, spans in enumerate(spans_by_row):
        text = column[row].as_py() if spans else None
        # Rescan, because redacting part of a longer digit sequence can create a new match.
        while spans:
            redacted_texts[row] = text = redact_spans(text, spans)
            spans = find_pattern_spans(text)
    return (redacted_texts,)


def fit_tagger(
    docs_df: DataFrame,
    text: str = "text",
    settings: TrainingSettings = TrainingSettings(),
) -> TaggerNetwork:
    """Train a tagger on a sample of an unlabeled corpus, using pattern matches as weak labels."""
    sample_df = sample_texts(
        docs_df.select(named(text).alias("text")), settings.sample_texts
    )
    with scratch_scope():
        return train_tagger(
            materialize(
                annotate(sample_df, ["text"], _SPANS_SCHEMA, _label_with_patterns)
            ),
            settings,
        )


def find_personal_data(
    docs_df: DataFrame, tagger: TaggerNetwork, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by kind and then by start offset.

    Each span has ``kind``, ``start``, ``end`` and ``learned`` fields. Offsets are in code points,
    and ``end`` is exclusive. Every valid pattern match is included. The tagger runs on the full
    text and adds ``learned`` spans if they pass validation for their kind. Spans may overlap. Null
    and empty texts have no spans.
    """
    return annotate(
        docs_df, [text], _SPANS_SCHEMA, partial(_detect_batch_spans, tagger)
    )


def redact_personal_data(
    docs_df: DataFrame, tagger: TaggerNetwork, text: str = "text"
) -> DataFrame:
    """Replace the PII detected by ``find_personal_data`` with placeholders, preserving nulls."""
    redacted_col = unique_column_name(docs_df, "_changed")
    return (
        annotate(
            docs_df, [text], f"{redacted_col} string", partial(_redact_batch, tagger)
        )
        .withColumn(text, coalesce(redacted_col, named(text)))
        .drop(redacted_col)
    )
