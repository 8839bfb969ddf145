"""Train the character-level tagger on a bounded sample of texts with labelled spans."""

import re
from dataclasses import dataclass
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    substring,
    transform,
    xxhash64,
)

from worktrail.llm.batches import to_valid_utf8
from worktrail.llm.pii.examples import generate_example
from worktrail.llm.pii.network import PADDING, TaggerNetwork, encode_symbols
from worktrail.llm.pii.patterns import KINDS
from worktrail.llm.words import SPACE

_EXCERPT_CHARS = 160
_EXCERPTS_PER_TEXT = 4
_WINDOW_CHARS = 80
_FALLBACK_TEXT = (
    "Please write to our office or call us, and keep this note for your records."
)


@dataclass(frozen=True)
class TrainingSettings:
    """``sample_texts`` caps the sample size: each text yields at most eight excerpts of 160 characters.

    ``invented_share`` is the fraction of windows given a synthetic example by ``examples.generate_example``.
    """

    sample_texts: int = 1_000
    invented_share: float = 0.8
    n_units: int = 16
    n_inputs: int = 8
    n_steps: int = 700
    batch_size: int = 32
    learning_rate: float = 0.02
    seed: int = 0


def sample_texts(df: DataFrame, n_texts: int) -> DataFrame:
    """Sample up to ``n_texts`` distinct rows by the hash of their ``text``."""
    fraction = min(1.0, 2 * n_texts / max(1, df.count()))
    text_hash = pmod(xxhash64("text"), 1 << 53)
    sample_df = df.where(col("text").isNotNull() & (text_hash < fraction * (1 << 53)))
    return sample_df.distinct().orderBy(text_hash).limit(n_texts)


def _encode_with_tag(text: str, kind: str | None = None) -> np.ndarray:
    """Encode ``text`` as two rows: its symbol ids, and the tag for ``kind`` at every position."""
    tags = np.full(len(text), KINDS.index(kind) + 1 if kind else 0, np.uint8)
    return np.stack([encode_symbols(text), tags])


def _excerpts(sample_df: DataFrame) -> list[np.ndarray]:
    """Collect tagged excerpts around each text's first spans and at evenly spaced offsets."""
    span_offsets = transform(
        F.slice(coalesce("spans", array()), 1, _EXCERPTS_PER_TEXT),
        lambda span: greatest(span["start"] - _EXCERPT_CHARS // 3, lit(0)).cast("int"),
    )
    stride = length("text") / _EXCERPTS_PER_TEXT
    uniform_offsets = [(stride * i).cast("int") for i in range(_EXCERPTS_PER_TEXT)]
    offset_col = col("at")
    excerpts_df = sample_df.withColumn(
        "at", explode(array_union(span_offsets, array(*uniform_offsets)))
    ).select(
        substring("text", offset_col + 1, lit(_EXCERPT_CHARS)),
        offset_col,
        F.filter(
            "spans",
            lambda span: (span["end"] > offset_col)
            & (span["start"] < offset_col + _EXCERPT_CHARS),
        ),
    )
    excerpts = [_encode_with_tag(_FALLBACK_TEXT)]
    for text, offset, spans in sorted(excerpts_df.collect(), key=repr):
        excerpts.append(excerpt := _encode_with_tag(text))
        for span in spans or ():
            if span.kind in KINDS:
                span_slice = slice(max(span.start - offset, 0), span.end - offset)
                excerpt[1, span_slice] = KINDS.index(span.kind) + 1
    return excerpts


class _WindowSampler:
    """Samples random training windows from excerpts, with replacement."""

    def __init__(self, excerpts: list[np.ndarray], settings: TrainingSettings):
        self._excerpts = excerpts
        self._invented_share = settings.invented_share
        self._random = Random(settings.seed)
        content = b" ".join(excerpt[0].tobytes() for excerpt in excerpts).decode(
            "latin-1"
        )
        self._words = sorted(set(re.findall(r"\b[A-Za-z]{3,12}\b", content)))
        self._padding = np.tile(np.array([[PADDING], [0]], np.uint8), _WINDOW_CHARS)

    def _window(self) -> np.ndarray:
        rng = self._random
        excerpt = rng.choice(self._excerpts)
        if rng.random() < self._invented_share:
            prefix, example, suffix, kind = generate_example(self._words, rng)
            untagged_spaces = np.flatnonzero((excerpt[0] == SPACE) & (excerpt[1] == 0))
            insert_at = rng.choice(untagged_spaces.tolist() or [0])
            # Occasionally drop the context so that the example starts or ends the text.
            left = excerpt[
                :, : insert_at + 1 if insert_at and rng.random() < 0.9 else 0
            ]
            right = (
                excerpt[:, insert_at:]
                if insert_at and rng.random() < 0.9
                else excerpt[:, :0]
            )
            parts = [
                left,
                _encode_with_tag(prefix),
                _encode_with_tag(example, kind),
                _encode_with_tag(suffix),
                right,
            ]
            context_chars = max(_WINDOW_CHARS - len(prefix + example + suffix), 0)
            start = left.shape[1] - rng.randint(
                context_chars // 4, context_chars - context_chars // 4
            )
        else:
            parts = [excerpt]
            start = rng.randint(-4, max(excerpt.shape[1] - _WINDOW_CHARS, 0))
        padded = np.hstack([self._padding, *parts, self._padding])
        return padded[:, start + _WINDOW_CHARS : start + 2 * _WINDOW_CHARS]

    def batch(self, size: int) -> np.ndarray:
        """Return the symbols and tags for a batch of ``size`` windows."""
        return np.stack([self._window() for _ in range(size)], axis=-1)


def _optimise(sampler: _WindowSampler, settings: TrainingSettings) -> TaggerNetwork:
    """Train with Adam, clipping gradients to unit norm and decaying the learning rate to zero."""
    rng = np.random.default_rng(settings.seed)
    network = TaggerNetwork.random(
        len(KINDS) + 1, settings.n_units, settings.n_inputs, rng
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, settings.n_steps + 1):
        _, gradients = network.gradients(*sampler.batch(settings.batch_size))
        clip_divisor = max(
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)), 1
        )
        learning_rate = settings.learning_rate * min(
            1, 2 * (1 - step / (settings.n_steps + 1))
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / clip_divisor - m)
            v += 0.01 * (np.square(gradient / clip_divisor) - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
    return network


def train_tagger(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> TaggerNetwork:
    """Train the tagger on rows of ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``).

    Null texts and spans whose kind is not in ``KINDS`` are ignored, and a null array is treated as empty.
    If the input has no rows, the tagger is trained on synthetic examples only.
    """
    sample_df = sample_texts(labelled_df.select("text", "spans"), settings.sample_texts)
    excerpts = _excerpts(sample_df.withColumn("text", to_valid_utf8("text")))
    return _optimise(_WindowSampler(excerpts, settings), settings)
