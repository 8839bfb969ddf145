"""Document fingerprints using consistent weighted sampling (Ioffe, 2010).

A text is represented as a set of weighted terms. Each sample in its fingerprint selects one term
and a quantized level below that term's weight, using gamma variates that depend only on the term
and the sample index. The probability that two texts produce the same sample equals their
generalised Jaccard similarity: the sum of per-term minimum weights divided by the sum of per-term
maximum weights.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    length,
    lit,
    regexp_extract_all,
    try_divide,
    zip_with,
)

from worktrail.llm.arrays import RaggedArray, mix64
from worktrail.llm.batches import SLICE_SIZE, annotate
from worktrail.llm.shingles import shingle_hashes

DIGITS_PER_SAMPLE = 8

_DRAW_BITS = 21


def _bits_to_uniforms(bits: np.ndarray, count: int) -> list[np.ndarray]:
    """Extract up to three uniform variates in the open interval (0, 1) from each 64 random bits."""
    fields = ((bits >> (_DRAW_BITS * n)).astype(np.int32) for n in range(count))
    return [
        ((f & 2**_DRAW_BITS - 1).astype(np.float32) + 0.5) * 2.0**-_DRAW_BITS
        for f in fields
    ]


def _draw_weighted_sample(
    terms: np.ndarray, log_weights: np.ndarray, seed: np.uint64
) -> tuple[np.ndarray, ...]:
    """Return each weighted term's level and positive cost. The lowest-cost term is the one sampled."""
    bits = mix64(terms ^ seed)
    step_a, step_b, phase = _bits_to_uniforms(bits, 3)
    cost_a, cost_b = _bits_to_uniforms(mix64(bits), 2)
    # The negative log of the product of two uniform variates is Gamma(2, 1) distributed.
    step = -np.log(step_a * step_b)
    cost = -np.log(cost_a * cost_b)
    level = np.floor(log_weights / step + phase)
    return level, cost * np.exp(step * (phase - level - 1))


@dataclass(frozen=True)
class WeightedSampler:
    """Computes weighted MinHash fingerprints, which are comparable only under identical settings.

    A term is ``term_words`` consecutive words, as in ``shingle_hashes``. A term that occurs n times
    has weight n, or 1 + ln n to keep the most common words from dominating the similarity.
    """

    n_samples: int = 128
    term_words: int = 1
    weighting: Literal["count", "log_count"] = "log_count"
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.n_samples, self.term_words) < 1 or self.weighting not in (
            "count",
            "log_count",
        ):
            raise ValueError(f"invalid settings: {self}")

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return one row of 32-bit samples per text, all zeros for a text without words."""
        terms, counts = shingle_hashes(texts, self.term_words).tally()
        # Compute draws once per distinct (term, weight) pair and reuse them across texts.
        codes, uniques = pd.factorize(terms.values + counts.astype(np.uint64))
        unique_indices = np.zeros(len(uniques), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        hashes = terms.values[unique_indices]
        counts = counts[unique_indices]
        weights = counts if self.weighting == "count" else 1 + np.log(counts)
        log_weights = np.log(weights).astype(np.float32)
        # Break cost ties by term hash so the result does not depend on the rest of the batch.
        hash_order = np.argsort(hashes)
        tiebreakers = np.argsort(hash_order)
        nonempty_rows = np.flatnonzero(terms.lengths)
        samples = np.zeros((len(terms), self.n_samples), np.uint32)
        seeds = np.random.SeedSequence(self.seed).generate_state(
            self.n_samples, np.uint64
        )
        for i, seed in enumerate(seeds):
            levels, costs = _draw_weighted_sample(hashes, log_weights, seed)
            # Positive floats sort in the same order as their bit patterns.
            sort_keys = costs.view(np.int32).astype(np.int64) << 32 | tiebreakers
            min_keys = np.minimum.reduceat(
                sort_keys.take(codes), terms.offsets[nonempty_rows]
            )
            selected = hash_order[min_keys.astype(np.int32)]
            samples[nonempty_rows, i] = mix64(
                hashes[selected] + levels[selected].astype(np.uint64)
            )
        return samples

    def __call__(self, *columns: pa.Array) -> list[pa.Array]:
        texts = pa.concat_arrays([column.cast(pa.large_binary()) for column in columns])
        texts = texts.fill_null(b"").dictionary_encode()
        hex_digits = (
            self.signatures(texts.dictionary).astype(">u4").tobytes().hex().encode()
        )
        offsets = (
            np.arange(len(texts.dictionary) + 1) * self.n_samples * DIGITS_PER_SAMPLE
        )
        fingerprints = (
            RaggedArray(np.frombuffer(hex_digits, np.uint8), offsets)
            .to_binary()
            .cast(pa.string())
        )
        return [
            fingerprints.take(rows)
            for rows in texts.indices.to_numpy().reshape(len(columns), -1)
        ]


def with_fingerprints(
    docs: DataFrame,
    texts: Mapping[str, str] | None = None,
    sampler: WeightedSampler = WeightedSampler(),
) -> DataFrame:
    """Add a ``fingerprint`` of each row's full ``text``, with eight hexadecimal digits per sample.

    ``texts`` maps output column names to text columns, to fingerprint other or multiple columns.
    Identical texts have identical fingerprints. Null texts and texts without words get all zeros.
    """
    texts = texts or {"fingerprint": "text"}
    schema = ", ".join(f"`{name}` string" for name in texts)
    return annotate(
        docs, list(texts.values()), schema, sampler, len(texts) * SLICE_SIZE // 4
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints.

    Texts without words match only each other. Returns null if either fingerprint is null.
    """
    sample_pattern = lit(f".{{{DIGITS_PER_SAMPLE}}}")
    samples = (
        regexp_extract_all(fingerprint, sample_pattern, 0)
        for fingerprint in (left, right)
    )
    matches = zip_with(*samples, lambda x, y: x.eqNullSafe(y))
    n_matches = array_size(array_remove(matches, False))
    return try_divide(n_matches * DIGITS_PER_SAMPLE, length(left))
