"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is represented by a sample text. A document is parsed greedily into the longest
phrases that occur in a sample. With c phrases against a sample of m bytes, c log m estimates
the bits needed to encode the document in that language. The lowest-cost language is predicted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    least,
    left,
    length,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from worktrail.llm.arrays import RaggedArray
from worktrail.llm.batches import annotate, to_valid_utf8
from worktrail.llm.suffix_automaton import BORDER, SuffixAutomaton
from worktrail.llm.words import SPACE, fold_characters

UNDETERMINED = "und"

_LANE_BYTES = 256


def encode_words(texts: list[str]) -> bytes:
    """Encode lowercased words as UTF-8, with a space after each word and ``BORDER`` after each text."""
    ends = np.cumsum([len(text) + 2 for text in texts]) - 1
    characters = fold_characters("  ".join(texts) + "  ", str.isalpha)
    is_letter = characters != SPACE
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    characters[ends], keep_mask[ends] = BORDER, True
    return characters[keep_mask].tobytes().decode("utf-32-le").encode()


class LanguageModel:
    """Language classifier with one suffix automaton per language, built from its example texts."""

    def __init__(self, examples: dict[str, list[str]]):
        self.languages = sorted(examples)
        self._automata = [
            SuffixAutomaton(encode_words(examples[lang])) for lang in self.languages
        ]

    def count_phrases(self, texts: list[str]) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        encoded = np.frombuffer(encode_words(texts), np.uint8)
        offsets = np.append(0, np.flatnonzero(encoded == BORDER) + 1)
        lanes = (
            np.pad(encoded, (0, -len(encoded) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        for column, automaton in enumerate(self._automata):
            starts = automaton.phrase_starts(lanes).T.ravel()[: len(encoded)]
            counts[:, column] = RaggedArray(starts, offsets).sums() - 1
        return counts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = self.count_phrases(texts.fill_null("").to_pylist())
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if (has_phrases := phrase_counts.any(axis=1)).any():
            bits = phrase_counts[has_phrases] * np.log2(
                [a.sample_length + 1 for a in self._automata]
            )
            sorted_bits = np.pad(
                np.sort(bits, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
            )
            labels[has_phrases] = np.array(self.languages, object)[bits.argmin(axis=1)]
            scores[has_phrases] = 1 - sorted_bits[:, 0] / sorted_bits[:, 1]
        return labels, scores


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_texts: int = 500,
    sample_chars: int = 100_000,
    max_languages: int = 200,
    min_sample_texts: int = 20,
) -> LanguageModel:
    """Fit a model on a bounded sample of each language's rows.

    Each language's texts are hashed into ``sample_texts`` buckets and one is sampled per bucket, up
    to ``sample_chars`` characters in total, so row order and duplicates do not affect the sample.
    Texts are truncated so that ``min_sample_texts`` of them fit, or all of them if there are fewer;
    otherwise one long junk document could make up a language's entire sample.

    Rows with a null label or no letters are ignored. Raises ``ValueError`` if there are more than
    ``max_languages`` distinct labels.
    """
    rows = labelled.select(
        to_valid_utf8(label).alias("label"), to_valid_utf8(text).alias("text")
    )
    rows = rows.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("draw", xxhash64("text"))
    label_window = Window.partitionBy("label")
    n_required = least(count("*").over(label_window), lit(min_sample_texts))
    preceding_chars = F.sum("size").over(label_window.orderBy("draw")) - col("size")
    sample_keys = (
        rows.groupBy("label", pmod("draw", sample_texts))
        .agg(F.min("draw").alias("draw"), min_by(length("text"), "draw").alias("size"))
        .withColumn("size", least("size", ceil(sample_chars / n_required)))
        .withColumn("room", least("size", sample_chars - preceding_chars))
        .where(col("room") > 0)
        .select("label", "draw", col("room").cast("int"))
    )
    collected_keys = sample_keys.limit(max_languages * sample_texts + 1).toArrow()
    if len(collected_keys["label"].unique()) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} different values")
    sample = (
        rows.join(
            broadcast(
                rows.sparkSession.createDataFrame(collected_keys, sample_keys.schema)
            ),
            ["label", "draw"],
        )
        .select("label", "draw", left("text", "room"))
        .distinct()
    )
    examples: dict[str, list[str]] = {}
    for lang, _, example in sorted(sample.collect()):
        examples.setdefault(lang, []).append(example)
    return LanguageModel(examples)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language that encodes the full text in the fewest bits, and ``score``.

    The score is the fraction of bits saved relative to the second-best language. It is 0 for a tie,
    which resolves to the first label in sort order, and 1 if the model has only one language. Null
    text, text without letters, or a model with no languages yields ``und`` and 0.
    """
    return annotate(docs, [text], "lang_pred string, score double", model)
