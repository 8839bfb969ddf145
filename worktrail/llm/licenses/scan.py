"""Detect license notices with ordered regex rules.

A single Aho-Corasick pass finds the keywords in a text, and a rule runs only if all its keywords
are present. Overlapping matches are then resolved. A match contained in a longer one is dropped,
such as "General Public License" inside "Lesser General Public License". Remaining overlaps are
resolved in favor of the higher priority, with ties going to the earlier rule.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_union, coalesce, lit, sort_array

from worktrail.llm.batches import annotate
from worktrail.llm.licenses.rules import NO_LICENSE, RULES, Rule
from worktrail.llm.words import PUNCTUATION_TABLE, fold_characters

# Every occurrence of these phrases is reported, regardless of rule matches.
KEY_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_RESULT_SCHEMA = """
    n_words long,
    mentions array<struct<label string, word long>>,
    notices array<struct<label string, start long, end long, priority int>>
"""


class Notice(NamedTuple):
    label: str
    start: int
    end: int
    priority: int


def resolve_matches(matches: Iterable[Notice]) -> list[Notice]:
    """Return non-overlapping matches sorted by position. The input must be in rule order."""
    ranked = sorted(matches, key=lambda match: -match.priority)
    outermost, max_end = set(), 0
    for match in sorted(ranked, key=lambda match: (match.start, -match.end)):
        if match.end > max_end:
            outermost.add(match)
            max_end = match.end
    resolved, covered = [], bytearray(max_end)
    for match in ranked:
        if match in outermost and covered.find(1, match.start, match.end) < 0:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            resolved.append(match)
    return sorted(resolved, key=lambda match: match.start)


class LicenseScanner:
    """Extract the word count, key phrase mentions and license notices for each text in a batch."""

    def __init__(
        self, rules: Sequence[Rule] = RULES, phrases: Mapping[str, str] = KEY_PHRASES
    ):
        self._rules = rules
        self._phrases = [
            (
                label,
                set(words),
                re.compile(f"(?<![^ ])(?={' +'.join(words)}(?![^ ]))".encode()),
            )
            for phrase, label in phrases.items()
            if (words := phrase.encode().translate(PUNCTUATION_TABLE).decode().split())
        ]
        self._gated_by = defaultdict(list)
        for index, rule in enumerate(rules):
            self._gated_by[max(sorted(rule.keywords), key=len)].append(index)
        self._automaton = ahocorasick.Automaton()
        keyword_sets = [rule.keywords for rule in rules] + [
            words for _, words, _ in self._phrases
        ]
        for keywords in keyword_sets:
            for keyword in keywords:
                self._automaton.add_word(f" {keyword}", keyword)
        self._automaton.make_automaton()

    def _notices(self, normalized_text: str, keywords: set[str]) -> list[Notice]:
        rule_indices = sorted(
            i for keyword in keywords for i in self._gated_by.get(keyword, ())
        )
        matches = (
            Notice(rule.label, *match.span(), rule.priority)
            for rule in map(self._rules.__getitem__, rule_indices)
            if rule.keywords <= keywords
            for match in rule.pattern.finditer(normalized_text)
        )
        return [
            notice for notice in resolve_matches(matches) if notice.label != NO_LICENSE
        ]

    def _mentions(self, text_bytes: bytes, keywords: set[str]) -> list[tuple[str, int]]:
        occurrences = sorted(
            (match.start(), label)
            for label, required_keywords, pattern in self._phrases
            if required_keywords <= keywords
            for match in pattern.finditer(text_bytes)
        )
        mentions, offset, word_index = [], 0, 0
        for start, label in occurrences:
            offset, word_index = start, word_index + len(
                text_bytes[offset:start].split()
            )
            mentions.append((label, word_index))
        return mentions

    def scan(self, text: str) -> tuple[int, list[tuple[str, int]], list[Notice]]:
        text_bytes = text.encode().translate(PUNCTUATION_TABLE)
        normalized_text = (
            fold_characters(text, str.isalnum).tobytes().decode("utf-32-le")
        )
        keywords = {
            keyword for _, keyword in self._automaton.iter(" " + normalized_text)
        }
        return (
            len(text_bytes.split()),
            self._mentions(text_bytes, keywords),
            self._notices(normalized_text, keywords),
        )

    def __call__(self, texts: pa.Array) -> list[tuple]:
        return list(zip(*map(self.scan, texts.fill_null("").to_pylist())))


def scan_licenses(
    docs_df: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = KEY_PHRASES,
) -> DataFrame:
    """Scan the full text of each document and add license detection columns.

    * ``notices``: the matches left after overlap resolution, with ``label``, ``start``, ``end``
      (in code points) and ``priority``;
    * ``n_words``: the word count, where a word is a run of ASCII letters, digits and non-ASCII
      characters;
    * ``mentions``: every occurrence of one of ``phrases``, with its ``label`` and the index of its
      first ``word``. Mentions are never suppressed;
    * ``labels``: the sorted distinct labels of the notices and mentions;
    * ``score``: the highest notice priority, scaled to the range 0 to 1.

    Null or empty text yields a word count of 0, empty arrays and a score of 0.
    """
    labels = sort_array(array_union("mentions.label", "notices.label"))
    score = coalesce(array_max("notices.priority") / 100, lit(0.0))
    scanned_df = annotate(
        docs_df, [text], _RESULT_SCHEMA, LicenseScanner(rules, phrases)
    )
    return scanned_df.withColumns({"labels": labels, "score": score})
