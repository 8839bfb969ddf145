"""Compare title spelling variants and fuzzy matches with pure Python reference implementations."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.support import assert_rows_equal, read_non_null_jobs, make_df, fetch_sql_rows
from worktrail.schemas import TITLE_LABEL
from worktrail.titles import queries, spelling


def count_titles(data_dir: str) -> Counter:
    return Counter(title for (title,) in read_non_null_jobs(data_dir, "title"))


def expected_variants(counts: Counter) -> list[tuple]:
    groups = defaultdict(list)
    for title in sorted(counts, key=lambda title: (-counts[title], title)):
        lowered = unicodedata.normalize("NFKC", title).lower()
        groups[re.sub(r"[ \t\r\n]+", " ", lowered).strip(" ")].append(title)
    return [
        (title, normalized, titles[0], counts[title], sum(map(counts.get, titles)))
        for normalized, titles in groups.items()
        for title in titles
    ]


def test_variants_map_to_most_frequent_spelling(spark, any_folder):
    result = queries.title_spelling_variants(spark, any_folder)
    assert_rows_equal(result, expected_variants(count_titles(any_folder)))


def test_variants_handle_unicode_normalization_and_non_latin_scripts(spark):
    titles = ["Café", "cafe\N{COMBINING ACUTE ACCENT}", "cafe", "ﬁtter", "FITTER\xa0"]
    titles += ["ΟΔΗΓΟΣ", "οδηγος", "İŞ"]
    jobs = make_df(spark, zip(titles), "title string")
    assert_rows_equal(
        spelling.map_spelling_variants(jobs), expected_variants(Counter(titles))
    )


def edit_distance(source: str, target: str, limit: int) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if the distance exceeds it."""
    if abs(len(source) - len(target)) > limit or len(set(source) - set(target)) > limit:
        return limit + 1
    prev_row = list(range(len(target) + 1))
    for source_char in source:
        row = [prev_row[0] + 1]
        for i, target_char in enumerate(target):
            substitution_cost = prev_row[i] + (source_char != target_char)
            row.append(min(substitution_cost, prev_row[i + 1] + 1, row[-1] + 1))
        prev_row = row
        if min(row) > limit:
            break
    return prev_row[-1]


def expected_matches(counts: Counter, labels: list[str], limit: int) -> list[tuple]:
    def find_nearest_label(title: str) -> tuple:
        distances = (
            (edit_distance(title.lower(), label.lower(), limit), label)
            for label in labels
        )
        return min(
            (pair for pair in distances if pair[0] <= limit), default=(None, None)
        )[::-1]

    return [
        (title, n_jobs, *find_nearest_label(title)) for title, n_jobs in counts.items()
    ]


def test_each_title_matches_its_nearest_label(spark, any_folder):
    label_rows = fetch_sql_rows(
        "SELECT title FROM title_labels WHERE occupation_id IS NOT NULL", any_folder
    )
    labels = [title for (title,) in label_rows if title is not None]
    result = queries.match_titles_to_labels(spark, any_folder)
    assert_rows_equal(
        result, expected_matches(count_titles(any_folder), labels, limit=2)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_matching_has_no_false_negatives_on_short_strings(spark, max_edits):
    titles = [
        "".join(chars)
        for length in range(8)
        for chars in product("aB\U00010400", repeat=length)
    ]
    labels = ["", "b", "Ab\U00010428", "abbab", "\U00010428aab\U00010428ba", "bbbbaaaa"]
    result = spelling.match_titles_to_labels(
        make_df(spark, zip(titles), "title string"),
        make_df(spark, [(label, 1) for label in labels], TITLE_LABEL),
        max_edits,
    )
    assert_rows_equal(result, expected_matches(Counter(titles), labels, max_edits))
