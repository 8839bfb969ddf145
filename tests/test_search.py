"""Compare career search with a brute-force BM25 reference implementation."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

from tests.support import (
    assert_rows_equal,
    job,
    make_jobs_df,
    get_query_plan,
    read_table_rows,
)
from worktrail.careers import queries
from worktrail.careers.search import CareerIndex


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text or "").lower())


def best_matches(jobs: list[tuple], query: str, k: int) -> list[tuple]:
    documents = defaultdict(Counter)
    scores = Counter()
    for person_id, title, _ in set(jobs):
        if person_id is not None and words(title):
            documents[person_id].update(words(title))
    n_tokens = sum(document.total() for document in documents.values())
    for term in set(words(query)):
        matching_docs = {
            person_id: document
            for person_id, document in documents.items()
            if term in document
        }
        idf = math.log(
            1 + (len(documents) - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
        )
        for person_id, document in matching_docs.items():
            length_ratio = document.total() * len(documents) / n_tokens
            tf = document[term]
            scores[person_id] += (
                idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length_ratio))
            )
    ranked = sorted(
        scores, key=lambda person_id: (-round(scores[person_id], 6), person_id)
    )[:k]
    return [
        (query, rank, person_id, scores[person_id])
        for rank, person_id in enumerate(ranked, 1)
    ]


def test_search_ranks_profiles_by_bm25(spark, any_folder):
    jobs = read_table_rows(any_folder, "job_entries", "id", "title", "fromDate")
    searches = [*queries.SEARCHES, "cook, COOK or clerk"]
    expected = [match for query in searches for match in best_matches(jobs, query, 20)]
    assert_rows_equal(
        queries.search_profiles(spark, any_folder, searches=searches), expected
    )


def test_persisted_index_search_normalizes_case_and_unicode(spark, tmp_path):
    titles = {
        "b": "CAFÉ-chef",
        "a": "ｃａｆé chef",
        "c": "cafe",
        "d": "?",
        None: "café",
    }
    jobs = make_jobs_df(
        spark, *[job(title, id=person_id) for person_id, title in titles.items()] * 2
    )
    CareerIndex(spark, str(tmp_path / "index")).create(jobs)
    index = CareerIndex(spark, str(tmp_path / "index"))
    result = index.search(["Café", "Café", "", "pilot"])
    score = math.log(1.6) * 2.2 / 2.38
    assert_rows_equal(result, [("Café", 1, "a", score), ("Café", 2, "b", score)])
    assert "In(word, [" in get_query_plan(result)
    assert index.search(["chef"], k=1).count() == 1 and index.search([]).isEmpty()
