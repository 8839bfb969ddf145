"""Tests for raw line validation, job cleaning and entity resolution.

The corrupt lines and values in this file are synthetic test data.
"""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    assert_rows_equal,
    parse_date,
    make_df,
    job,
    make_jobs_df,
    to_json_line,
    record,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)
from worktrail import catalog
from worktrail.quality import cleaning, identity, lines, queries
from worktrail.schemas import JOB_FIELDS, PERSON_FIELDS, PLACEHOLDER_ID
from worktrail.sources.scratch import materialize


def make_profile_line(history) -> str:
    profile = {"firstName": "", "lastName": "", "jobHistory": history}
    return to_json_line({"id": "a", "profile": profile})


VALID_LINE = make_profile_line(
    [job('say "7": \\', -(2**63), "2020-02-29"), {"unknown": [None]}]
)
ESCAPED_KEY_LINE = VALID_LINE.replace('"id"', '"\\u0069d" ')
LINES_BY_STATUS = {
    "ok": [VALID_LINE, f" {VALID_LINE}\t", ESCAPED_KEY_LINE, make_profile_line([])],
    "blank": ["", " \t\r"],
    "malformed": [
        *(
            VALID_LINE[:-1],
            VALID_LINE * 2,
            VALID_LINE + ",",
            VALID_LINE + ', "more": 1',
        ),
        *(f"[{VALID_LINE}]", "null", "7", '"text"', "{'id': 'a'}", '{"id": NaN}'),
    ],
    "missing_field": [
        *("{}", '{"id": "a", "profile": 7}', VALID_LINE.replace('"id"', '"ID"')),
        *(
            to_json_line(record("a", first=None)),
            make_profile_line(None),
            make_profile_line([7, None]),
        ),
    ],
    "wrong_type": [
        *(
            to_json_line(record(7)),
            make_profile_line({}),
            make_profile_line("[]"),
            make_profile_line([[]]),
        ),
        *(
            make_profile_line(["{}"]),
            make_profile_line([{"location": 7, "salary": "lots"}]),
        ),
    ],
    "bad_salary": [
        make_profile_line([{"salary": salary, "toDate": 1}])
        for salary in ("7", 7.0, 2**63, True)
    ],
    "bad_date": [
        make_profile_line([{}, {"toDate": end}])
        for end in ("2019-02-29", "2019-1-5", "", 2019)
    ],
}


def test_line_status_reports_first_validation_error(spark):
    expected = [
        (text, status) for status, texts in LINES_BY_STATUS.items() for text in texts
    ]
    lines_df = make_df(spark, [(text,) for text, _ in expected], "line string")
    assert_rows_equal(lines.with_status(lines_df), expected)


def test_schema_drift_uses_last_duplicate_key_and_traverses_only_known_levels(spark):
    rows = [
        ("b", '{"id": 1, "id": "x", "meta": {"profile": {"hidden": 1}}}'),
        (
            "a",
            '{"id": "7", "profile": {"jobHistory": [{"id": null}, 3, {"id": null}]}}',
        ),
        ("c", '{"id": "cut'),
        ("d", to_json_line({' a" \\': True})),
    ]
    assert_rows_equal(
        lines.schema_drift(make_df(spark, rows, "file_name string, line string")),
        [
            ("record", "id", "string", 2, 2, "a", True),
            ("record", ' a" \\', "boolean", 1, 1, "d", False),
            ("record", "meta", "object", 1, 1, "b", False),
            ("record", "profile", "object", 1, 1, "a", True),
            ("profile", "jobHistory", "array", 1, 1, "a", True),
            ("job", "id", "null", 2, 1, "a", False),
        ],
    )


def test_only_files_with_unusually_high_error_rates_are_suspect(spark):
    rows = (
        [("usual", "ok")] * 300
        + [("usual", "bad_date")] * 9
        + [("bad", "malformed")] * 9
    )
    statuses = make_df(
        spark, [*rows, ("empty", "blank")], "file_name string, status string"
    )
    expected = [("usual", 309, 9, False), ("bad", 9, 9, True), ("empty", 0, 0, False)]
    columns = ("file_name", "n_lines", "n_faulty", "suspect")
    assert_rows_equal(lines.delivery_health(statuses), expected, *columns)


def test_delivery_health_error_counts_match_line_statuses(spark, any_folder):
    counts_by_file = defaultdict(Counter)
    for _, name, status in fetch_sql_rows(
        catalog.load_sql_statements()["validate_profile_lines"], any_folder
    ):
        counts_by_file[name][status] += 1
    assert_rows_equal(
        queries.delivery_health(spark, any_folder),
        [
            (name, *(counts[error] for error in lines.ERROR_TYPES))
            for name, counts in counts_by_file.items()
        ],
        *("file_name", *(f"n_{error}" for error in lines.ERROR_TYPES)),
    )


def test_clean_jobs_fixes_each_error_type(spark):
    jobs = make_jobs_df(
        spark,
        *[job("cook", 10, "2010-01-01", location="Oslo", id="a")] * 2,
        job(" COOK", 10, "2010-01-01", location="oslo ", id="a"),
        job("chef", 0, "2015-06-01", "2012-03-01", location="", id="a"),
        job("pilot", -1, "2020-01-01", "2099-12-31", id="a"),
        job("nurse", 5, "1900-01-01", "2001-01-01", id="b"),
        job(" ", 0, id="b"),
        job("baker", 7, id="a"),
        job("clerk", 3, "2005-01-01", "1900-01-01", id="c"),
        job("clerk", 4, None, "1900-01-01", id="c"),
        *(
            job("cook", 1, start, id=PLACEHOLDER_ID)
            for start in ("2010-01-01", "2011-01-01")
        ),
    )
    assert_rows_equal(
        cleaning.clean_jobs(jobs),
        [
            (
                "a",
                "cook",
                "Oslo",
                10,
                parse_date("2010-01-01"),
                parse_date("2012-02-29"),
            ),
            (
                "a",
                "chef",
                None,
                None,
                parse_date("2012-03-01"),
                parse_date("2015-06-01"),
            ),
            ("a", "pilot", None, None, parse_date("2020-01-01"), None),
            ("b", "nurse", None, 5, None, parse_date("2001-01-01")),
            ("a", "baker", None, 7, None, None),
            ("c", "clerk", None, 3, None, parse_date("2005-01-01")),
            ("c", "clerk", None, 4, None, parse_date("1900-01-01")),
            (PLACEHOLDER_ID, "cook", None, 1, parse_date("2010-01-01"), None),
            (PLACEHOLDER_ID, "cook", None, 1, parse_date("2011-01-01"), None),
        ],
        *("id", *JOB_FIELDS),
    )


def test_clean_jobs_returns_valid_rows_and_is_idempotent(spark, any_folder):
    cleaned = materialize(queries.clean_job_entries(spark, any_folder))
    assert cleaned.where(
        "salary <= 0 OR toDate < fromDate OR trim(title) = ''"
    ).isEmpty()
    open_job_start = when(col("toDate").isNull(), col("fromDate"))
    has_stale_open_job = (F.min(open_job_start) < F.max("fromDate")).alias("overtaken")
    people = (
        cleaned.where(col("id") != PLACEHOLDER_ID).groupBy("id").agg(has_stale_open_job)
    )
    assert people.where("overtaken").isEmpty()
    assert_rows_equal(cleaning.clean_jobs(cleaned), collect_rows(cleaned))


def test_clusters_are_transitive_and_exclude_placeholder_id(spark):
    titles_by_id = {
        "d": "1",
        "b": "12",
        "c": "23",
        "a": "3",
        "e": "4",
        "f": "5",
        PLACEHOLDER_ID: "45",
    }
    entries = [
        job(
            title,
            None,
            "2020-01-01",
            location="Oslo",
            id=person_id,
            firstName="Kim",
            lastName="Vale",
        )
        for person_id, titles in titles_by_id.items()
        for title in titles
    ]
    expected = [
        *((person_id, "a", 4) for person_id in "abcd"),
        ("e", "e", 1),
        ("f", "f", 1),
    ]
    assert_rows_equal(
        identity.same_person_clusters(make_jobs_df(spark, *entries)), expected
    )


def test_only_rare_shared_jobs_outweigh_name_mismatch(spark, either_route):
    common_job = job("clerk", 100, "2020-01-01", location="Oslo")
    rare_job = job("bell founder", 731, "2011-04-17", "2013-02-02", "Graz")
    unrelated = [
        {**common_job, **dict.fromkeys(PERSON_FIELDS, f"p{i}")} for i in range(60)
    ]
    renamed = [
        {**rare_job, "id": name, "firstName": "Ida", "lastName": name}
        for name in ("Berg", "Wu")
    ]
    pairs = identity.likely_same_person(make_jobs_df(spark, *unrelated, *renamed))
    ((*pair, _, probability),) = collect_rows(pairs.drop("group_id"))
    assert pair == ["Berg", "Wu", 1, 0, True, False] and probability > 0.99


def test_pairs_count_all_shared_jobs_and_form_one_group_per_person(spark, either_route):
    titles_by_id = {"a": "1", "b": "12", "c": "12", "d": "3", "e": "3", "f": "3"}
    entries = [
        job(
            title,
            int(title),
            f"200{title}-01-01",
            id=person_id,
            firstName="Kim",
            lastName="Vale",
        )
        for person_id, titles in titles_by_id.items()
        for title in titles
    ]
    assert_rows_equal(
        identity.likely_same_person(make_jobs_df(spark, *entries)),
        [
            (a, b, 2 if a + b == "bc" else 1, group_id)
            for a, b, group_id in "aba aca bca ded dfd".split()
        ],
        *("id_a", "id_b", "n_shared_jobs", "group_id"),
    )


def test_job_missing_title_or_start_date_matches_on_three_non_null_fields(spark):
    job_by_pair = {
        "ab": job(None, 731, "2011-04-17", location="Graz"),
        "cd": job("cook", 515, None, "2009-03-02"),
        "ef": job("clerk", location="Oslo"),
    }
    entries = [
        {**entry, "id": person_id, "firstName": pair, "lastName": pair}
        for pair, entry in job_by_pair.items()
        for person_id in pair
    ]
    assert_rows_equal(
        identity.find_probabilistic_matches(make_jobs_df(spark, *entries)),
        [("a", "b", 0, 1), ("c", "d", 0, 1)],
        *("id_a", "id_b", "n_shared_jobs", "n_partial_jobs"),
    )


def test_matched_pairs_report_correct_shared_job_counts(spark, any_folder):
    full_jobs = defaultdict(set)
    partial_jobs = defaultdict(set)
    for person_id, *entry in read_table_rows(
        any_folder, "job_entries", "id", *JOB_FIELDS
    ):
        if None not in (
            entry[JOB_FIELDS.index("title")],
            entry[JOB_FIELDS.index("fromDate")],
        ):
            full_jobs[person_id].add(tuple(entry))
        elif len(entry) - entry.count(None) >= 3:
            partial_jobs[person_id].add(tuple(entry))
    pairs = collect_rows(queries.likely_same_person(spark, any_folder))
    assert len({pair[:2] for pair in pairs}) == len(pairs) and bool(pairs) == bool(
        full_jobs
    )
    for id_a, id_b, n_shared_jobs, n_partial_jobs, *_, probability, group_id in pairs:
        assert group_id <= id_a < id_b and PLACEHOLDER_ID not in (id_a, id_b)
        assert n_shared_jobs == len(full_jobs[id_a] & full_jobs[id_b])
        assert n_partial_jobs == len(partial_jobs[id_a] & partial_jobs[id_b])
        assert n_shared_jobs + n_partial_jobs >= 1 and 0.5 <= probability <= 1
