"""Work on each person's jobs takes more tasks as the table grows, rather than larger ones."""

from random import Random
from unittest.mock import patch

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    job,
    recording_stages,
    collect_rows,
    write_parquet,
)
from worktrail import catalog
from worktrail.careers.search import CareerIndex
from worktrail.operators.skew import TASK_ROWS_SETTING
from worktrail.schemas import FLAT_JOB

QUERIES = catalog.queries()
STATEMENTS = catalog.load_sql_statements(*catalog.PACKAGES)
N_JOBS = 1_200
TASK_ROWS = 100


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    # These careers are made up for the test.
    chance = Random(0)
    path = tmp_path_factory.mktemp("careers")
    jobs = [
        job(
            f"store clerk {chance.randrange(14)}",
            salary=1_000 * chance.randrange(50),
            start=f"{2000 + 3 * (n % 6)}-03-01",
            end=f"{2001 + 3 * (n % 6) + chance.randrange(4)}-06-30",
            location=f"town {chance.randrange(3)}",
            id=f"person {n // 6}",
        )
        for n in range(N_JOBS)
    ]
    write_parquet(path / "job_entries.parquet", jobs, FLAT_JOB)
    return str(path)


@pytest.fixture
def stages_of(spark, folder, heavy_groups):
    """Run a query with small tasks, check it against its SQL if it has any, and give its stages."""

    def run(name: str) -> list:
        with recording_stages(spark) as stages:
            result = QUERIES[name](spark, folder)
            if name in STATEMENTS:
                assert assert_matches_sql(result, STATEMENTS[name], folder)
            else:
                assert collect_rows(result)
        return stages

    spark.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    yield run
    spark.conf.unset(TASK_ROWS_SETTING)


def mean_rows_per_task(stages: list, n_rows: int = N_JOBS) -> list[float]:
    """The mean rows per task of each stage that receives at least ``n_rows`` from a shuffle."""
    large = (stage for stage in stages if stage.shuffleReadRecords() >= n_rows)
    return [stage.shuffleReadRecords() / stage.numTasks() for stage in large]


def test_panel_shuffles_the_jobs_once_into_small_tasks_and_never_the_years(stages_of):
    found = mean_rows_per_task(stages_of("person_year_panel"))
    assert len(found) == 1 and found[0] <= TASK_ROWS


def test_similar_careers_are_compared_without_storing_their_pairs(stages_of):
    assert (
        max(stage.outputRecords() for stage in stages_of("similar_careers")) <= N_JOBS
    )


def test_similar_careers_are_the_same_when_crowds_are_searched_in_parts(spark, folder):
    whole = sorted(collect_rows(QUERIES["similar_careers"](spark, folder)))
    with patch.multiple(
        "worktrail.operators.set_similarity", _CROWD=3, _CROWD_SAMPLE=1.0
    ):
        assert sorted(collect_rows(QUERIES["similar_careers"](spark, folder))) == whole


def test_cube_leaves_room_in_a_task_for_the_cells_of_its_jobs(stages_of):
    assert mean_rows_per_task(stages_of("salary_cube"))[0] <= TASK_ROWS / 4


@pytest.mark.parametrize(
    "name",
    [
        "title_transitions",
        "employment_spells",
        "common_career_paths",
        "reemployment_chances",
        "monthly_headcount",
        "concurrent_jobs",
        "next_title_recommender",
        "career_steps_from_title",
        "related_titles",
        "title_attraction_rank",
        "title_embeddings",
        "title_mix_projection",
        "labour_market_areas",
        "location_flows",
    ],
)
def test_jobs_meet_by_person_in_tasks_of_bounded_size(stages_of, name):
    assert mean_rows_per_task(stages_of(name))[0] <= TASK_ROWS


def test_recommendations_are_scored_in_more_tasks_than_there_are_shuffle_partitions(
    stages_of,
):
    stages = stages_of("next_title_recommender")
    scoring = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert scoring.shuffleReadRecords() <= TASK_ROWS * scoring.numTasks()


def test_search_index_is_counted_and_sorted_in_tasks_of_bounded_size(stages_of):
    found = mean_rows_per_task(stages_of("search_profiles"))
    assert len(found) >= 2 and max(found) <= TASK_ROWS


@pytest.mark.usefixtures("stages_of")
def test_search_scores_its_matches_in_tasks_of_bounded_size(spark, folder, tmp_path):
    index = CareerIndex(spark, str(tmp_path / "index"))
    index.create(spark.read.parquet(f"{folder}/job_entries.parquet"))
    with recording_stages(spark) as stages:
        assert (
            len(collect_rows(index.search([f"store clerk {n}" for n in range(8)], k=1)))
            == 8
        )
    assert max(mean_rows_per_task(stages)) <= TASK_ROWS


def test_search_is_the_same_with_too_many_titles_to_broadcast(
    spark, folder, either_route
):
    expected = collect_rows(QUERIES["search_profiles"](spark, folder))
    with patch("worktrail.careers.search._FEW_TITLES", 0):
        assert assert_rows_equal(QUERIES["search_profiles"](spark, folder), expected)
