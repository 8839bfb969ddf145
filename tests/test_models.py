"""Tests that models beat their holdout baselines, avoid data leakage and handle edge cases."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    careers,
    read_non_null_jobs,
    data_folder,
    make_df,
    job,
    make_jobs_df,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)
from worktrail.models import (
    early_exit,
    embeddings,
    forecast,
    next_title,
    occupation,
    queries,
    salary,
)
from worktrail.models.evaluation import read_metrics
from worktrail.models.segments import CAREER_FEATURES, career_segments
from worktrail.schemas import TITLE_LABEL
from worktrail.sources.tables import job_entries

HOLDOUT_PREDICATE = "coalesce(right(id, 1) IN ('0', '1', '2'), false)"
SALARY_INPUTS_SQL = f"SELECT id, title, location, fromDate, salary, {HOLDOUT_PREDICATE} FROM job_entries"
EXIT_INPUTS_SQL = f"""
    SELECT id, title, fromDate, coalesce(toDate - fromDate < 730, false), {HOLDOUT_PREDICATE}
    FROM job_entries
    WHERE fromDate <= DATE '2021-12-31' AND (toDate IS NULL OR toDate >= fromDate)
"""
CAREER_METRICS_SQL = """
    SELECT id, count(*), count(DISTINCT location), max(fromDate) - min(fromDate), max(salary)
    FROM job_entries WHERE id IS NOT NULL AND fromDate IS NOT NULL AND salary > 0 GROUP BY id
"""


@pytest.fixture(scope="module")
def folder():
    """Return the path to a dataset large enough for model training."""
    return data_folder("sf0.01")


def test_salary_model_beats_median_baseline_and_can_be_reloaded(
    spark, folder, tmp_path
):
    scored_df = queries.salary_model(spark, folder, str(tmp_path))
    rows = collect_rows(
        scored_df.where("salary > 0"), "salary", "held_out", "predicted_salary"
    )
    median = statistics.median(actual for actual, held_out, _ in rows if not held_out)
    holdout = [(actual, predicted) for actual, held_out, predicted in rows if held_out]
    error = statistics.mean(
        abs(math.log(predicted / actual)) for actual, predicted in holdout
    )
    baseline_error = statistics.mean(
        abs(math.log(median / actual)) for actual, _ in holdout
    )
    assert error <= 0.65 * baseline_error
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(
        (len(holdout), error, baseline_error), 0.01
    )

    unseen_df = make_jobs_df(
        spark, job(), job("comet herder", None, "9999-01-01", location="Nowhere")
    )
    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    predictions = collect_rows(
        salary.predict_salaries(loaded_model, unseen_df), "predicted_salary"
    )
    assert len(predictions) == 2 and all(
        0 < predicted < math.inf for (predicted,) in predictions
    )


def test_salary_model_excludes_holdout_from_training(spark, tmp_path):
    train_rows = [job("cook", pay, "2019-01-01", id="p9") for pay in (100, 400)]
    jobs_df = make_jobs_df(
        spark, *train_rows, *[job("cook", 900, "2019-01-01", id="p0")] * 5
    )
    scored_df = salary.benchmark_salaries(jobs_df, str(tmp_path))
    assert collect_rows(scored_df, "predicted_salary") == [pytest.approx((200,))] * 7


def test_salary_model_fits_high_paying_titles_but_ignores_outliers(spark, tmp_path):
    title_salaries = (
        [("cook", 30_000)] * 900 + [("cook", 15)] * 50 + [("magnate", 1_000_000)] * 200
    )
    jobs_df = make_jobs_df(
        spark,
        *(job(title, pay, "2019-01-01", id="p9") for title, pay in title_salaries),
    )
    scored_df = salary.benchmark_salaries(jobs_df, str(tmp_path))
    predictions = dict(collect_rows(scored_df, "title", "predicted_salary"))
    assert predictions == pytest.approx(
        {"cook": 30_000, "magnate": 1_000_000}, rel=0.05
    )


def test_salary_model_scores_every_row(spark, odd_folder):
    scored_df = queries.salary_model(spark, odd_folder)
    assert_rows_equal(
        scored_df.drop("predicted_salary"),
        fetch_sql_rows(SALARY_INPUTS_SQL, odd_folder),
    )
    predictions = set(
        collect_rows(scored_df, "title", "location", "fromDate", "predicted_salary")
    )
    assert all(0 < predicted < math.inf for *_, predicted in predictions)
    assert len(predictions) == len({row[:3] for row in predictions})


def test_salary_predictions_are_null_without_training_data(spark, tmp_path):
    jobs_df = make_jobs_df(spark, job("cook", 0, id="p9"), job("cook", 100, id="p0"))
    assert_rows_equal(
        salary.benchmark_salaries(jobs_df, str(tmp_path)),
        [(None,)] * 2,
        "predicted_salary",
    )


def test_exit_model_meets_auc_and_calibration_targets_and_can_be_reloaded(
    spark, folder, tmp_path
):
    scored_df = queries.early_exit_model(spark, folder, str(tmp_path))
    rows = collect_rows(scored_df.where("held_out"), "left_early", "exit_probability")
    labels, probabilities = (pd.Series(column) for column in zip(*rows))
    auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= 0.65
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)
    expected = (len(rows), auc, probabilities.mean(), labels.mean())
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(expected, abs=1e-3)

    unseen_df = early_exit.with_history(
        make_jobs_df(spark, job("comet herder", 1, "2030-01-01"))
    )
    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    assert (
        0
        < early_exit.predict_exits(loaded_model, unseen_df).first().exit_probability
        < 1
    )


def test_exit_model_weights_duplicate_rows_by_frequency(spark, tmp_path):
    short_job, long_job = (
        job("cook", 100, "2010-01-01", end) for end in ("2010-06-01", "2015-01-01")
    )
    histories = {
        f"{n}{suffix}": [short_job] * 10 if n % 3 else [long_job]
        for n in range(300)
        for suffix in "09"
    }
    rows = [
        {**entry, "id": person}
        for person, history in histories.items()
        for entry in history
    ]
    early_exit.score_early_exits(
        make_jobs_df(spark, *rows), date(2020, 1, 1), str(tmp_path)
    )
    metrics = read_metrics(spark, str(tmp_path))
    assert (
        metrics.exit_share
        == 20 / 21
        == pytest.approx(metrics.mean_probability, abs=0.005)
    )


def test_exit_model_scores_every_job_with_known_outcome(spark, odd_folder):
    scored_df = queries.early_exit_model(spark, odd_folder)
    assert_rows_equal(
        scored_df.drop("exit_probability"), fetch_sql_rows(EXIT_INPUTS_SQL, odd_folder)
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_rows(scored_df, "exit_probability")
    )


def test_history_features_use_only_earlier_start_dates(spark, either_route):
    start_dates = ["2020-01-01", "2020-02-10", None, *["2020-01-11"] * 20]
    jobs_df = make_jobs_df(
        spark,
        *(
            job(start=start, id=person)
            for start in start_dates
            for person in ("p", None)
        ),
    )
    assert_rows_equal(
        early_exit.with_history(jobs_df),
        [
            (0, None, None),
            (2, 30, 20.0),
            *[(1, 10, 10.0)] * 20,
            *[(None, None, None)] * 24,
        ],
        *("n_earlier", "days_since_last", "usual_days"),
    )


def evaluate_recommendations(result_df, data_dir) -> tuple[int, int, int]:
    """Validate the recommendations and return the counts of people, model hits and baseline hits."""
    paths = careers(data_dir, "title")
    holdout = {person: path.pop() for person, path in paths.items() if len(path) > 1}
    train_counts = Counter(title for path in paths.values() for title in path)
    top_titles = sorted(train_counts, key=lambda title: (-train_counts[title], title))[
        :5
    ]
    recommendations = defaultdict(dict)
    for person, rank, title, actual in collect_rows(result_df):
        assert (
            actual == holdout[person]
            and title in train_counts
            and title not in recommendations[person]
        )
        recommendations[person][title] = rank
    assert recommendations.keys() == holdout.keys()
    assert all(
        sorted(ranks.values()) == list(range(1, len(top_titles) + 1))
        for ranks in recommendations.values()
    )
    n_hits = sum(title in recommendations[person] for person, title in holdout.items())
    return len(holdout), n_hits, sum(title in top_titles for title in holdout.values())


def test_recommender_beats_popularity_baseline(spark, folder, tmp_path):
    result_df = queries.next_title_recommender(spark, folder, str(tmp_path))
    n_people, n_hits, n_baseline_hits = evaluate_recommendations(result_df, folder)
    assert n_hits >= 2.5 * n_baseline_hits
    expected = (n_people, n_hits / n_people, n_baseline_hits / n_people)
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(expected)


def test_recommender_covers_everyone_with_at_least_two_titles(spark, odd_folder):
    evaluate_recommendations(
        queries.next_title_recommender(spark, odd_folder), odd_folder
    )


def test_recommender_excludes_holdout_titles_from_training(spark, tmp_path):
    history = [("cook", "2018-01-01"), ("pilot", "2019-01-01")]
    jobs_df = make_jobs_df(
        spark, *(job(t, None, s, id=person) for person in "ab" for t, s in history)
    )
    result_df = next_title.recommend_held_out_titles(jobs_df, str(tmp_path))
    assert_rows_equal(result_df, [("a", 1, "cook", "pilot"), ("b", 1, "cook", "pilot")])


def evaluate_title_mapping(result_df, data_dir) -> list[bool]:
    """Validate the mapping and return whether each holdout title maps to one of its true labels."""
    labels = defaultdict(set)
    for title, label in read_table_rows(
        data_dir, "title_labels", "title", "occupation_id"
    ):
        if title is not None and label is not None:
            labels[title].add(label)
    holdout = {title for title in labels if len(title) % 5 == 0}
    train_labels = {
        label for title in labels.keys() - holdout for label in labels[title]
    }
    titles = labels.keys() | {
        title for (title,) in read_non_null_jobs(data_dir, "title")
    }
    assert_rows_equal(
        result_df, [(title, title in holdout) for title in titles], "title", "held_out"
    )
    mapping = dict(collect_rows(result_df, "title", "occupation_id"))
    assert set(mapping.values()) <= train_labels
    for title in filter(str.isascii, titles):
        assert mapping.get(title.strip(" ").lower(), mapping[title]) == mapping[title]
    return [mapping[title] in labels[title] for title in holdout]


def test_classifier_meets_holdout_accuracy_target(spark, folder, tmp_path):
    result_df = queries.title_occupation_classifier(spark, folder, str(tmp_path))
    is_correct = evaluate_title_mapping(result_df, folder)
    assert statistics.mean(is_correct) >= 0.6
    expected = (len(is_correct), statistics.mean(is_correct))
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(expected)


def test_classifier_maps_every_title(spark, odd_folder):
    evaluate_title_mapping(
        queries.title_occupation_classifier(spark, odd_folder), odd_folder
    )


def test_classifier_excludes_holdout_labels_from_training(spark, tmp_path):
    labels_df = make_df(spark, [("pilot", 1)], TITLE_LABEL)
    mapping_df = occupation.classify_titles(
        make_jobs_df(spark, job("cook")), labels_df, str(tmp_path)
    )
    assert_rows_equal(mapping_df, [("cook", False, None), ("pilot", True, None)])


def test_segments_are_compact_and_centroids_are_saved(spark, folder, tmp_path):
    segments_df = queries.career_segments(spark, folder, str(tmp_path))
    data = np.array(collect_rows(segments_df, *CAREER_FEATURES, "segment"))
    log_features = np.log1p(data[:, :4])
    segment_ids = data[:, 4]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segment_ids) == set(range(6))
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(points)), segment_ids].sum()
        <= (points**2).sum() / 3
    )
    saved_centroids = sorted(collect_rows(spark.read.parquet(f"{tmp_path}/centres")))
    assert np.allclose(
        saved_centroids,
        np.column_stack([range(6), np.bincount(segment_ids), centroids]),
    )


@pytest.mark.parametrize(
    "salaries", [[7, 7], [1, 2, 3], [*range(50_000, 50_600), 5_000_000_000]]
)
def test_uses_all_segments_up_to_distinct_point_count(spark, tmp_path, salaries):
    jobs = [
        job("cook", pay, "2019-01-01", id=f"p{n}") for n, pay in enumerate(salaries)
    ]
    assignments = collect_rows(
        career_segments(make_jobs_df(spark, *jobs), str(tmp_path)), "segment"
    )
    assert len(assignments) == len(salaries)
    assert set(assignments) == set(zip(range(min(6, len(set(salaries))))))


def test_assigns_segment_to_everyone_with_positive_salary(spark, odd_folder):
    segments_df = queries.career_segments(spark, odd_folder)
    assert_rows_equal(
        segments_df.drop("segment"), fetch_sql_rows(CAREER_METRICS_SQL, odd_folder)
    )
    assert {segment for (segment,) in collect_rows(segments_df, "segment")} <= set(
        range(6)
    )


def evaluate_forecast(result_df, data_dir) -> tuple[float, float]:
    """Validate the forecast; return total absolute errors for it and a seasonal naive baseline."""
    jobs = read_non_null_jobs(data_dir, "location", "fromDate")
    monthly_starts = Counter(
        (location, start.year, start.month) for location, start in jobs
    )
    locations = {location for location, year, _ in monthly_starts if year < 2023}
    actuals = [
        (loc, date(2023, m, 1), monthly_starts[loc, 2023, m])
        for loc in locations
        for m in range(1, 13)
    ]
    assert_rows_equal(result_df.drop("forecast_starts"), actuals)
    pairs = collect_rows(result_df, "forecast_starts", "actual_starts")
    assert all(0 <= predicted < math.inf for predicted, _ in pairs)
    baseline_error = sum(
        abs(monthly_starts[location, 2022, month.month] - n)
        for location, month, n in actuals
    )
    return sum(abs(predicted - n) for predicted, n in pairs), baseline_error


def test_forecast_beats_seasonal_naive_baseline(spark, folder, tmp_path):
    error, baseline_error = evaluate_forecast(
        queries.hiring_forecast(spark, folder, str(tmp_path)), folder
    )
    assert error < baseline_error
    assert read_metrics(spark, str(tmp_path)) == pytest.approx((error, baseline_error))


def test_forecast_covers_every_known_location(spark, odd_folder):
    evaluate_forecast(queries.hiring_forecast(spark, odd_folder), odd_folder)


def test_forecast_excludes_target_year_from_training(spark, awkward_folder):
    jobs_df = job_entries(spark, awkward_folder)
    columns = ("location", "month_start", "forecast_starts")
    expected_df = forecast.forecast_starts(
        jobs_df.where(F.year("fromDate") < 2023).drop("toDate"), 2023
    )
    assert_rows_equal(
        forecast.forecast_starts(jobs_df, 2023),
        collect_rows(expected_df, *columns),
        *columns,
    )


def test_titles_in_same_occupation_have_similar_embeddings(spark, folder):
    vectors = dict(
        collect_rows(queries.title_embeddings(spark, folder), "title", "vector")
    )
    labels = dict(read_table_rows(folder, "title_labels", "title", "occupation_id"))
    titles = [title for title in vectors if labels.get(title) is not None]
    matrix = np.array([vectors[t] for t in titles])
    occupation_ids = np.array([labels[t] for t in titles])
    row_idx, col_idx = np.triu_indices(len(titles), 1)
    similarity_ranks = pd.Series((matrix @ matrix.T)[row_idx, col_idx]).rank(pct=True)
    assert (
        similarity_ranks[occupation_ids[row_idx] == occupation_ids[col_idx]].mean()
        > 0.8
    )


def test_every_title_has_unit_norm_embedding(spark, odd_folder):
    rows = collect_rows(queries.title_embeddings(spark, odd_folder))
    assert {(title,): n for title, n, _ in rows} == Counter(
        read_non_null_jobs(odd_folder, "title")
    )
    assert all(math.hypot(*vector) == pytest.approx(1) for *_, vector in rows)


def test_related_titles_uses_saved_embeddings_without_source_tables(
    spark, folder, tmp_path
):
    embeddings_df = queries.title_embeddings(spark, folder, str(tmp_path / "run"))
    related_df = queries.related_titles(
        spark, str(tmp_path / "no tables"), str(tmp_path / "run")
    )
    assert (
        assert_rows_equal(
            related_df, collect_rows(embeddings.related_titles(embeddings_df))
        )
        == 10
    )


def test_related_titles_co_occur_in_careers(spark):
    paths = {
        "a": ["cook", "chef", "baker"],
        "b": ["chef", "cook"],
        "c": ["pilot", "captain"],
    }
    rows = [
        job(title, None, f"{year}-01-01", id=person)
        for person, path in paths.items()
        for year, title in enumerate(path, 2000)
    ]
    embeddings_df = embeddings.title_embeddings(make_jobs_df(spark, *rows))
    assert_rows_equal(
        embeddings.related_titles(embeddings_df, "cook", k=2),
        [("baker",), ("chef",)],
        "title",
    )
    assert embeddings.related_titles(embeddings_df, "comet herder").isEmpty()
