"""Compare the iterative fit of title effects with a direct regularized least-squares solution."""

from collections import Counter

import numpy as np
import pytest

from tests.support import read_non_null_jobs, make_df, collect_rows
from worktrail.pay.effects import title_pay_effects
from worktrail.pay.queries import person_title_pay_effects


def exact_factors(jobs: list[tuple]) -> dict[str, float]:
    if not jobs:
        return {}
    person_ids, titles, salaries = zip(*jobs)
    features = [
        *{("title", title) for title in titles},
        *{("id", person_id) for person_id in person_ids},
    ]
    feature_index = {feature: i for i, feature in enumerate(features)}
    design = np.zeros((len(jobs), len(features)))
    for row, (person_id, title) in enumerate(zip(person_ids, titles)):
        design[row, [feature_index["id", person_id], feature_index["title", title]]] = 1
    centered_log_pay = np.log(salaries) - np.log(salaries).mean()
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(features)), design.T @ centered_log_pay
    )
    return {title: np.exp(effects[feature_index["title", title]]) for title in titles}


def test_factors_are_within_one_percent_of_exact_solution(spark, any_folder):
    jobs = [
        row
        for row in read_non_null_jobs(any_folder, "id", "title", "salary")
        if row[2] > 0
    ]
    rows = collect_rows(person_title_pay_effects(spark, any_folder))
    assert {title: n for title, n, _ in rows} == Counter(title for _, title, _ in jobs)
    factors = {title: factor for title, _, factor in rows}
    assert factors == pytest.approx(exact_factors(jobs), rel=0.01)


def test_factors_converge_when_titles_are_sparsely_connected(spark):
    jobs = [
        (
            f"p{person_index}",
            f"t{person_index + step}",
            round(100 * 1.5**person_index * 1.2**step),
        )
        for person_index in range(12)
        for step in (0, 1)
        for _ in range(40)
    ]
    result = title_pay_effects(
        make_df(spark, jobs, "id string, title string, salary long")
    )
    factors = dict(collect_rows(result, "title", "pay_factor"))
    assert factors == pytest.approx(exact_factors(jobs), rel=0.01)
