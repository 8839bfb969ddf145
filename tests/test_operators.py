"""Generic operators return the same correct results with and without skew handling."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random
from unittest.mock import create_autospec

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, make_df, collect_rows
from worktrail.operators.components import connected_components
from worktrail.operators.distributions import distribution, percentile
from worktrail.operators.intervals import merge_intervals, stack_intervals
from worktrail.operators.reachability import shortest_paths, transitive_closure
from worktrail.operators.sequences import Sequences, lead, group_sum, lag, sum_before
from worktrail.operators.skew import SkewedGroups, condense, lookup, with_group_totals
from worktrail.operators.survival import kaplan_meier
from worktrail.sources.scratch import Relay

KEY_VALUE_SCHEMA = "key string, value long"
EDGE_SCHEMA = "source long, target long"


def make_skewed_rows() -> list[tuple]:
    """Generate rows with two hot keys (one of them null) and several low-frequency keys."""
    rng = Random(5)
    keys = ["hot"] * 120 + [None] * 90 + [f"k{i % 15}" for i in range(90)]
    return [(key, rng.randrange(60)) for key in rng.sample(keys, len(keys))]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_probe_detects_exactly_the_hot_keys(spark, heavy_groups):
    df = make_df(spark, make_skewed_rows(), KEY_VALUE_SCHEMA)
    groups = SkewedGroups.probe(df, "key")
    assert set(collect_rows(df.where(groups.is_heavy), "key")) == {("hot",), (None,)}
    assert groups.ways > 8


def test_small_tables_have_no_hot_keys(spark):
    assert not SkewedGroups.probe(
        make_df(spark, make_skewed_rows(), KEY_VALUE_SCHEMA), "key"
    ).heavy


def test_lookup_matches_regular_join(spark, either_route):
    rows = make_skewed_rows()
    notes = [("hot", "x"), ("hot", "y"), ("k1", "z"), (None, "never")]
    df = make_df(spark, rows, KEY_VALUE_SCHEMA)
    lookup_df = make_df(spark, notes, "key string, note string")
    matched = [(*row, note) for row in rows for key, note in notes[:3] if key == row[0]]
    unmatched = [row for row in rows if row[0] not in ("hot", "k1")]
    assert_rows_equal(lookup(df, lookup_df, "key"), matched)
    assert_rows_equal(lookup(df, lookup_df, "key", how="left_anti"), unmatched)
    assert_rows_equal(
        lookup(df, lookup_df, "key", how="left"),
        matched + [(*r, None) for r in unmatched],
    )


def test_lookup_matches_hot_keys_when_join_key_types_differ(spark, heavy_groups):
    df = spark.range(100, numPartitions=4).withColumn("key", lit(7))
    assert (
        lookup(df, make_df(spark, [(7,), (2**40,)], "key long"), "key").count() == 100
    )


def test_group_totals_are_added_to_every_row(spark, either_route):
    rows = make_skewed_rows()
    result = with_group_totals(
        make_df(spark, rows, KEY_VALUE_SCHEMA), "key", total=F.sum("value")
    )
    groups = group_by_key(rows)
    assert_rows_equal(result, [(key, value, sum(groups[key])) for key, value in rows])


def test_condense_applies_transform_to_every_group(spark, either_route):
    rows = make_skewed_rows()
    input_df = make_df(spark, rows, KEY_VALUE_SCHEMA)
    result = condense(input_df, "key", lambda df: df.distinct().groupBy("key").count())
    assert_rows_equal(result, Counter(key for key, _ in set(rows)).items())


def test_window_functions_span_slices_and_skip_filtered_rows(spark, either_route):
    rows = make_skewed_rows()
    df = make_df(spark, rows, KEY_VALUE_SCHEMA)
    value_col = col("value")
    result = (
        Sequences.of(df, SkewedGroups.probe(df, "key"), ["value"], distinct=True)
        .annotate(before=lag("value"), total=group_sum(value_col))
        .where(~value_col.between(10, 45))
        .annotate(after=lead("value"), so_far=sum_before(value_col))
        .rows()
    )
    expected = []
    for key, ordered in group_by_key(set(rows)).items():
        lag_by_value = {curr: prev for prev, curr in pairwise(ordered)}
        filtered = [value for value in ordered if not 10 <= value <= 45]
        for i, (value, next_value) in enumerate(pairwise([*filtered, None])):
            row = (
                key,
                value,
                lag_by_value.get(value),
                sum(ordered),
                next_value,
                sum(filtered[:i]),
            )
            expected.append(row)
    assert_rows_equal(
        result,
        expected,
        "key",
        "value",
        "before.value",
        "total",
        "after.value",
        "so_far",
    )


def test_percentiles_are_exact(spark, either_route):
    rows = make_skewed_rows()
    percents = [0, 1, 33, 50, 99, 100]
    result = (
        distribution(make_df(spark, rows, KEY_VALUE_SCHEMA), ["key"], "value")
        .groupBy("key")
        .agg(*(percentile("value", percent) for percent in percents))
    )
    assert_rows_equal(
        result,
        [(k, *np.percentile(v, percents)) for k, v in group_by_key(rows).items()],
    )


def random_intervals(spark):
    """Return random intervals for one key, each with amount 1, and the coverage count per point."""
    rng = Random(8)
    starts = [rng.randrange(-60, 60) for _ in range(50)]
    rows = [("k", start, start + rng.choice([0, 0, 1, 6]), 1) for start in starts]
    coverage = Counter(
        point for _, start, end, _ in rows for point in range(start, end + 1)
    )
    return make_df(spark, rows, "key string, first int, last int, amount int"), coverage


def test_merge_intervals_returns_contiguous_covered_ranges(spark):
    intervals, coverage = random_intervals(spark)
    points = range(min(coverage), max(coverage) + 1)
    runs = [
        list(run) for covered, run in groupby(points, coverage.__contains__) if covered
    ]
    gaps = [None, *(curr[0] - prev[-1] - 1 for prev, curr in pairwise(runs))]
    expected = [
        (n, run[0], run[-1], gap) for n, (run, gap) in enumerate(zip(runs, gaps), 1)
    ]
    assert_rows_equal(
        merge_intervals(intervals, ["key"]), expected, "run_no", "first", "last", "gap"
    )


def test_stack_intervals_returns_coverage_at_every_point(spark):
    intervals, coverage = random_intervals(spark)
    segments = collect_rows(
        stack_intervals(intervals, ["key"], "amount"), "first", "last", "amount"
    )
    actual = [
        (point, n) for start, end, n in segments for point in range(start, end + 1)
    ]
    assert sorted(actual) == [
        (point, coverage[point]) for point in range(min(coverage), max(coverage) + 1)
    ]


def test_kaplan_meier_handles_right_censoring(spark):
    observations = [(1, True), (2, False), (3, True), (3, False), (50, True)]
    durations = make_df(spark, observations, "length int, ended boolean").withColumn(
        "key", lit("k")
    )
    expected = [(0, 0, 1.0), (2, 1, 4 / 5), (3, 2, 4 / 5 * 2 / 3)]
    result = kaplan_meier(durations, ["key"], [0, 2, 3])
    assert_rows_equal(result, expected, "horizon_days", "n_ended", "survival")


def test_connected_components_handles_long_chains_and_large_stars(spark, either_route):
    chain = Random(4).sample(range(40), 40)
    star = [(500, leaf) for leaf in range(100, 160)]
    edges = make_df(spark, [*pairwise(chain), *star, *star, (900, 900)], EDGE_SCHEMA)
    star_labels = [(node, 100) for node in [*range(101, 160), 500]]
    assert_rows_equal(
        connected_components(edges),
        [*((node, 0) for node in range(1, 40)), *star_labels],
    )


def test_transitive_closure_terminates_on_cycles(spark):
    edges = make_df(spark, [*pairwise(range(6)), (5, 4)], EDGE_SCHEMA)
    forward_pairs = [
        (source, target) for source in range(6) for target in range(source + 1, 6)
    ]
    assert_rows_equal(
        transitive_closure(edges), [*forward_pairs, (4, 4), (5, 4), (5, 5)]
    )


def test_shortest_paths_respects_edge_direction(spark):
    edges = make_df(
        spark, [(0, 1), (0, 2), (2, 3), (1, 3), (3, 0), (3, 4), (9, 0)], EDGE_SCHEMA
    )
    paths = shortest_paths(edges, make_df(spark, [(0,)], "node long"))
    assert_rows_equal(paths, [(0, 0, None), (1, 1, 0), (2, 1, 0), (3, 2, 1), (4, 3, 3)])


def test_shortest_paths_converges_in_few_iterations_on_long_chains(spark, monkeypatch):
    cycle = pairwise([*range(1000), 0])
    shortcut = pairwise([20, *range(2000, 2100), 500])
    edges = make_df(spark, [*cycle, *shortcut, (-1, -2), (-2, -1)], EDGE_SCHEMA)
    monkeypatch.setattr(
        Relay, "advance", create_autospec(Relay.advance, side_effect=Relay.advance)
    )
    paths = shortest_paths(edges, make_df(spark, [(0,)], "node long"))
    assert Relay.advance.call_count < 40
    expected = [
        *((0, 0, None), (2000, 21, 20), (500, 121, 2099)),
        *((node, node, node - 1) for node in range(1, 500)),
        *((node, node - 1979, node - 1) for node in range(2001, 2100)),
        *((node, node - 379, node - 1) for node in range(501, 1000)),
    ]
    assert_rows_equal(paths, expected)
