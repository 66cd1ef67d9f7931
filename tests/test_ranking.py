"""Tests that block-wise ranking matches a single global window."""

import math
import random
import statistics
from itertools import pairwise

import pytest

from tests.support import assert_same_rows
from tonnecast.operators import ranking, shares

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows():
    """Return rows where about half of each group has the same value, so the tie spans several blocks."""
    rng = random.Random(3)
    return [
        (group, key, 7.0 if rng.random() < 0.5 else float(rng.randint(-5, 40)))
        for group, size in (("a", 600), ("b", 51), ("c", 1))
        for key in [None, *range(size - 1)]
    ]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(rows, "team string, id bigint, tn double")


def test_ranks_and_running_sums(table, rows):
    expected = []
    for team in "abc":
        team_rows = sorted(
            (r for r in rows if r[0] == team), key=lambda r: (-r[2], r[1] is None, r[1])
        )
        values = [tn for *_, tn in team_rows]
        for position, row in enumerate(team_rows, 1):
            running_sum_with_ties = sum(value for value in values if value >= row[2])
            expected.append(
                (
                    *row,
                    position,
                    sum(values[:position]),
                    running_sum_with_ties,
                    len(values),
                    sum(values),
                )
            )
    assert_same_rows(ranking.rank_largest_first(table, "id", ["team"]), expected)


@pytest.mark.parametrize(
    ("largest", "wanted"), [(True, "position <= 300"), (False, "position > 300")]
)
def test_pareto_top_and_bottom_n_match_full_ranking_when_limit_splits_tie(
    table, largest, wanted
):
    totals_df = table.filter("team = 'a'").drop("team")
    result_df = shares.pareto_top_or_bottom_n(totals_df, "id", 300, largest)
    assert_same_rows(result_df, shares.pareto_ranking(totals_df, "id").filter(wanted))


def test_tied_rows_have_same_cumulative_share(spark):
    totals_df = spark.createDataFrame(
        [(1, 50.0), (2, 20.0), (3, 20.0), (4, 10.0)], "id bigint, tn double"
    )
    actual = sorted(
        shares.pareto_ranking(totals_df, "id")
        .select("position", "id", "cum_pct")
        .collect()
    )
    assert actual == [(1, 1, 50), (2, 2, 90), (3, 3, 90), (4, 4, 100)]


def test_shares_are_null_when_total_is_zero(spark):
    totals_df = spark.createDataFrame(
        [(1, 0.1), (2, 0.2), (3, -0.3)], "id bigint, tn double"
    )
    assert (
        shares.pareto_ranking(totals_df, "id").select("tn_pct", "cum_pct").collect()
        == [(None, None)] * 3
    )


def test_quantiles_and_medians(table, rows):
    values_by_team = {
        team: sorted(tn for group, _, tn in rows if group == team) for team in "abc"
    }
    levels = [1, 10, 35, 50, 90, 100]
    assert_same_rows(
        ranking.exact_quantiles(table, "tn", levels, ["team"]),
        [
            (team, q, values[math.ceil(q * len(values) / 100) - 1])
            for team, values in values_by_team.items()
            for q in levels
        ],
    )
    ids_by_team = {
        team: [key for group, key, _ in rows if group == team and key is not None]
        for team in "ab"
    }
    assert_same_rows(
        ranking.exact_medians(table, "id", ["team"]),
        [(team, float(statistics.median(ids))) for team, ids in ids_by_team.items()],
    )


def test_exact_medians_sorts_only_values_near_median(spark, monkeypatch):
    original_in_blocks = ranking._in_blocks
    sorted_row_counts = []

    def spy_in_blocks(df, order):
        sorted_row_counts.append(df.count())
        return original_in_blocks(df, order)

    monkeypatch.setattr(ranking, "_in_blocks", spy_in_blocks)
    df = spark.range(20_000).selectExpr("id % 2 AS team", "id / 8 AS tn")
    assert_same_rows(
        ranking.exact_medians(df, "tn", ["team"]),
        [(0, 9_999 / 8), (1, 10_000 / 8)],
        tolerance=0,
    )
    assert sum(sorted_row_counts) < 1_000


def test_quantiles_of_extreme_and_nearly_equal_values(spark):
    values_by_team = {
        "wide": [
            -math.inf,
            -1e308,
            -2.0,
            -5e-324,
            0.0,
            5e-324,
            0.5,
            1e308,
            math.inf,
            math.nan,
        ],
        "crowded": [1 + step * 1e-12 for step in range(10)],
    }
    input_rows = [
        (team, tn)
        for team, values in values_by_team.items()
        for tn in [None, *reversed(values)]
    ]
    levels = range(10, 101, 10)
    df = spark.createDataFrame(input_rows, "team string, tn double")
    expected = [
        (team, *pair)
        for team, values in values_by_team.items()
        for pair in zip(levels, values)
    ]
    assert_same_rows(
        ranking.exact_quantiles(df, "tn", levels, ["team"]), expected, tolerance=0
    )


def test_squared_differences_span_block_boundaries(table, rows):
    values = [tn for team, key, tn in rows if team == "a" and key is not None]
    result_df = ranking.squared_steps(
        table.filter("team = 'a' AND id IS NOT NULL"), "tn", "id"
    )
    assert result_df.first()[0] == sum((b - a) ** 2 for a, b in pairwise(values))
