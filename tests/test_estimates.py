"""Test approximate aggregation and parameter search jobs against exact brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from bracketloom.analysis.pythag_fit import pythag_exponent_fit
from bracketloom.analysis.ranking_systems import (
    approx_rank_quantiles,
    approx_system_coverage,
)
from bracketloom.analysis.screening import (
    approx_matchup_profile,
    correlate_features,
    correlate_with_label,
)
from bracketloom.definitions import build_reference_query
from bracketloom.operators.profile import QUARTILES
from bracketloom.session import create_small_df
from tests.archives import make_game, write_archive
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quartiles(row, values: np.ndarray) -> None:
    for name, fraction in QUARTILES.items():
        is_close = np.isclose(values, row[name], rtol=1e-9, atol=1e-9)
        assert is_close.any()
        assert ((values < row[name]) & ~is_close).sum() <= (fraction + 0.01) * len(
            values
        ) + 1
        assert ((values < row[name]) | is_close).sum() >= (fraction - 0.01) * len(
            values
        ) - 1


def test_rank_quartiles(spark, data_dir):
    rankings_pdf = run_sql(
        data_dir, "SELECT * FROM rankings WHERE ordinal_rank IS NOT NULL"
    ).to_pandas()
    groups = dict(iter(rankings_pdf.groupby(["system_name", "season"])["ordinal_rank"]))
    for row in approx_rank_quantiles(spark, data_dir).collect():
        values = groups.pop((row.system_name, row.season)).to_numpy()
        assert row.n_ranks == len(values)
        assert_near_quartiles(row, values)
    assert not groups


def test_matchup_profile(spark, data_dir):
    features_pdf = (
        run_sql(data_dir, build_reference_query("model_values"))
        .to_pandas()
        .query("season <= 2021")
    )
    groups = dict(
        iter(
            features_pdf.groupby(
                [np.where(features_pdf["season"] < 2021, "train", "holdout"), "feature"]
            )["value"]
        )
    )
    for row in approx_matchup_profile(spark, data_dir).collect():
        values = groups.pop((row.data_split, row.feature)).to_numpy()
        finite_values = values[np.isfinite(values)]
        assert (row.n_finite, row.n_other) == (
            len(finite_values),
            len(values) - len(finite_values),
        )
        assert (row.min_value, row.max_value) == pytest.approx(
            (finite_values.min(), finite_values.max())
        )
        assert_near_quartiles(row, finite_values)
    assert not groups


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_system_coverage(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sql = """
        SELECT system_name, count(), count(DISTINCT team_id), count(DISTINCT (season, team_id))
        FROM rankings GROUP BY system_name
    """
    exact_counts = sorted(
        tuple(row.values()) for row in run_sql(folder, sql).to_pylist()
    )
    expected = [
        (
            name,
            n_rows,
            *[pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts],
        )
        for name, n_rows, *distinct_counts in exact_counts
    ]
    assert collect_sorted_tuples(approx_system_coverage(spark, folder)) == expected


def test_system_coverage_ignores_row_order_and_duplicates(spark, tmp_path):
    rankings_df = spark.range(150_000).selectExpr(
        "'MOR' AS system_name", "int(id % 3) AS season", "id DIV 2 AS team_id"
    )
    rankings_df = rankings_df.selectExpr(
        "*", "133 AS ranking_day_num", "1 AS ordinal_rank"
    )
    rankings_df.coalesce(1).write.parquet(str(tmp_path / "once/rankings.parquet"))
    rankings_df.union(rankings_df).repartition(5).write.parquet(
        str(tmp_path / "twice/rankings.parquet")
    )
    baseline_df, with_duplicates_df = (
        approx_system_coverage(spark, str(tmp_path / name)).drop("n_rows")
        for name in ("once", "twice")
    )
    assert_same_rows(baseline_df, with_duplicates_df)
    assert collect_sorted_tuples(baseline_df) == [
        ("MOR", pytest.approx(75_000, rel=0.05), pytest.approx(150_000, rel=0.05))
    ]


def assert_best_exponents(spark, data_dir):
    team_games_pdf = (
        run_sql(data_dir, build_reference_query("regular_sides"))
        .to_pandas()
        .dropna()
        .query("team_id != opp_team_id")
    )
    team_stats_pdf = team_games_pdf.groupby(["season", "team_id"]).agg(
        p=("points", "sum"), o=("opp_points", "sum"), s=("win", "mean")
    )
    stats_by_season = dict(
        iter(team_stats_pdf.query("p > 0 and o > 0").groupby("season"))
    )
    for row in pythag_exponent_fit(spark, data_dir).collect():
        points, opp_points, win_rates = stats_by_season.pop(row.season).to_numpy().T
        exponents = np.array([11.5, row.exponent, *np.arange(100, 3001) / 100])[:, None]
        default_mse, fitted_mse, *grid_mses = (
            (
                points**exponents / (points**exponents + opp_points**exponents)
                - win_rates
            )
            ** 2
        ).mean(axis=1)
        assert (row.n_teams, row.default_mse, row.fitted_mse) == pytest.approx(
            (len(win_rates), default_mse, fitted_mse), abs=1e-12
        )
        assert 1 <= row.exponent <= 30 and fitted_mse <= min(grid_mses) + 1e-12
    assert not stats_by_season


def test_fitted_exponents_minimize_mse_over_full_grid(spark, data_dir):
    assert_best_exponents(spark, data_dir)


def test_fitted_exponents_minimize_mse_with_multiple_local_minima(spark, tmp_path):
    rng = np.random.default_rng(4)
    games = [
        make_game(
            *pair,
            score=(int(rng.choice([101, 104, 120, 300, 900])), 100),
            season=season,
        )
        for season in range(60)
        for teams in ([1, 2], [3, 4])
        for pair in [teams] * int(rng.integers(2, 9)) + [teams[::-1]]
    ]
    assert_best_exponents(spark, write_archive(tmp_path, regular_games=games))


def test_screening_lists_every_feature_for_empty_input(spark):
    empty_df = create_small_df(spark, [], "season int, y double, b double, a double")
    assert collect_sorted_tuples(correlate_with_label(empty_df)) == [
        ("a", 0, None),
        ("b", 0, None),
    ]
    assert collect_sorted_tuples(correlate_features(empty_df.drop("y"))) == [
        ("a", "b", 0, None)
    ]
