"""Compare the features of the two teams in each matchup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bracketloom.features.feature_sets import compared_features
from bracketloom.features.results import (
    materialize_results_summary,
    with_ppg,
    with_scoring,
)
from bracketloom.features.spine import tournament_teams
from bracketloom.functions.basketball import expected_margin
from bracketloom.matchups.games import label_games
from bracketloom.operators.joins import (
    skew_safe_join,
    pad_missing_keys,
    repartition_evenly,
)
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    TEAM_SEASON_KEYS,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.archive import Archive, TableProvider

# Weight given to a team's own scoring in each of the two expected margin columns.
OWN_SCORING_WEIGHTS = {"exp_score": 0.35, "exp_points": 0.4}


def join_team_features(
    matchups_df: DataFrame,
    features_df: DataFrame,
    repeats: bool = False,
    spread_first: bool = False,
) -> DataFrame:
    """Add ``hF`` and ``aF`` for each feature F, with one row per matching feature row and nulls for unmatched teams.

    Set ``repeats`` if a team-season may have very many rows. The result is the same, but skewed joins
    can then be split on the feature side too. ``spread_first`` repartitions the matchups across all
    tasks while the rows are still narrow, since writing or unpivoting wide rows is many times more expensive.
    """
    features = compared_features(features_df)
    values_df = features_df.selectExpr(
        *TEAM_SEASON_KEYS, *[f"`{name}`" for name in features]
    )
    if repeats:
        teams_df = matchups_df.selectExpr(
            "season", "explode(array(h_team_id, a_team_id)) AS team_id"
        )
        values_df = pad_missing_keys(values_df, teams_df.distinct())
    if spread_first:
        matchups_df = repartition_evenly(matchups_df)
    for side in "ha":
        join_keys = ["season", f"{side}_team_id"]
        prefixed_df = values_df.toDF(*join_keys, *[side + name for name in features])
        matchups_df = skew_safe_join(
            matchups_df, prefixed_df, join_keys, "inner" if repeats else "left"
        )
    return matchups_df


def comparison_columns(features: Sequence[str]) -> list[str]:
    """Return the names of the columns that ``compare_teams`` adds for ``features``, in output order."""
    value_cols = [side + name for side in "ha" for name in features]
    return value_cols + [
        f"{name}_{measure}" for name in features for measure in ("diff", "ratio")
    ]


def compare_teams(
    matchups_df: DataFrame,
    features_df: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``hF``, ``aF``, ``F_diff`` and ``F_ratio`` for each feature F of a materialized feature set.

    Where ``aF`` is 0, the ratio is ``hF``, or the IEEE 754 division result if ``settings.infinite_ratios`` is set.
    """
    comparison_exprs = []
    for name in compared_features(features_df):
        h, a = f"`h{name}`", f"`a{name}`"
        fallback = f"{h} * double('inf')" if settings.infinite_ratios else h
        comparison_exprs += [
            f"{h} - {a} AS `{name}_diff`",
            f"if({a} = 0, {fallback}, try_divide({h}, {a})) AS `{name}_ratio`",
        ]
    joined_df = join_team_features(
        matchups_df,
        features_df,
        repeats=not settings.one_row_per_team,
        spread_first=True,
    )
    return joined_df.selectExpr("*", *comparison_exprs)


def with_expected_margins(matchups_df: DataFrame, *margin_cols: str) -> DataFrame:
    """Add the given ``OWN_SCORING_WEIGHTS`` margins to matchups that have both teams' ppg and oppg."""
    return matchups_df.withColumns(
        {name: expected_margin(OWN_SCORING_WEIGHTS[name]) for name in margin_cols}
    )


def unpivot_comparison(comparison_df: DataFrame) -> DataFrame:
    """Unpivot a wide comparison to one row per matchup and feature, with h_value, a_value, diff and ratio."""
    columns = comparison_df.columns
    features = [
        name.removesuffix("_diff") for name in columns if name.endswith("_diff")
    ]
    value_cols = comparison_columns(features)
    leading_cols = columns[: columns.index(value_cols[0])]
    trailing_cols = columns[columns.index(value_cols[-1]) + 1 :]
    stack_args = ", ".join(
        f"'{name}', `h{name}`, `a{name}`, `{name}_diff`, `{name}_ratio`"
        for name in features
    )
    return comparison_df.selectExpr(
        *leading_cols,
        f"stack({len(features)}, {stack_args}) AS (feature, h_value, a_value, diff, ratio)",
        *trailing_cols,
    )


def games_with_scoring_features(
    tables: TableProvider,
    seasons: Seasons,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the labelled games in ``seasons`` with both teams' ppg and oppg, imputing missing values."""
    teams_df = with_ppg(tournament_teams(tables, seasons), tables, settings)
    scoring_df = with_scoring(
        teams_df, materialize_results_summary(tables, settings), settings
    ).select(*TEAM_SEASON_KEYS, "ppg", "oppg")
    return join_team_features(
        label_games(tables["tourney_games"]).where(seasons.contain()), scoring_df
    )


def expected_score(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each tournament game's expected margin from both teams' scoring and defence, under two weightings."""
    games_df = games_with_scoring_features(
        Archive(spark, data_dir), settings.stats_seasons, settings
    )
    scoring_df = games_df.select(
        "row_id", "season", "h_team_id", "a_team_id", "hppg", "appg", "hoppg", "aoppg"
    )
    return with_expected_margins(scoring_df, *OWN_SCORING_WEIGHTS)
