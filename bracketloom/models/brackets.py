"""Compute exact advancement probabilities for each tournament bracket from pairwise predictions, round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.models.classifier import DEFAULT_BOOSTING, Boosting
from bracketloom.models.forecast import candidate_predictions
from bracketloom.operators.pairs import generate_pairs
from bracketloom.session import create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, PREDICTION_SEASON, FeatureSettings
from bracketloom.sources.archive import Archive
from bracketloom.sources.workspace import materialize

SLOT_COLUMNS = ["season", "league_id", "slot_id", "round_num"]

_ODDS_SCHEMA = (
    "season int, league_id bigint, slot_id bigint, round_num int, team_id bigint, "
    "reach_probability double, win_probability double"
)


def _slot_contenders(
    slots_df: DataFrame, seeded_df: DataFrame, prior_odds_df: DataFrame
) -> DataFrame:
    """Return each team's probability of filling the ``top`` and ``bottom`` sides of every slot it can reach."""
    sides_df = slots_df.selectExpr(
        *SLOT_COLUMNS,
        "stack(2, true, top_code, top_slot_id, false, bottom_code, bottom_slot_id) AS (is_top, code, feeder)",
    )
    entrants_df = sides_df.where("feeder IS NULL").join(
        seeded_df, ["season", "league_id", "code"]
    )
    winners_df = prior_odds_df.selectExpr(
        "season",
        "league_id",
        "slot_id AS feeder",
        "team_id",
        "win_probability AS chance",
    )
    contenders_df = entrants_df.unionByName(
        sides_df.join(winners_df, ["season", "league_id", "feeder"])
    )
    return contenders_df.groupBy(*SLOT_COLUMNS, "team_id").agg(
        F.expr("sum(if(is_top, chance, 0)) AS top"),
        F.expr("sum(if(is_top, 0, chance)) AS bottom"),
    )


def _compute_slot_odds(
    contenders_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Compute reach and win probabilities per slot and team, where P(win) = P(reach) - P(lose to another team there)."""
    teams_df = contenders_df.select(
        "season", "slot_id", F.struct("team_id", "top", "bottom").alias("team")
    )
    matchups_df = generate_pairs(teams_df, ["season", "slot_id"], "team").selectExpr(
        "season",
        "slot_id",
        "low.team_id AS h_team_id",
        "high.team_id AS a_team_id",
        "low.top * high.bottom + low.bottom * high.top AS chance",
    )
    defeat_expr = "stack(2, h_team_id, chance * (1 - prediction), a_team_id, chance * prediction) AS (team_id, defeat)"
    defeats_df = (
        matchups_df.where("chance > 0")
        .join(predictions_df, ["season", "h_team_id", "a_team_id"])
        .selectExpr("slot_id", defeat_expr)
        .groupBy("slot_id", "team_id")
        .agg(F.sum("defeat").alias("defeat"))
    )
    reach_probability = F.expr("top + bottom - top * bottom")
    return contenders_df.join(defeats_df, ["slot_id", "team_id"], "left").select(
        *SLOT_COLUMNS,
        "team_id",
        reach_probability.alias("reach_probability"),
        F.greatest(
            reach_probability - F.coalesce("defeat", F.lit(0.0)), F.lit(0.0)
        ).alias("win_probability"),
    )


def bracket_odds(
    slots_df: DataFrame, entries_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Compute each team's probability of reaching and of winning every slot it has a path to.

    Each side of a slot is filled by the winner of its feeder slot, if that slot is in the same league and an
    earlier round, or else by the lowest team id entered under its bracket code. Any other side is empty. The two
    sides are treated as independent, and a team with no opponent, or paired with itself, advances. All leagues
    are processed together, one round at a time.

    Args:
        predictions_df: For each pair of entrants in a league, the probability that the team with the lower id wins.
    """
    by_code = entries_df.groupBy(
        "season", "league_id", F.col("bracket_code").alias("code")
    )
    seeded_df = materialize(
        by_code.agg(F.min("team_id").alias("team_id"), F.lit(1.0).alias("chance")),
        "seeded-teams",
    )
    odds_df = create_small_df(slots_df.sparkSession, [], _ODDS_SCHEMA)
    for (round_num,) in sorted(slots_df.select("round_num").distinct().collect()):
        contenders_df = materialize(
            _slot_contenders(
                slots_df.where(F.col("round_num") == round_num), seeded_df, odds_df
            ),
            "contenders",
        )
        odds_df = odds_df.unionByName(
            materialize(_compute_slot_odds(contenders_df, predictions_df), "odds")
        )
    return odds_df


def title_odds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = PREDICTION_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each entrant's probability of reaching and of winning every game through the final.

    Pairwise probabilities come from ``candidate_predictions``; the season's own results are not used.
    """
    tables = Archive(spark, data_dir)
    season_filter = F.col("season") == season
    slots_df = tables["bracket_slots"].where(season_filter)
    entries_df = tables["bracket_entries"].where(season_filter)
    return bracket_odds(
        slots_df,
        entries_df,
        candidate_predictions(spark, data_dir, output_dir, season, boosting, settings),
    )
