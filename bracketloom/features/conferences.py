"""Conference tournament features: champion and major-conference flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.spine import join_feature_block
from bracketloom.operators.grouping import max_row_per_key
from bracketloom.operators.reshape import explode_game_sides
from bracketloom.settings import DEFAULT_SETTINGS, TEAM_SEASON_KEYS, FeatureSettings
from bracketloom.sources.archive import read_table

CONFERENCE_FEATURES = ["conf_champ", "major_conf"]


def find_champions(conf_games_df: DataFrame) -> DataFrame:
    """Return the winner of each conference's last game per season, breaking same-day ties by lowest row id."""
    ordering_cols = [
        "day_num",
        F.bitwise_not("row_id"),
        F.col("w_team_id").alias("team_id"),
    ]
    conference_keys = ["season", "league_id", "conf_abbrev"]
    finals_df = max_row_per_key(
        conf_games_df.dropna(subset=["conf_abbrev"]), conference_keys, ordering_cols
    )
    return finals_df.select(*conference_keys, "team_id", "day_num")


def find_memberships(
    conf_games_df: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per team-season and conference code, with a 0/1 ``major_conf`` flag."""
    is_major = F.col("conf_abbrev").isin(*settings.major_conferences)
    return (
        explode_game_sides(conf_games_df, keep=["conf_abbrev"])
        .select("season", "conf_abbrev", "team_id")
        .distinct()
        .withColumn("major_conf", F.when(is_major, 1.0).otherwise(0.0))
    )


def with_conference_features(
    teams_df: DataFrame,
    conf_games_df: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the ``CONFERENCE_FEATURES``, producing one row per combination of title and conference code.

    With ``one_row_per_team``, take the maximum of each flag per team-season instead.
    """
    flag_dfs = {
        "conf_champ": find_champions(conf_games_df).withColumn(
            "conf_champ", F.lit(1.0)
        ),
        "major_conf": find_memberships(conf_games_df, settings),
    }
    for name, flag_df in flag_dfs.items():
        if settings.one_row_per_team:
            flag_df = flag_df.groupBy(*TEAM_SEASON_KEYS).agg(F.max(name).alias(name))
        teams_df = join_feature_block(
            teams_df, flag_df.select(*TEAM_SEASON_KEYS, name), settings
        )
    return teams_df


def conference_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conference's champion, defined as the winner of its last game of the season.

    Conference codes must match exactly, and games with a null code are excluded.
    """
    return find_champions(read_table(spark, data_dir, "conf_games"))


def major_conference_flags(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each team-season's conference codes, flagging the major conferences."""
    return find_memberships(read_table(spark, data_dir, "conf_games"), settings)
