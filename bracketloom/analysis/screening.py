"""Screen features before model training."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.feature_sets import build_combined_features, compared_features
from bracketloom.functions.arithmetic import finite_or_null, pearson
from bracketloom.functions.constants import constant_array
from bracketloom.matchups.modelling import model_features, load_modelling_table
from bracketloom.operators.correlation import pairwise_statistics
from bracketloom.operators.profile import approximate_quartiles
from bracketloom.operators.reshape import to_double_array, unpivot_numeric_columns
from bracketloom.session import create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, HOLDOUT_SEASON, FeatureSettings
from bracketloom.sources.archive import Archive

# A range smaller than this is rounding error, so the column is treated as constant.
MIN_VALUE_RANGE = 1e-9


def _unpivot_finite_values(df: DataFrame, features: list[str], keep: str) -> DataFrame:
    """Unpivot ``features`` to long format, replacing any non-finite ``value`` with null."""
    return unpivot_numeric_columns(df, features, "feature", [keep]).withColumn(
        "value", finite_or_null("value")
    )


def _has_variation(values: Column) -> Column:
    return F.max(values) - F.min(values) >= MIN_VALUE_RANGE


def correlate_with_label(df: DataFrame) -> DataFrame:
    """Compute each feature's correlation with the label ``y`` over the rows where the feature is finite."""
    value = F.col("value")
    label = F.when(value.isNotNull(), F.col("y"))
    correlation = pearson(F.covar_pop(value, label), F.var_pop(value), F.var_pop(label))
    feature_stats = (
        _unpivot_finite_values(df, model_features(df), keep="y")
        .groupBy("feature")
        .agg(
            F.count(value).alias("n_finite"),
            F.when(_has_variation(value) & _has_variation(label), correlation).alias(
                "correlation"
            ),
        )
    )
    all_features = create_small_df(
        df.sparkSession, zip(model_features(df)), "feature string"
    )
    return all_features.join(feature_stats, "feature", "left").fillna(0, ["n_finite"])


def correlate_features(feature_set: DataFrame) -> DataFrame:
    """Compute pairwise feature correlations over the rows where both features are finite."""
    features = compared_features(feature_set)
    observations = feature_set.select(
        constant_array(features, "string").alias("names"),
        to_double_array(features).alias("values"),
    )
    pair_keys = ["feature_a", "feature_b"]
    pair_stats = (
        pairwise_statistics(observations, MIN_VALUE_RANGE)
        .drop("mean_abs_diff")
        .toDF(*pair_keys, "n_finite", "correlation")
    )
    all_pairs = create_small_df(
        feature_set.sparkSession,
        itertools.combinations(sorted(features), 2),
        "feature_a string, feature_b string",
    )
    return all_pairs.join(pair_stats, pair_keys, "left").fillna(0, ["n_finite"])


def feature_label_correlation(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Correlate each feature with the win label in the training seasons, as a model-free estimate of importance."""
    matchups = load_modelling_table(spark, data_dir, settings.reaching(season))
    return correlate_with_label(matchups.where(F.col("season") < season))


def feature_redundancy(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise correlations between team features to identify redundant ones."""
    return correlate_features(
        build_combined_features(Archive(spark, data_dir), settings)
    )


def approx_matchup_profile(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each feature's range and approximate quartiles in the train and holdout splits to check for drift."""
    matchups = load_modelling_table(spark, data_dir, settings.reaching(season)).where(
        F.col("season") <= season
    )
    split_matchups = matchups.withColumn(
        "data_split", F.when(F.col("season") < season, "train").otherwise("holdout")
    )
    return (
        _unpivot_finite_values(
            split_matchups, model_features(matchups), keep="data_split"
        )
        .groupBy("data_split", "feature")
        .agg(
            F.count("value").alias("n_finite"),
            F.count_if(F.isnull("value")).alias("n_other"),
            F.min("value").alias("min_value"),
            *approximate_quartiles("value"),
            F.max("value").alias("max_value"),
        )
    )
