"""Refresh the feature store and report which values changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.feature_sets import compared_features
from bracketloom.features.store import FeatureStore
from bracketloom.functions.constants import constant_array
from bracketloom.ingest.merges import received_before
from bracketloom.operators.reshape import to_double_array
from bracketloom.settings import DEFAULT_SETTINGS, TEAM_SEASON_KEYS, FeatureSettings
from bracketloom.sources.archive import Archive
from bracketloom.sources.schemas import SEASON_TABLES
from bracketloom.sources.workspace import resolve_output_folder

# One week before the final rankings, when the features for this year's tournaments were first stored.
STORE_CUTOFF = datetime(2022, 3, 7)

# Floating-point differences caused by summation order are smaller than this.
CHANGE_TOLERANCE = 1e-9


def diff_feature_values(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per changed feature value. A team-season missing from one side has nulls on that side.

    Null equals only null, and an infinity only itself. Two versions of a store are compared with a bucketed join.
    """
    feature_cols = compared_features(new_df)

    def pack_features(features_df: DataFrame, col_name: str) -> DataFrame:
        return features_df.select(
            *TEAM_SEASON_KEYS, to_double_array(feature_cols).alias(col_name)
        )

    def coalesce_to_empty_array(col_name: str) -> Column:
        return F.coalesce(col_name, F.array()).alias(col_name)

    joined_df = pack_features(old_df, "old_value").join(
        pack_features(new_df, "new_value"), TEAM_SEASON_KEYS, "full"
    )
    is_changed = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    feature_names = constant_array(feature_cols, "string").alias("feature")
    return (
        joined_df.where(is_changed)
        .select(
            *TEAM_SEASON_KEYS,
            feature_names,
            coalesce_to_empty_array("old_value"),
            coalesce_to_empty_array("new_value"),
        )
        .select(
            *TEAM_SEASON_KEYS,
            F.inline(F.arrays_zip("feature", "old_value", "new_value")),
        )
        .where(
            is_changed
            & F.coalesce(
                F.abs(F.col("new_value") - F.col("old_value")) > CHANGE_TOLERANCE,
                F.lit(True),
            )
        )
    )


def refresh_store(
    spark: SparkSession,
    data_dir: str,
    path: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    num_buckets: int | None = None,
) -> DataFrame:
    """Refresh the store at ``path`` from an archive and return the diff, which is empty for a new store."""
    store = FeatureStore(spark, path, settings)
    previous_version = store.version().number
    latest_version = store.refresh(Archive(spark, data_dir), num_buckets).number
    return diff_feature_values(
        store.features(previous_version or latest_version),
        store.features(latest_version),
    )


def get_or_create_store(
    cut_off: datetime, archive: Archive, output_dir: str, settings: FeatureSettings
) -> FeatureStore:
    """Return the ``feature_store`` in ``output_dir``, initializing a new one from rows received before ``cut_off``."""
    store = FeatureStore(archive.spark, f"{output_dir}/feature_store", settings)
    if not store.version().number:
        sources = {name: archive[name] for name in SEASON_TABLES}
        timestamped_tables = [
            name for name in sources if "received_at" in sources[name].columns
        ]
        store.refresh(
            sources
            | {
                name: sources[name].where(received_before(cut_off))
                for name in timestamped_tables
            }
        )
    return store


def feature_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: datetime = STORE_CUTOFF,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the feature store with late-arriving results and rankings, and return the changed values.

    If ``output_dir`` has no ``feature_store`` yet, its first version is built from the rows received before
    ``cut_off``. Every run then refreshes the store from the full archive and diffs it against that first version.
    """
    archive = Archive(spark, data_dir)
    store = get_or_create_store(
        cut_off, archive, resolve_output_folder(spark, output_dir), settings
    )
    latest_version = store.refresh(archive).number
    return diff_feature_values(store.features(1), store.features(latest_version))
