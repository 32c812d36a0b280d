"""Detect schema drift between a desk's consecutive deliveries from inferred schemas, without reading the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketloom.ingest.column_types import lacks_type

_FILE_SERIES_KEYS = ["folder", "file_name"]
_FILE_PAIR_KEYS = [*_FILE_SERIES_KEYS, "stage", "file_id", "old_file_id"]
_COLUMN_KEYS = ["column_name", "namesake"]


def _pair_consecutive_files(files: DataFrame) -> DataFrame:
    """Pair the latest file per desk, name and stage with ``old_file_id`` from the last earlier stage that has one."""
    latest_files = files.groupBy(*_FILE_SERIES_KEYS, "stage").agg(
        F.max("file_id").alias("file_id")
    )
    previous_file_id = F.lag("file_id").over(
        Window.partitionBy(_FILE_SERIES_KEYS).orderBy("stage")
    )
    return latest_files.withColumn("old_file_id", previous_file_id).dropna(
        subset="old_file_id"
    )


def detect_schema_drift(files: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per column that changed between consecutive deliveries of the readable ``files``.

    Columns are matched by exact name, and duplicate names by their occurrence number, ``namesake``. A desk's
    first delivery has no baseline, so it produces no rows.

    Returns:
        folder, file_name, stage, file_id, old_file_id, column_name, namesake; ``change``, the first match among
        added, dropped, emptied, filled, retyped and moved; the old and new position and type; and ``fits_old_type``,
        which indicates whether every value can still be read as the old type.
    """
    occurrence = F.row_number().over(
        Window.partitionBy("file_id", "column_name").orderBy("position")
    )
    numbered_columns = columns.withColumn("namesake", occurrence)
    file_pairs = _pair_consecutive_files(files)
    new = numbered_columns.select(
        "file_id", *_COLUMN_KEYS, "position", "inferred_type", "fitting_types"
    )
    old = new.drop("fitting_types").toDF(
        "old_file_id", *_COLUMN_KEYS, "old_position", "old_type"
    )
    joined = file_pairs.join(old, "old_file_id").join(
        file_pairs.join(new, "file_id"), [*_FILE_PAIR_KEYS, *_COLUMN_KEYS], "full"
    )

    old_type = F.col("old_type")
    new_type = F.col("inferred_type")
    change_type = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .when(
            old_type == new_type,
            F.when(F.col("old_position") != F.col("position"), "moved"),
        )
        .when(new_type == "void", "emptied")
        .when(old_type == "void", "filled")
        .otherwise("retyped")
    )
    is_compatible = (~lacks_type(F.col("fitting_types"), old_type)).alias(
        "fits_old_type"
    )
    diff_cols = ["old_position", "position", "old_type", "inferred_type"]
    return joined.select(
        *_FILE_PAIR_KEYS,
        *_COLUMN_KEYS,
        change_type.alias("change"),
        *diff_cols,
        is_compatible,
    ).dropna(subset="change")
