"""Catalog delivered files, recording which are readable and which have the columns that the jobs require."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bracketloom.functions.constants import constant_array
from bracketloom.ingest.column_types import (
    data_lines,
    infer_columns,
    merge_columns,
    find_type_conflicts,
    cast_to_inferred_type,
)
from bracketloom.ingest.drift import detect_schema_drift
from bracketloom.ingest.formats import FILE_KEYS, FILE_FORMATS, split_file_contents
from bracketloom.session import run_concurrently
from bracketloom.sources.archive import read_table
from bracketloom.sources.csv_tables import write_csv
from bracketloom.sources.deliveries import DeliveryTree
from bracketloom.sources.parquet_tables import write_parquet
from bracketloom.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's stem, status (``ok``, ``empty`` or ``not_utf8``) and, if readable, row and column counts."""
    is_readable = F.col("fault").isNull()
    return split_file_contents(files).select(
        *FILE_KEYS,
        F.left("file_name", F.length("file_name") - 4).alias("stem"),
        F.coalesce("fault", F.lit("ok")).alias("status"),
        F.when(is_readable, F.size("header")).alias("n_columns"),
        F.when(is_readable, F.size("lines")).cast("bigint").alias("n_rows"),
        "file_name",
    )


def _deduplicate_column_names(column_names: Sequence[str]) -> list[str]:
    """Make column names unique by appending the position to empty names and case-insensitive duplicates."""
    unique_names: dict[str, str] = {}
    for position, name in enumerate(column_names, start=1):
        while not name or name.lower() in unique_names:
            name += f"_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


class Catalog:
    """A catalog of delivered files, organized by folder and stage, that exposes each readable file as a table.

    Attributes:
        entries: One row per file, with its status and size.
        columns: One row per column of a readable file, with its inferred type.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._tree = DeliveryTree(spark, f"{output_dir}/deliveries")
        self.entries = spark.read.parquet(f"{output_dir}/catalog")
        self.columns = spark.read.parquet(f"{output_dir}/catalog_columns")

    @classmethod
    def build(cls, files: DataFrame, output_dir: str) -> Catalog:
        """Write the files to folders and catalog them, listing unreadable ones in the CSV table ``skipped_files``."""
        tree = DeliveryTree(files.sparkSession, f"{output_dir}/deliveries")
        tree.lay_out(files)
        tables = {
            "catalog": describe_files(tree.files()),
            "catalog_columns": infer_columns(tree.files()),
        }
        run_concurrently(
            tree.spark,
            [
                partial(write_parquet, tables[name], f"{output_dir}/{name}")
                for name in tables
            ],
        )
        catalog = cls(tree.spark, output_dir)
        write_csv(catalog.skipped(), f"{output_dir}/skipped_files")
        logger.info(
            "The files that cannot be opened are named in %s/skipped_files", output_dir
        )
        return catalog

    def skipped(self) -> DataFrame:
        """Return the files that cannot be read as tables."""
        return self.entries.where(F.col("status") != "ok").select(
            *FILE_KEYS, "file_name", "status"
        )

    def conflicts(self) -> DataFrame:
        """Return columns whose type is wider than in other desks' files, with counts of the mismatched values."""
        return find_type_conflicts(self._tree.files(), self.columns)

    def drift(self) -> DataFrame:
        """Return schema changes between each file and its desk's previous delivery of the same file name."""
        return detect_schema_drift(
            self.entries.where(F.col("status") == "ok"), self.columns
        )

    def table(self, folder: str, stage: int, stem: str) -> DataFrame:
        """Read one file with its inferred schema. If several share the stem, use the highest file_id."""
        entry = self._delivery(folder, stage).where(F.col("stem") == stem).first()
        if entry is None:
            raise KeyError(
                f"Stage {stage} of {folder} has no readable file with the stem {stem}."
            )
        return self._open(entry)

    def register(self, folder: str, stage: int) -> list[str]:
        """Register each readable file in a delivery as a temporary view named after its stem; return the names."""
        entries = (
            self._delivery(folder, stage)
            .where(F.col("stem") != "")
            .orderBy("stem")
            .collect()
        )
        entries_by_view = {
            re.sub(r"\W", "_", entry.stem, flags=re.ASCII): entry for entry in entries
        }
        for view_name, entry in entries_by_view.items():
            self._open(entry).createOrReplaceTempView(view_name)
        return list(entries_by_view)

    def stacked(self, file_name: str, stage: int) -> DataFrame:
        """Union all desks' files with the given name and stage, adding a file_id column.

        Columns are matched by name and cast to a type compatible with every file. Missing columns are null.
        """
        file_filter = (F.col("file_name") == file_name) & (F.col("stage") == stage)
        merged_schema = merge_columns(
            self.columns.join(self.entries.where(file_filter), "file_id", "left_semi")
        )
        types = dict(
            merged_schema.orderBy("position", "column_name").drop("position").collect()
        )
        fields = {
            name: F.get("fields", F.array_position("header", name).cast("int") - 1)
            for name in types
        }
        typed_cols = [
            cast_to_inferred_type(fields[name], inferred_type)
            for name, inferred_type in types.items()
        ]
        lines = data_lines(self._tree.files().where(file_filter))
        return lines.select("file_id", *typed_cols).toDF(
            *_deduplicate_column_names(["file_id", *types])
        )

    def _delivery(self, folder: str, stage: int) -> DataFrame:
        """Return the latest readable file for each stem, with its ``schema``."""
        files = self.entries.where(
            (F.col("folder") == folder)
            & (F.col("stage") == stage)
            & (F.col("status") == "ok")
        )
        latest_files = files.groupBy("folder", "stage", "stem").agg(
            F.max("file_id").alias("file_id")
        )
        schema = F.array_sort(
            F.collect_list(F.struct("position", "column_name", "inferred_type"))
        )
        return (
            latest_files.join(self.columns, "file_id")
            .groupBy(*latest_files.columns)
            .agg(schema.alias("schema"))
        )

    def _open(self, entry: Row) -> DataFrame:
        """Build a lazy DataFrame for the file without triggering a Spark job."""
        file_df = self._tree.files(entry.folder).where(
            (F.col("stage") == entry.stage) & (F.col("file_id") == entry.file_id)
        )
        typed_cols = [
            cast_to_inferred_type(F.get("fields", position - 1), dtype)
            for position, _, dtype in entry.schema
        ]
        return (
            data_lines(file_df)
            .select(*typed_cols)
            .toDF(*_deduplicate_column_names([name for _, name, _ in entry.schema]))
        )


def check_headers(files: DataFrame) -> DataFrame:
    """Report the missing required columns and the number of extra columns for each file of a known format."""
    required = {
        file_format.file_name: file_format.headings for file_format in FILE_FORMATS
    }
    required_map = F.map_from_arrays(
        constant_array(required, "string"),
        constant_array(required.values(), "array<string>"),
    )
    return (
        split_file_contents(files.where(F.col("file_name").isin(*required)))
        .withColumn("needed", required_map[F.col("file_name")])
        .select(
            "file_id",
            "file_name",
            F.array_join(F.array_except("needed", "header"), ",").alias(
                "missing_columns"
            ),
            F.size(
                F.filter("header", lambda name: ~F.array_contains("needed", name))
            ).alias("n_extra"),
        )
        .withColumn("usable", F.col("missing_columns") == "")
    )


def source_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archived deliveries to folders and catalog which files can be read as tables.

    Afterwards, use ``Catalog(spark, output_dir)`` to open any readable file as a table.
    """
    catalog = Catalog.build(
        read_table(spark, data_dir, "source_files"),
        resolve_output_folder(spark, output_dir),
    )
    return catalog.entries.drop("file_name")


def source_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the type and count the missing values of each column in the delivered files.

    Afterwards, use ``Catalog(spark, output_dir)`` to open any readable file with its inferred schema.
    """
    catalog = Catalog.build(
        read_table(spark, data_dir, "source_files"),
        resolve_output_folder(spark, output_dir),
    )
    return catalog.columns.drop("fitting_types")


def source_type_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report column type conflicts among files of the same name, with a mismatch count and an example value."""
    return Catalog.build(
        read_table(spark, data_dir, "source_files"),
        resolve_output_folder(spark, output_dir),
    ).conflicts()


def source_schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report schema drift since each desk's previous delivery: added, dropped, moved or retyped columns."""
    return Catalog.build(
        read_table(spark, data_dir, "source_files"),
        resolve_output_folder(spark, output_dir),
    ).drift()


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that a loader would skip, listing the required columns missing from each header."""
    return check_headers(read_table(spark, data_dir, "source_files"))
