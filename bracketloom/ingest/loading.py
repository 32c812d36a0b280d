"""Load delivered files into typed tables, quarantining invalid files and lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.ingest.formats import (
    BRACKET_FILES,
    COACH_FILES,
    GAME_FILES,
    RANKING_FILES,
    TEAM_FILES,
    FileFormat,
    loaded_rows,
    parse_files,
    rejected_rows,
)
from bracketloom.settings import FINAL_STAGE
from bracketloom.sources.archive import read_table
from bracketloom.sources.deliveries import DeliveryTree
from bracketloom.sources.parquet_tables import save_by_season, save_parquet
from bracketloom.sources.workspace import new_folder, resolve_output_folder, persisted


def _matches_format_and_stage(file_format: FileFormat, stage: int) -> Column:
    return (F.col("stage") == stage) & (F.col("file_name") == file_format.file_name)


def load_files(files: DataFrame, file_format: FileFormat, path: str) -> DataFrame:
    """Load the files of a format, and return the loaded rows.

    Valid rows are written to ``path``, by season if the format has that column, and rejects to
    ``<path>_quarantine``. A rerun overwrites both, so the load is idempotent.
    """
    save = save_by_season if "season" in file_format.columns else save_parquet
    with persisted(parse_files(files, file_format)) as parsed:
        save_parquet(rejected_rows(parsed), f"{path}_quarantine")
        return save(loaded_rows(parsed, file_format), path)


def load_stage(
    files: DataFrame, file_format: FileFormat, stage: int, output_dir: str | None = None
) -> DataFrame:
    """Load one stage's files of a format into ``<output_dir>/stage_<n>/<table>``."""
    path = f"{resolve_output_folder(files.sparkSession, output_dir)}/stage_{stage}/{file_format.table}"
    return load_files(
        files.where(_matches_format_and_stage(file_format, stage)), file_format, path
    )


def game_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: int = FINAL_STAGE,
) -> DataFrame:
    """Write one stage's result files to folders, and load their valid lines into a games table.

    Lines are not deduplicated. Rejected files and lines go to a quarantine table.
    """
    tree = DeliveryTree(spark, new_folder(spark, "deliveries"))
    tree.lay_out(
        read_table(spark, data_dir, "source_files").where(
            _matches_format_and_stage(GAME_FILES, stage)
        )
    )
    return load_stage(tree.files(), GAME_FILES, stage, output_dir)


def ranking_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: int = FINAL_STAGE,
) -> DataFrame:
    """Load the valid lines of one stage's ranking files into a rankings table, and quarantine the rest."""
    return load_stage(
        read_table(spark, data_dir, "source_files"), RANKING_FILES, stage, output_dir
    )


def coach_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: int = FINAL_STAGE,
) -> DataFrame:
    """Load one stage's coach files into a typed table."""
    return load_stage(
        read_table(spark, data_dir, "source_files"), COACH_FILES, stage, output_dir
    )


def bracket_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: int = FINAL_STAGE,
) -> DataFrame:
    """Load one stage's bracket files, which list the upcoming tournaments' entrants, into a typed table."""
    return load_stage(
        read_table(spark, data_dir, "source_files"), BRACKET_FILES, stage, output_dir
    )


def team_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: int = FINAL_STAGE,
) -> DataFrame:
    """Load one stage's team registry files into a typed table.

    ``league_id`` is null where a file omits it.
    """
    return load_stage(
        read_table(spark, data_dir, "source_files"), TEAM_FILES, stage, output_dir
    )


def game_files_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report rejected result files and lines from all stages, with reasons, to send back to the desks."""
    rejected = rejected_rows(
        parse_files(read_table(spark, data_dir, "source_files"), GAME_FILES)
    )
    return save_parquet(
        rejected,
        f"{resolve_output_folder(spark, output_dir)}/{GAME_FILES.table}_quarantine",
    )
