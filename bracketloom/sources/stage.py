"""Read and write stage folders, each holding one delivery of the source tables as CSV."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bracketloom.session import run_concurrently
from bracketloom.sources import filesystem
from bracketloom.sources.archive import Archive, TableProvider
from bracketloom.sources.csv_tables import csv_reader, read_csv, write_csv
from bracketloom.sources.schemas import (
    SCHEMAS,
    TEXT,
    TIME,
    SourceError,
    require_columns,
)

# Header names that differ from their schema column by more than case and underscores.
HEADER_ALIASES = {"seed": "bracket_code"}


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


class StageFolder:
    """The CSV tables at ``<data_dir>/stage_<n>/<name>.csv``, each a file or a folder of files with the same header.

    Columns are matched by name, in any order, ignoring case and underscores: ``WTeamID`` maps to
    ``w_team_id``. Extra columns are ignored.

    Args:
        paths: Path overrides, keyed by table name.
        single_league: Whether the data covers a single league, with each table in one file in arrival
            order. If so, missing league IDs and row IDs are generated.
        multi_line: Whether quoted fields may contain line breaks. This makes the files non-splittable.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        stage: int,
        paths: Mapping[str, str] | None = None,
        single_league: bool = False,
        multi_line: bool = False,
    ):
        self.spark = spark
        self._folder = f"{data_dir}/stage_{stage}"
        self._paths = dict(paths or {})
        self._single_league = single_league
        self._multi_line = multi_line
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self._paths.get(name, f"{self._folder}/{name}.csv")

    def has(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def require(self, names: Iterable[str]) -> None:
        """Validate the named tables, raising a single ``SourceError`` that lists all missing tables and columns."""

        def get_validation_error(name: str) -> str | None:
            try:
                self[name]
            except SourceError as error:
                return str(error)
            return None

        errors = [
            error
            for error in run_concurrently(
                self.spark, [partial(get_validation_error, name) for name in names]
            )
            if error
        ]
        if errors:
            raise SourceError("\n".join(errors))

    def export(self, tables: TableProvider, names: Iterable[str]) -> None:
        """Export the named tables unchanged as gzipped CSV. They must not already exist in the stage folder."""
        write_table = partial(write_csv, replace=False, compress=True)
        run_concurrently(
            self.spark,
            [partial(write_table, tables[name], self.path(name)) for name in names],
        )

    def to_archive(self, archive_dir: str, names: Sequence[str]) -> Archive:
        """Convert the named tables to an archive usable by any job. Null ``received_at`` values default to the current time."""
        self.require(names)
        now = F.lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
            TIME
        )

        def write_table(name: str) -> None:
            df = self[name]
            if "received_at" in df.columns:
                df = df.withColumn("received_at", F.coalesce("received_at", now))
            df.write.parquet(
                f"{archive_dir}/{name}.parquet",
                mode="errorifexists",
                compression="zstd",
            )

        run_concurrently(self.spark, [partial(write_table, name) for name in names])
        return Archive(self.spark, archive_dir, checked=set(names))

    def _open(self, name: str) -> DataFrame:
        path = self.path(name)
        if not self.has(name):
            raise SourceError.missing(name, path)
        headers = csv_reader(self.spark).csv(path).columns
        header_lookup = {
            _normalize_column_name(
                HEADER_ALIASES.get(_normalize_column_name(header), header)
            ): header
            for header in reversed(headers)
        }
        schema = SCHEMAS[name]
        column_mapping = {
            field.name: header_lookup[_normalize_column_name(field.name)]
            for field in schema
            if _normalize_column_name(field.name) in header_lookup
        }

        default_exprs = (
            {"league_id": F.lit(1), "row_id": F.monotonically_increasing_id()}
            if self._single_league
            else {}
        )
        column_exprs = default_exprs | {
            column: F.col(f"`{header}`") for column, header in column_mapping.items()
        }
        require_columns(name, path, column_exprs)

        types_by_header = {
            header: schema[column].dataType for column, header in column_mapping.items()
        }
        csv_schema = StructType(
            [
                StructField(header, types_by_header.get(header, TEXT))
                for header in headers
            ]
        )
        columns = [
            column_exprs.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
        return read_csv(self.spark, path, csv_schema, self._multi_line).select(*columns)
