"""A versioned Parquet table, partitioned by season, with atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bracketloom.session import create_small_df
from bracketloom.sources import filesystem
from bracketloom.sources.parquet_tables import write_by_season, write_parquet
from bracketloom.sources.schemas import SourceError
from bracketloom.sources.workspace import materialize

# Jobs compact a season once it has more parts than this, which limits read amplification.
MAX_PARTS = 32

_LEDGER = "ledger"
_WORD = "shiftright(row_id, 6)"
_BIT = "shiftleft(1L, int(row_id & 63))"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the schema, the write IDs of each season's parts, and each feed's last committed batch."""

    number: int = 0
    schema: dict | None = None
    seasons: dict[str, list[str]] = field(default_factory=dict)
    feeds: dict[str, int] = field(default_factory=dict)

    def includes(self, feed: str | None, batch: int) -> bool:
        return feed in self.feeds and batch <= self.feeds[feed]


def _parse_version_number(write_id: str) -> int:
    return int(write_id.removeprefix("v").split("-")[0])


class SeasonTable:
    """A merge-on-read table in ``<path>/data/write=<id>/season=<n>``, tracked by the latest manifest in ``<path>/versions``.

    A merge writes only the incoming rows to a new folder, then publishes a small manifest. Its cost is
    therefore proportional to the change, the commit is atomic, and readers of earlier versions are
    unaffected. A season's parts (one per write) are merged at read time until ``compact`` persists
    the result. Concurrent writers are not supported.

    Args:
        combine: Reduces table rows to one per key. The result must not depend on how the rows were
            previously combined. The key includes the season.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ):
        self._spark = spark
        self._path = path
        self._combine = combine

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if nothing has been committed."""
        manifest = filesystem.read_version(self._spark, self._path)
        return TableVersion(**json.loads(manifest)) if manifest else TableVersion()

    def read(self) -> DataFrame:
        """Read the current version. Single-part seasons are read without a shuffle."""
        version = self._stored_version()
        single_part_df = self._parts(
            version,
            {
                season: parts
                for season, parts in version.seasons.items()
                if len(parts) == 1
            },
        )
        multipart_seasons = {
            season: parts for season, parts in version.seasons.items() if len(parts) > 1
        }
        return (
            single_part_df.unionByName(
                self._combine(self._parts(version, multipart_seasons))
            )
            if multipart_seasons
            else single_part_df
        )

    def changed_since(self, version_number: int, key_cols: Sequence[str]) -> DataFrame:
        """Return the current rows for keys that were merged or compacted after the given version."""
        version = self._stored_version()
        new_parts = {
            season: [
                write_id
                for write_id in parts
                if _parse_version_number(write_id) > version_number
            ]
            for season, parts in version.seasons.items()
        }
        changed_seasons = {
            season: version.seasons[season]
            for season, parts in new_parts.items()
            if parts
        }
        return self._combine(
            self._parts(version, changed_seasons).join(
                self._parts(version, new_parts), list(key_cols), "left_semi"
            )
        )

    def merge(
        self,
        changes_df: DataFrame,
        feed: str | None = None,
        batch: int = 0,
        is_placed: bool = False,
    ) -> None:
        """Append changes, one row per key, without reading existing data.

        Args:
            feed: Identifies the source of the changes. A batch is applied only if its ID exceeds the
                feed's last committed batch ID, so retries are idempotent even for additive changes.
            is_placed: Whether the changes are already range-partitioned by season, so the write can skip the shuffle.
        """
        version = self.version()
        if not version.includes(feed, batch):
            base_version = (
                version
                if feed is None
                else replace(version, feeds=version.feeds | {feed: batch})
            )
            self._commit(changes_df, base_version, is_placed)

    def merge_unseen(
        self, df: DataFrame, summarize: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Summarize and merge the rows whose unique ``row_id`` has not been processed by an earlier call.

        A ledger tracks processed IDs as a bitmap, with 64 consecutive IDs per word. Each call that finds new IDs adds an
        entry, which takes effect only once the version containing their summary references it. Each row is therefore
        processed exactly once, even if it arrives late or a run is interrupted.
        """
        version = self.version()
        ledger_entry = f"{_LEDGER}/{uuid.uuid4().hex}"
        bitmap_df = df.selectExpr(
            f"{_WORD} AS word", f"{_BIT} AS offered", "0L AS seen"
        )
        if ledger_paths := [
            f"{self._path}/{feed}" for feed in version.feeds if feed.startswith(_LEDGER)
        ]:
            bitmap_df = bitmap_df.union(
                self._spark.read.parquet(*ledger_paths).selectExpr("word", "0L", "bits")
            )
        elif version.number:
            raise SourceError(
                f"The table at {self._path} doesn't say which rows it holds. Build it anew."
            )
        new_bits_df = (
            bitmap_df.groupBy("word")
            .agg(F.expr("bit_or(offered) & ~bit_or(seen) AS bits"))
            .where("bits != 0")
        )
        new_bits_df = materialize(new_bits_df, "unseen-rows")
        if not version.number or not new_bits_df.isEmpty():
            write_parquet(new_bits_df, f"{self._path}/{ledger_entry}")
            self.merge(
                summarize(
                    df.join(
                        new_bits_df,
                        F.expr(f"word = {_WORD} AND bits & {_BIT} != 0"),
                        "semi",
                    )
                ),
                ledger_entry,
            )

    def compact(self, max_parts: int = 1) -> None:
        """Compact each season with more than ``max_parts`` parts into one. The table's contents are unchanged."""
        version = self.version()
        if seasons_to_compact := {
            season: parts
            for season, parts in version.seasons.items()
            if len(parts) > max_parts
        }:
            unchanged_seasons = {
                season: parts
                for season, parts in version.seasons.items()
                if season not in seasons_to_compact
            }
            parts_df = self._parts(version, seasons_to_compact)
            self._commit(
                self._combine(parts_df).select(*parts_df.columns),
                replace(version, seasons=unchanged_seasons),
            )

    def superseded_folders(self) -> list[str]:
        """Return the season folders the current version no longer references. Expire them only after their readers finish."""
        version = self.version()
        write_ids = [
            write_id
            for write_id in self._values_in("", "write")
            if _parse_version_number(write_id) <= version.number
        ]
        existing_folders = {
            self._folder(write_id, season)
            for write_id in write_ids
            for season in self._seasons_in(write_id)
        }
        return sorted(existing_folders - set(self._folders(version.seasons)))

    def _stored_version(self) -> TableVersion:
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been stored at {self._path}.")
        return version

    def _values_in(self, folder: str, partition_col: str) -> list[str]:
        names = filesystem.list_folder(self._spark, f"{self._path}/data/{folder}")
        return [
            name.removeprefix(f"{partition_col}=")
            for name in names
            if name.startswith(f"{partition_col}=")
        ]

    def _seasons_in(self, write_id: str) -> list[str]:
        return self._values_in(f"write={write_id}", "season")

    def _folder(self, write_id: str, season: str) -> str:
        return f"{self._path}/data/write={write_id}/season={season}"

    def _folders(self, parts_by_season: Mapping[str, Sequence[str]]) -> list[str]:
        return [
            self._folder(write_id, season)
            for season, write_ids in parts_by_season.items()
            for write_id in write_ids
        ]

    def _parts(
        self, version: TableVersion, parts_by_season: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        folders = self._folders(parts_by_season)
        if not folders:
            return create_small_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._path}/data"
        )
        return reader.parquet(*folders).select(*schema.names)

    def _commit(
        self, df: DataFrame, base_version: TableVersion, is_placed: bool = False
    ) -> None:
        write_id = f"v{base_version.number + 1}-{uuid.uuid4().hex}"
        folder = f"{self._path}/data/write={write_id}"
        if is_placed:
            write_parquet(df, folder, "season")
        else:
            write_by_season(df, folder)
        changed_seasons = {
            season: [*base_version.seasons.get(season, []), write_id]
            for season in self._seasons_in(write_id)
        }
        version = TableVersion(
            base_version.number + 1,
            df.schema.jsonValue(),
            base_version.seasons | changed_seasons,
            base_version.feeds,
        )
        filesystem.publish_version(
            self._spark, self._path, version.number, json.dumps(asdict(version))
        )
