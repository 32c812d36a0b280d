"""A team feature store with one table per source, refreshed incrementally by season.

Every table is bucketed by season and team, so joining them into a feature set needs no shuffle. Fill values that
depend on other teams (archive-wide means and worst ranks) are applied at read time rather than stored. A late-arriving
game can therefore change values in any season while only its own season partition of one table is rewritten.

Stale partitions are detected using per-season source fingerprints rather than arrival times. This captures inserted,
updated and deleted rows without double-counting rows that were already processed. For an archive, change detection
reads only the new files.
"""

from __future__ import annotations

import hashlib
import json
import logging
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bracketloom.features.box_scores import box_score_rates
from bracketloom.features.coaches import CoachSpells, get_first_spell_features
from bracketloom.features.conferences import with_conference_features
from bracketloom.features.feature_sets import (
    STATS_FEATURES,
    compared_features,
    rank_feature_names,
)
from bracketloom.features.rank_lists import filter_trusted_ranks
from bracketloom.features.ranks import summarize_ranks, with_summarized_ranks
from bracketloom.features.results import (
    compute_recent_form,
    unpivot_game_outcomes,
    summarize_results,
    with_summarized_results,
)
from bracketloom.features.seeds import best_seeds, with_best_seeds
from bracketloom.features.spine import (
    extract_team_references,
    tournament_teams,
    join_feature_block,
    with_season_trend,
)
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, TEAM_SEASON_KEYS, FeatureSettings
from bracketloom.sources import filesystem
from bracketloom.sources.archive import Archive
from bracketloom.sources.bucketed import MAX_BUCKETS, BucketSpec
from bracketloom.sources.fingerprints import (
    FingerprintLedger,
    Fingerprints,
    compute_fingerprints,
)
from bracketloom.sources.schemas import SourceError

logger = logging.getLogger(__name__)

Sources = Mapping[str, DataFrame]

# At roughly 100 source rows per team-season, each bucket's files total tens of megabytes.
SOURCE_ROWS_PER_BUCKET = 20_000_000
MIN_BUCKETS = 2


@dataclass(frozen=True)
class FeatureBlock:
    """Definition of a stored feature table with at most one row per season and team.

    Attributes:
        reads: Names of the source tables passed to ``build``.
        gives_fills: Whether fill values are computed from the table, so it covers all seasons, not just the feature set's.
        has_memory: Whether a season's rows also depend on source data from earlier seasons.
    """

    name: str
    reads: tuple[str, ...]
    build: Callable[[Sources, FeatureSettings], DataFrame]
    gives_fills: bool = False
    has_memory: bool = False

    def inputs(
        self, fingerprints: Fingerprints, settings: FeatureSettings
    ) -> dict[str, str]:
        """Return a digest of the input fingerprints for each season the table must cover."""
        block_fingerprints = sorted(
            (season, name, fingerprint)
            for (name, season), fingerprint in fingerprints.items()
            if name in self.reads
        )
        season_range = settings.combined_seasons()
        digests = {}
        for season, _, _ in block_fingerprints:
            if self.gives_fills or season_range.first <= season <= season_range.last:
                dependencies = [
                    entry
                    for entry in block_fingerprints
                    if entry[0] == season or (self.has_memory and entry[0] < season)
                ]
                digests[str(season)] = hashlib.sha256(
                    json.dumps(dependencies).encode()
                ).hexdigest()
        return digests


def _build_teams_block(sources: Sources, settings: FeatureSettings) -> DataFrame:
    return tournament_teams(sources, settings.combined_seasons(), include_entrants=True)


def _build_rates_block(sources: Sources, settings: FeatureSettings) -> DataFrame:
    return box_score_rates(sources["box_scores"])


def _build_results_block(sources: Sources, settings: FeatureSettings) -> DataFrame:
    games = sources["regular_games"]
    joined = summarize_results(games, settings).join(
        compute_recent_form(unpivot_game_outcomes(games), settings), TEAM_SEASON_KEYS
    )
    return joined.select(
        *TEAM_SEASON_KEYS, "close_win_perc", "win_perc_l10", "oppg", "pythag_wins"
    )


def _build_conferences_block(sources: Sources, settings: FeatureSettings) -> DataFrame:
    return with_conference_features(
        extract_team_references(sources["conf_games"]).distinct(),
        sources["conf_games"],
        settings,
    )


def _build_coaches_block(sources: Sources, settings: FeatureSettings) -> DataFrame:
    return get_first_spell_features(
        CoachSpells(sources["team_coaches"]).features(sources["tourney_games"])
    )


def _build_seeds_block(sources: Sources, settings: FeatureSettings) -> DataFrame:
    return best_seeds(sources["bracket_entries"], settings)


def _ranks(sources: Sources, settings: FeatureSettings) -> DataFrame:
    return summarize_ranks(sources["rankings"], settings)


FEATURE_BLOCKS = (
    FeatureBlock("teams", ("tourney_games", "bracket_entries"), _build_teams_block),
    FeatureBlock("rates", ("box_scores",), _build_rates_block),
    FeatureBlock("results", ("regular_games",), _build_results_block, gives_fills=True),
    FeatureBlock("conferences", ("conf_games",), _build_conferences_block),
    FeatureBlock(
        "coaches",
        ("team_coaches", "tourney_games"),
        _build_coaches_block,
        has_memory=True,
    ),
    FeatureBlock("seeds", ("bracket_entries",), _build_seeds_block),
    FeatureBlock("ranks", ("rankings",), _ranks, gives_fills=True),
)


def _choose_bucket_count(fingerprints: Fingerprints, current_buckets: int) -> int:
    """Keep the current bucket count unless the source row count requires more than twice as many buckets."""
    target_buckets = math.ceil(
        sum(row_count for row_count, *_ in fingerprints.values())
        / SOURCE_ROWS_PER_BUCKET
    )
    target_buckets = min(max(target_buckets, MIN_BUCKETS), MAX_BUCKETS)
    return target_buckets if target_buckets > 2 * current_buckets else current_buckets


@dataclass(frozen=True)
class StoreVersion:
    """A store snapshot: each table's bucket count and schema, plus its input digest and write ID per season."""

    number: int = 0
    settings: str = ""
    buckets: dict[str, int] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    inputs: dict[str, dict[str, str]] = field(default_factory=dict)
    writes: dict[str, dict[str, str]] = field(default_factory=dict)

    def state_of(self, name: str) -> tuple[int | None, dict[str, str] | None]:
        """Return the bucket count and input digests that determine a table's files."""
        return self.buckets.get(name), self.inputs.get(name)


class FeatureStore:
    """Versioned feature tables at ``<path>/<block>/<write>/part=<season>``, with manifests in ``<path>/versions``.

    A refresh writes new folders and then publishes one version file, so it is atomic across all tables even if
    interrupted. Earlier versions remain readable. Concurrent writers are not supported.

    Args:
        custom_blocks: Additional feature blocks, stored like the built-in ones, with nulls filled with 0. The store
            cannot detect code changes, so rename a block whenever its logic changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: FeatureSettings = DEFAULT_SETTINGS,
        custom_blocks: Sequence[FeatureBlock] = (),
    ):
        self._spark = spark
        self._path = filesystem.qualify_path(spark, path)
        self._own_blocks = custom_blocks
        self._blocks = (*FEATURE_BLOCKS, *custom_blocks)
        self._settings = replace(settings, one_row_per_team=True, include_entrants=True)
        self._described = json.dumps(asdict(self._settings), sort_keys=True)
        self._ledger = FingerprintLedger(spark, f"{self._path}/fingerprints")

    def version(self, number: int | None = None) -> StoreVersion:
        """Load a version by its 1-based number, defaulting to the latest. An empty store is at version 0."""
        version_json = filesystem.read_version(self._spark, self._path, number)
        version = (
            StoreVersion(**json.loads(version_json))
            if version_json
            else StoreVersion(settings=self._described)
        )
        if version.settings != self._described:
            raise SourceError(
                f"The features at {self._path} were stored under other settings: {version.settings}"
            )
        return version

    def refresh(
        self, sources: Archive | Sources, num_buckets: int | None = None
    ) -> StoreVersion:
        """Refresh the tables from ``sources``, rebuilding only the seasons whose inputs have changed.

        No version is published if nothing changed. ``num_buckets`` defaults to a count based on the source size.
        When the bucket count changes, the stored rows of unchanged seasons are rebucketed but not recomputed.
        """
        old_version, (source_dfs, fingerprints) = self.version(), self._fingerprinted(
            sources
        )
        num_buckets = num_buckets or _choose_bucket_count(
            fingerprints, old_version.buckets.get(FEATURE_BLOCKS[0].name, 0)
        )
        new_version = replace(deepcopy(old_version), number=old_version.number + 1)
        new_version.inputs.update(
            {
                block.name: block.inputs(fingerprints, self._settings)
                for block in self._blocks
            }
        )
        new_version.buckets.update({block.name: num_buckets for block in self._blocks})
        stale_blocks = [
            block
            for block in self._blocks
            if new_version.state_of(block.name) != old_version.state_of(block.name)
        ]
        if not stale_blocks:
            return old_version
        rebuild_tasks = [
            partial(self._rebuild, block, source_dfs, old_version, new_version)
            for block in stale_blocks
        ]
        for block, (schema, writes) in zip(
            stale_blocks, run_concurrently(self._spark, rebuild_tasks)
        ):
            new_version.schemas[block.name], new_version.writes[block.name] = (
                schema.jsonValue(),
                writes,
            )
        filesystem.publish_version(
            self._spark, self._path, new_version.number, json.dumps(asdict(new_version))
        )
        return new_version

    def table(self, name: str, version: StoreVersion) -> DataFrame:
        """Read one block's table at the given version."""
        if name not in version.schemas:
            raise SourceError(
                f"No features called {name} have been stored at {self._path}."
            )
        schema = StructType.fromJson(version.schemas[name])
        if not (
            folders := [
                f"{write_id}/part={season}"
                for season, write_id in version.writes[name].items()
            ]
        ):
            return create_small_df(self._spark, [], schema)
        return BucketSpec(TEAM_SEASON_KEYS, version.buckets[name]).read(
            self._spark, schema, f"{self._path}/{name}", folders
        )

    def features(self, number: int | None = None) -> DataFrame:
        """Return the combined feature set as of a version (the latest by default), without reading any source."""
        version = self.version(number)
        settings = self._settings
        # Use sort-merge joins: the tables are bucketed identically, so even small ones gain nothing from a broadcast.
        tables = {
            block.name: self.table(block.name, version).hint("merge")
            for block in self._blocks
        }
        teams = tables["teams"]
        custom_block_names = [block.name for block in self._own_blocks]
        for name in ("rates", "conferences", "coaches", *custom_block_names):
            teams = join_feature_block(teams, tables[name], settings)
        teams = with_summarized_results(
            with_best_seeds(teams, tables["seeds"], settings),
            tables["results"],
            settings,
        )
        teams = with_summarized_ranks(teams, tables["ranks"], tables["ranks"], settings)
        custom_features = [
            feature
            for name in custom_block_names
            for feature in compared_features(tables[name])
        ]
        features = [
            f"`{name}`"
            for name in (
                *STATS_FEATURES,
                *rank_feature_names(settings),
                *custom_features,
            )
        ]
        return with_season_trend(
            teams.select(*TEAM_SEASON_KEYS, *features), settings.combined_seasons()
        )

    def superseded_folders(self, min_version: int) -> list[str]:
        """List folders used only by versions before ``min_version``. They can be expired once those have no readers."""

        def get_version_folders(number: int) -> set[str]:
            writes = self.version(number).writes
            return {
                f"{name}/{write_id}/part={season}"
                for name in writes
                for season, write_id in writes[name].items()
            }

        min_version = min(min_version, self.version().number)
        unused_folders = set().union(
            *map(get_version_folders, range(1, min_version))
        ) - get_version_folders(min_version)
        return [
            f"{self._path}/{folder}" for folder in sorted(unused_folders)
        ] + self._ledger.superseded_folders()

    def _fingerprinted(
        self, sources: Archive | Sources
    ) -> tuple[Sources, Fingerprints]:
        """Return the source DataFrames that the blocks read, along with their fingerprints."""
        source_names = dict.fromkeys(
            name for block in self._blocks for name in block.reads
        )
        listings = (
            {name: sources.listing(name) for name in source_names}
            if isinstance(sources, Archive)
            else None
        )
        source_dfs = {name: sources[name] for name in source_names}
        source_dfs["rankings"] = filter_trusted_ranks(
            source_dfs["rankings"], self._settings
        )
        return source_dfs, (
            self._ledger.fingerprints(listings, source_dfs)
            if listings
            else compute_fingerprints(source_dfs)
        )

    def _rebuild(
        self,
        block: FeatureBlock,
        sources: Sources,
        old_version: StoreVersion,
        new_version: StoreVersion,
    ) -> tuple[StructType, dict[str, str]]:
        """Write a table's changed season partitions. Return its schema and the write ID of each non-empty season."""
        (old_buckets, old_digests), (new_buckets, new_digests) = old_version.state_of(
            block.name
        ), new_version.state_of(block.name)
        changed_seasons = [
            int(season)
            for season, digest in new_digests.items()
            if not old_digests or digest != old_digests.get(season)
        ]
        is_changed = F.col("season").isin(changed_seasons)
        source_filter = (
            F.col("season") <= max(changed_seasons)
            if block.has_memory and changed_seasons
            else is_changed
        )
        df = block.build(
            {name: sources[name].where(source_filter) for name in block.reads},
            self._settings,
        ).where(is_changed)

        old_writes = old_version.writes.get(block.name, {})
        reused_writes = {
            season: old_writes[season]
            for season in old_writes
            if old_digests[season] == new_digests.get(season)
        }
        if reused_writes and new_buckets != old_buckets:
            unchanged_df = self.table(block.name, old_version).where(
                F.col("season").isin(*map(int, reused_writes))
            )
            df = df.unionByName(unchanged_df)
            reused_writes = {}

        write_id = f"v{new_version.number}-{uuid.uuid4().hex}"
        output_dir = f"{self._path}/{block.name}/{write_id}"
        BucketSpec(TEAM_SEASON_KEYS, new_buckets).write_folders(
            df.withColumn("part", F.col("season")), output_dir, "part"
        )
        logger.info("Built %s for the seasons %s", block.name, changed_seasons)
        partition_dirs = filesystem.list_folder(self._spark, output_dir)
        return df.schema, reused_writes | {
            season: write_id
            for season in new_digests
            if f"part={season}" in partition_dirs
        }
