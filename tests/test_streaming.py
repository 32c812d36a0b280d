"""Tests that streaming jobs match their SQL definitions regardless of arrival order, batching and restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bracketloom.jobs import JOBS
from bracketloom.settings import TEAM_SEASON_KEYS
from bracketloom.sources import filesystem
from bracketloom.sources.schemas import SourceError
from bracketloom.sources.season_table import SeasonTable
from bracketloom.streaming import files
from bracketloom.streaming.results import RECENT_FORM
from bracketloom.streaming.runner import FILES_PER_BATCH_SETTING
from tests.archives import make_arrow_table, make_game, rank, write_archive
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_matches_sql_definition, collect_as_dict
from tests.plan_checks import get_physical_plan

STREAMED_TABLES = {
    "stream_season_totals": "box_scores",
    "stream_recent_form": "regular_games",
    "stream_game_upsert": "regular_games",
    "stream_latest_ranks": "rankings",
    "stream_weekly_consensus": "rankings",
}


class StreamingArchive:
    """An archive of edge-case rows in which one table arrives as three files, out of event-time order."""

    def __init__(self, folder: Path, streamed_table: str):
        self.folder = str(folder)
        self._streamed = streamed_table
        self._table_dir = folder / f"{streamed_table}.parquet"
        self._table_dir.mkdir(parents=True)
        tables = make_edge_case_tables()
        self._rows = tables.pop(streamed_table)
        for name, rows in tables.items():
            pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")

    def deliver(self, *parts: int) -> None:
        for part in parts:
            pq.write_table(
                make_arrow_table(self._streamed, self._rows[part::3]),
                self._table_dir / f"{part}.parquet",
            )


def inject_failure_after(monkeypatch, target, func_name: str) -> None:
    """Patch a function to raise after it runs, failing the stream before the batch is committed to the checkpoint."""
    original_func = getattr(target, func_name)

    def call_then_fail(*args, **kwargs):
        original_func(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target, func_name, call_then_fail)


@pytest.fixture(autouse=True)
def one_file_per_batch(configure):
    configure({FILES_PER_BATCH_SETTING: 1})


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_game_upsert", "regular_games"),
        ("stream_labelled_matchups", "tourney_games"),
        ("stream_game_files", "source_files"),
    ],
)
def test_rejects_output_with_missing_or_mismatched_checkpoint(
    spark, tmp_path, name, table
):
    archive = StreamingArchive(tmp_path / "in", table)
    archive.deliver(0)
    JOBS[name](spark, archive.folder, str(tmp_path / "out"))
    archive.deliver(1)
    no_checkpoint_output = shutil.copytree(
        tmp_path / "out", tmp_path / "lost", ignore=shutil.ignore_patterns("progress")
    )
    mismatched_output = shutil.copytree(tmp_path / "out", tmp_path / "foreign")
    filesystem.write_text(
        spark,
        str(next(mismatched_output.glob("*/progress/stream_id"))),
        "another stream",
    )
    for output_dir in (no_checkpoint_output, no_checkpoint_output, mismatched_output):
        with pytest.raises(SourceError, match="lost its progress"):
            JOBS[name](spark, archive.folder, str(output_dir))


def test_rejects_checkpoint_older_than_table(spark, tmp_path):
    archive = StreamingArchive(tmp_path / "in", "regular_games")
    archive.deliver(0, 1)
    JOBS["stream_game_upsert"](spark, archive.folder, str(tmp_path / "out"))
    stale_checkpoint_output = shutil.copytree(
        tmp_path / "out",
        tmp_path / "rewound",
        ignore=shutil.ignore_patterns("1", ".1.crc"),
    )
    with pytest.raises(SourceError, match="lost its progress"):
        JOBS["stream_game_upsert"](spark, archive.folder, str(stale_checkpoint_output))


def test_batch_publishes_only_changed_team_seasons(spark, tmp_path):
    source_dir = tmp_path / "in/regular_games.parquet"
    source_dir.mkdir(parents=True)
    initial_games = [make_game(1, 2, day) for day in range(10, 20)] + [make_game(8, 9)]
    for part, games in enumerate([initial_games, [make_game(3, 1, day=5, row_id=99)]]):
        pq.write_table(
            make_arrow_table("regular_games", games), source_dir / f"{part}.parquet"
        )
        JOBS["stream_recent_form"](spark, str(tmp_path / "in"), str(tmp_path / "out"))
    changed_df = RECENT_FORM.open(spark, str(tmp_path / "out")).changed_since(
        1, TEAM_SEASON_KEYS
    )
    assert collect_as_dict(changed_df, "team_id", "wins_l10") == {1: 10, 3: 1}


def test_labelled_matchups_are_appended_exactly_once(spark, tmp_path):
    name = "stream_labelled_matchups"
    archive = StreamingArchive(tmp_path / "in", "tourney_games")
    output_dir = tmp_path / "out"
    archive.deliver(1, 2)
    JOBS[name](spark, archive.folder, str(output_dir))
    # Delete the last batch's commit log entry to simulate a crash between the write and the commit.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "labelled_matchups/progress/commits" / commit_file).unlink()
    archive.deliver(0)
    assert_matches_sql_definition(
        JOBS[name](spark, archive.folder, str(output_dir)), name, archive.folder
    )


def test_each_source_file_is_loaded_exactly_once(spark, tmp_path, monkeypatch):
    archive = StreamingArchive(tmp_path / "in", "source_files")
    output_dir = str(tmp_path / "out")
    archive.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_failure_after(patch, files, "write_by_season")
        files.stream_game_files(spark, archive.folder, output_dir)
    archive.deliver(0, 2)
    load_log_df = files.stream_game_files(spark, archive.folder, output_dir)
    assert_matches_sql_definition(load_log_df, "stream_game_files", archive.folder)

    def count_rows_per_file(table: str, condition: str) -> dict:
        df = spark.read.parquet(f"{output_dir}/game_files/{table}").where(condition)
        return collect_as_dict(df.groupBy("file_id").count(), "file_id", "count")

    assert count_rows_per_file("games", "true") == collect_as_dict(
        load_log_df.where("n_loaded > 0"), "file_id", "n_loaded"
    )
    quarantined_counts = count_rows_per_file("quarantine", "raw_line IS NOT NULL")
    assert quarantined_counts == collect_as_dict(
        load_log_df.where("n_rejected > 0"), "file_id", "n_rejected"
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_season_totals", "box_scores"),
        ("stream_labelled_matchups", "tourney_games"),
        ("stream_game_files", "source_files"),
    ],
)
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, name, table):
    assert JOBS[name](spark, StreamingArchive(tmp_path, table).folder).isEmpty()


def test_rankings_batch_is_aggregated_only_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    def merge_spy(table, changes_df, *args):
        batches.append(
            (get_physical_plan(changes_df), changes_df.rdd.getNumPartitions())
        )
        original_merge(table, changes_df, *args)

    batches, original_merge = [], SeasonTable.merge
    monkeypatch.setattr(SeasonTable, "merge", merge_spy)
    monkeypatch.setattr("bracketloom.session.ROWS_PER_TASK", 10)
    rankings = [
        rank("AP", team_id, team_id + day, day)
        for team_id in range(50)
        for day in range(4)
    ]
    folder = write_archive(tmp_path, rankings=rankings)
    assert_matches_sql_definition(
        JOBS["stream_latest_ranks"](spark, folder), "stream_latest_ranks", folder
    )
    ((plan, n_partitions),) = batches
    assert (
        n_partitions == 20
        and plan.count("Exchange") == 1
        and "Aggregate" not in plan.split("Exchange")[1]
    )
