"""Tests for CSV round trips, stage folders, the season table and the shared working folder."""

from __future__ import annotations

from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bracketloom.jobs import JOBS
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.sources import filesystem
from bracketloom.sources.archive import Archive
from bracketloom.sources.csv_tables import save_csv
from bracketloom.sources.deliveries import MAX_FOLDERS, DeliveryTree
from bracketloom.sources.parquet_tables import save_by_season
from bracketloom.sources.schemas import SEASON_TABLES, SourceError
from bracketloom.sources.season_table import SeasonTable
from bracketloom.sources.stage import StageFolder
from bracketloom.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.plan_checks import get_physical_plan


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    ids = [2**63 - 1, -(2**63), None, 0, 1, 2]
    numbers = [inf, -inf, nan, None, 0.1 + 0.2, 5e-324]
    texts = ["", None, " a ", '",\\', "#", "é"]
    df = create_small_df(
        spark, zip(ids, numbers, texts), "id bigint, number double, text string"
    )
    assert_same_rows(save_csv(df, str(tmp_path / "table")), df)


@pytest.mark.parametrize("save", [save_csv, save_by_season])
def test_save_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path, save):
    for season in (2020, 2021):
        saved = save(
            create_small_df(spark, [(season, 7)], "season int, team int"), str(tmp_path)
        )
    assert collect_sorted_tuples(saved) == [(2021, 7)]
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(AnalysisException, match="already exists"):
            save(create_small_df(spark, [], "season int, team int"), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize(
    "foreign", ["notes.txt", "part-99999.parquet", "season=2020/notes.txt"]
)
def test_save_preserves_unrelated_file_anywhere_in_output(spark, tmp_path, foreign):
    df = create_small_df(spark, [(2020, 7)], "season int, team int")
    save_by_season(df, str(tmp_path))
    (tmp_path / foreign).touch()
    with pytest.raises(AnalysisException, match="already exists"):
        save_by_season(df, str(tmp_path))
    assert (tmp_path / foreign).exists()


def test_save_does_not_overwrite_table_from_another_application(spark, tmp_path):
    spark.range(3).write.parquet(path := str(tmp_path / "theirs"))
    with pytest.raises(AnalysisException, match="already exists"):
        save_csv(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3


def test_save_overwrites_large_partial_output_unless_it_contains_unrelated_file(
    spark, tmp_path
):
    def write_partial_output(folder: Path, *unrelated_files: str) -> str:
        with pytest.raises(InterruptedError), filesystem.own_output(spark, str(folder)):
            folder.mkdir()
            for name in (*unrelated_files, *(f"part-{i}" for i in range(2000))):
                (folder / name).touch()
            raise InterruptedError
        return str(folder)

    assert (
        save_csv(spark.range(3), write_partial_output(tmp_path / "ours")).count() == 3
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_csv(
            spark.range(3), write_partial_output(tmp_path / "shared", "my_notes.txt")
        )
    assert (tmp_path / "shared/my_notes.txt").exists()


def test_stage_folder_round_trips_exported_tables(spark, awkward_dir, tmp_path):
    archive = Archive(spark, awkward_dir)
    stage = StageFolder(spark, str(tmp_path), 2, multi_line=True)
    stage.export(archive, SEASON_TABLES)
    for name in SEASON_TABLES:
        assert_same_rows(stage[name], archive[name])
    with pytest.raises(AnalysisException, match="already exists"):
        stage.export(archive, ["rankings"])


def test_archive_reports_missing_tables_and_columns(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    with pytest.raises(SourceError, match="rankings is missing"):
        archive.stream("rankings", files_per_batch=1)
    spark.range(1).toDF("team_id").write.parquet(str(tmp_path / "teams.parquet"))
    with pytest.raises(SourceError, match=r"lacks the columns team_name\.$"):
        archive["teams"]
    spark.range(1).toDF("season").write.parquet(str(tmp_path / "box_scores.parquet"))
    for job in ("season_rates", "stream_season_totals"):
        with pytest.raises(
            SourceError, match="box_scores .* lacks the columns .*w_score"
        ):
            JOBS[job](spark, str(tmp_path))


class TestStageFolder:
    @pytest.fixture
    def folder(self, tmp_path):
        (tmp_path / "stage_1").mkdir()
        entries = "\N{BOM}TeamID,Remark,Seed,Season\r\n7,x,W01,2020\r\n"
        (tmp_path / "stage_1/bracket_entries.csv").write_bytes(entries.encode())
        (tmp_path / "coaches.csv").write_text(
            "Season,TeamID,CoachName\n2020,7,bo\n2020,7,ada\n"
        )
        return tmp_path

    def test_reports_all_missing_tables_and_columns(self, spark, folder):
        message = (
            r"(?s)rankings is missing.*bracket_entries .* lacks the columns league_id"
        )
        with pytest.raises(SourceError, match=message):
            StageFolder(spark, str(folder), 1).require(["rankings", "bracket_entries"])

    @pytest.mark.parametrize("multi_line", [False, True])
    def test_resolves_single_league_columns_by_header(self, spark, folder, multi_line):
        paths = {"team_coaches": str(folder / "coaches.csv")}
        stage = StageFolder(
            spark, str(folder), 1, paths, single_league=True, multi_line=multi_line
        )
        assert collect_sorted_tuples(stage["bracket_entries"]) == [(2020, 1, "W01", 7)]
        assert [
            name
            for _, name in collect_sorted_tuples(
                stage["team_coaches"], "row_id", "coach_name"
            )
        ] == ["bo", "ada"]

    def test_fails_on_malformed_value(self, spark, folder):
        (folder / "stage_1/teams.csv").write_text("TeamID,TeamName\n7O,Lakeside\n")
        with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
            StageFolder(spark, str(folder), 1)["teams"].collect()


def test_delivery_tree_round_trip_preserves_file_contents(spark, awkward_dir, tmp_path):
    files = Archive(spark, awkward_dir)["source_files"]
    tree = DeliveryTree(spark, str(tmp_path / "root" / "tree"))
    tree.lay_out(files)
    assert_same_rows(tree.files().drop("path"), files)
    assert (
        len(list(tmp_path.glob("root/tree/*/*/")))
        == files.select("folder", "stage").distinct().count()
    )
    assert not list(tmp_path.glob("root/tree/*/*/*/"))
    assert [path.name for path in (tmp_path / "root").iterdir()] == ["tree"]


def test_delivery_tree_limits_folder_count_with_many_sources(spark, tmp_path):
    folder_expr = "concat('desk ', id DIV 2) AS folder"
    stage_expr = "int(id % 2) AS stage"
    content_expr = "binary(string(id)) AS content"
    files = spark.range(600).selectExpr(
        "id AS file_id",
        folder_expr,
        stage_expr,
        "'teams.csv' AS file_name",
        content_expr,
    )
    tree = DeliveryTree(spark, str(tmp_path / "tree"))
    tree.lay_out(files)
    assert len(list(tmp_path.glob("tree/*/"))) <= MAX_FOLDERS < 300
    assert_same_rows(tree.files(), files)
    assert_same_rows(tree.files("desk 7"), files.where("folder = 'desk 7'"))


class TestSeasonTable:
    KEY = ["season", "team"]
    STORED = [(2020, 1, 5), (2021, 1, 6), (2021, 2, 7)]

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_small_df(
            spark, values, "season int, team int, points bigint"
        )

    @pytest.fixture
    def table(self, spark, tmp_path, rows):
        table = SeasonTable(spark, str(tmp_path), self.add_up)
        table.merge(rows(*self.STORED))
        return table

    def add_up(self, df):
        return df.groupBy(*self.KEY).agg(F.sum("points").alias("points"))

    def test_single_row_merge_into_large_season_writes_one_row(
        self, spark, table, rows
    ):
        table.merge(
            spark.range(10, 50_000).selectExpr(
                "2021 AS season", "int(id) AS team", "id AS points"
            )
        )
        before = table.read()
        table.merge(rows((2021, 2, 8)))
        new_files = set(table.read().inputFiles()) - set(before.inputFiles())
        assert spark.read.parquet(*new_files).count() == 1
        assert collect_sorted_tuples(table.read().where("team < 10")) == [
            (2020, 1, 5),
            (2021, 1, 6),
            (2021, 2, 15),
        ]
        assert collect_sorted_tuples(before.where("team < 10")) == self.STORED
        assert collect_sorted_tuples(table.changed_since(2, self.KEY)) == [
            (2021, 2, 15)
        ]

    def test_compaction_rewrites_only_fragmented_seasons(self, table, rows):
        table.merge(rows((2021, 2, 8), (2022, 3, 9)))
        before = table.read()
        table.compact()
        assert (
            collect_sorted_tuples(table.read())
            == collect_sorted_tuples(before)
            == [(2020, 1, 5), (2021, 1, 6), (2021, 2, 15), (2022, 3, 9)]
        )
        assert "Exchange" not in get_physical_plan(table.read())
        unchanged_files = set(before.inputFiles()) & set(table.read().inputFiles())
        assert {Path(file).parent.name for file in unchanged_files} == {
            "season=2020",
            "season=2022",
        }
        assert [Path(folder).name for folder in table.superseded_folders()] == [
            "season=2021"
        ] * 2

    def test_failure_before_commit_leaves_table_unchanged(
        self, table, rows, monkeypatch
    ):
        def raise_interrupted(*_):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "publish_text", raise_interrupted)
            table.merge(rows((2020, 1, 10), (2021, 1, 10)), feed="games")
        assert collect_sorted_tuples(table.read()) == self.STORED
        table.merge(rows((2020, 1, 10), (2021, 1, 10)), feed="games")
        assert collect_sorted_tuples(table.read()) == [
            (2020, 1, 15),
            (2021, 1, 16),
            (2021, 2, 7),
        ]

    def test_merge_is_idempotent_per_feed_batch(self, table, rows):
        for batch in (0, 0, 1, 0, 1):
            table.merge(rows((2020, 1, 10)), feed="games", batch=batch)
            table.compact()
        assert collect_sorted_tuples(table.read())[0] == (2020, 1, 25)

    def test_commit_fails_on_concurrent_write_conflict(
        self, spark, tmp_path, table, rows
    ):
        def aggregate_with_concurrent_write(df):
            table.merge(rows((2020, 1, 90)))
            return self.add_up(df)

        table.merge(rows((2020, 1, 4)))
        with pytest.raises(FileExistsError):
            SeasonTable(spark, str(tmp_path), aggregate_with_concurrent_write).compact()
        assert collect_sorted_tuples(table.read())[0] == (2020, 1, 99)

    def test_read_fails_before_first_commit(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            SeasonTable(spark, str(tmp_path / "nothing"), self.add_up).read()


def test_intermediate_tables_are_written_to_configured_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_cluster_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        assert run_concurrently(
            spark, [lambda: context.getLocalProperty("owner"), spark.range(4).count]
        ) == ["nightly", 4]
    finally:
        context.setLocalProperty("owner", None)
