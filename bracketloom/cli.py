"""Command-line interface: ``python -m bracketloom <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from bracketloom.analysis.register import find_teams
from bracketloom.analysis.spellings import find_teams_by_name
from bracketloom.ingest.catalog import Catalog
from bracketloom.jobs import JOB_GROUPS, JOBS, get_job_summary
from bracketloom.matchups.games import filter_by_teams, team_id_columns
from bracketloom.models.classifier import DEFAULT_BOOSTING, Boosting
from bracketloom.models.forecast import SCORED_SEASONS, score_with_saved_model
from bracketloom.models.team_chances import lookup_team_chances
from bracketloom.plans.feature_files import configured_feature_build
from bracketloom.plans.full_build import build_stage
from bracketloom.plans.store_refresh import refresh_store
from bracketloom.session import build_session
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    FINAL_STAGE,
    PREDICTION_SEASON,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.archive import read_table
from bracketloom.sources.csv_tables import csv_reader
from bracketloom.sources.deliveries import read_folder_files
from bracketloom.sources.schemas import SEASON_TABLES, SourceError
from bracketloom.sources.stage import StageFolder
from bracketloom.sources.workspace import resolve_output_folder

_BOOLEAN_SETTINGS = [
    setting.name for setting in fields(FeatureSettings) if setting.default is False
]


class UsageError(Exception):
    """Raised when options conflict with each other or are not supported by the selected job."""


def _named_path(text: str) -> tuple[str, str]:
    name, separator, path = text.partition("=")
    if not separator or name not in (*SEASON_TABLES, "teams"):
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(SEASON_TABLES)} or teams"
        )
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    display_parser = argparse.ArgumentParser(add_help=False)
    display_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[display_parser])
    output_parser.add_argument(
        "--output-dir", help="where outputs are written, in place of earlier ones"
    )

    settings_parser = argparse.ArgumentParser(add_help=False)
    feature_options = settings_parser.add_argument_group(
        "feature choices; one that is left out keeps each feature set's default"
    )
    feature_options.add_argument("--first-season", type=int)
    feature_options.add_argument("--last-season", type=int)
    feature_options.add_argument(
        "--systems",
        nargs="+",
        metavar="NAME",
        help="the ranking systems that feed the rank features",
    )
    feature_options.add_argument("--major-conferences", nargs="*", metavar="CODE")
    feature_flags = settings_parser.add_argument_group(
        "feature switches, described in FeatureSettings"
    )
    for name in _BOOLEAN_SETTINGS:
        feature_flags.add_argument(f"--{name.replace('_', '-')}", action="store_true")

    stage_parser = argparse.ArgumentParser(add_help=False)
    stage_parser.add_argument("data_dir", help="the folder that holds stage_<n>")
    stage_parser.add_argument("--stage", type=int, default=FINAL_STAGE)
    stage_parser.add_argument(
        "--source", type=_named_path, action="append", default=[], metavar="TABLE=PATH"
    )
    stage_parser.add_argument(
        "--single-league",
        action="store_true",
        help="the files need no league ids or row ids",
    )
    stage_parser.add_argument(
        "--multi-line", action="store_true", help="quoted text may hold line breaks"
    )

    parser = argparse.ArgumentParser(prog="bracketloom")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")

    run_parser = subparsers.add_parser(
        "run",
        parents=[output_parser, settings_parser],
        help="run one job on a Parquet archive",
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--season", type=int, help="the season to predict or to hold out"
    )
    run_parser.add_argument("--stage", type=int)
    run_parser.add_argument(
        "--saved-table",
        help="an all_features table for a model job to read instead of building it",
    )
    run_parser.add_argument(
        "--store-dir",
        help="a feature store from which model_input or prediction_input takes features",
    )
    run_parser.add_argument(
        "--trees", type=int, help="how many trees a model job grows"
    )
    run_parser.add_argument("--depth", type=int, help="the depth of those trees")
    run_parser.add_argument(
        "--tuned",
        metavar="PATH",
        help="the learner's settings as win_model_tuning saved them",
    )
    run_parser.add_argument(
        "--team",
        type=int,
        action="append",
        help="keep only this team's rows; may be repeated",
    )
    run_parser.add_argument(
        "--save-to",
        metavar="PATH",
        help="write the result to a new Parquet table instead of printing",
    )
    run_parser.set_defaults(action=_run)

    build_parser = subparsers.add_parser(
        "build",
        parents=[stage_parser, output_parser, settings_parser],
        help="run the main build on CSV sources",
    )
    build_parser.add_argument(
        "--season", type=int, default=PREDICTION_SEASON, help="the season to predict"
    )
    build_parser.set_defaults(action=_build)

    features_parser = subparsers.add_parser(
        "features",
        parents=[output_parser, settings_parser],
        help="save both feature files of an archive",
    )
    features_parser.add_argument("data_dir")
    features_parser.set_defaults(action=_features)

    store_parser = subparsers.add_parser(
        "store",
        parents=[display_parser, settings_parser],
        help="bring a feature store up to date",
    )
    store_parser.add_argument("data_dir")
    store_parser.add_argument(
        "store_dir", help="the store's folder; the values that change in it are printed"
    )
    store_parser.add_argument(
        "--buckets",
        type=int,
        help="how many buckets its tables get; by default it follows their size",
    )
    store_parser.set_defaults(action=_store)

    score_parser = subparsers.add_parser(
        "score",
        parents=[output_parser, settings_parser],
        help="score an archive's games with a saved model",
    )
    score_parser.add_argument(
        "model", help="the folder of any saved model: plain, calibrated or gap-filling"
    )
    score_parser.add_argument("data_dir")
    score_parser.add_argument(
        "--played-since", type=int, default=SCORED_SEASONS.first, metavar="SEASON"
    )
    score_parser.add_argument(
        "--season",
        type=int,
        default=SCORED_SEASONS.last,
        help="the season of the possible games",
    )
    score_parser.set_defaults(action=_score)

    teams_parser = subparsers.add_parser(
        "teams",
        parents=[display_parser],
        help="look ids or names up in an archive's register",
    )
    teams_parser.add_argument("data_dir")
    teams_parser.set_defaults(action=_teams)
    chances_parser = subparsers.add_parser(
        "chances",
        parents=[display_parser],
        help="look teams up in the stored, scored matchups",
    )
    chances_parser.add_argument(
        "table", help="the team_chances table of team_prediction_lookup"
    )
    chances_parser.set_defaults(action=_chances)
    for subparser in (chances_parser, teams_parser):
        lookup_group = subparser.add_mutually_exclusive_group(required=True)
        lookup_group.add_argument("--ids", type=int, nargs="+", metavar="ID")
        lookup_group.add_argument(
            "--ids-from",
            metavar="PATH",
            help="a CSV table with team ids, such as a matchup file",
        )
    lookup_group.add_argument(
        "--names",
        nargs="+",
        metavar="NAME",
        help="find the teams whose names are nearest to these",
    )

    import_parser = subparsers.add_parser(
        "import",
        parents=[stage_parser],
        help="turn CSV sources into a new Parquet archive",
    )
    import_parser.add_argument("archive_dir")
    import_parser.set_defaults(action=_import)

    catalog_parser = subparsers.add_parser(
        "catalog",
        parents=[output_parser],
        help="report which files of a folder open as tables",
    )
    catalog_parser.add_argument("folder")
    catalog_parser.add_argument(
        "--columns",
        action="store_true",
        help="print each column's inferred type instead",
    )
    catalog_parser.set_defaults(action=_catalog)
    return parser


def _settings(options: argparse.Namespace) -> FeatureSettings:
    base_settings = FeatureSettings(
        **{name: getattr(options, name) for name in _BOOLEAN_SETTINGS}
    )
    try:
        return base_settings.choosing(
            options.first_season,
            options.last_season,
            options.systems,
            options.major_conferences,
        )
    except ValueError as error:
        raise UsageError(error) from error


def _resolve_boosting_params(
    spark: SparkSession, options: argparse.Namespace
) -> Boosting | None:
    overrides = {
        name: value
        for name in ("trees", "depth")
        if (value := getattr(options, name)) is not None
    }
    if not overrides and not options.tuned:
        return None
    return replace(
        Boosting.load(spark, options.tuned) if options.tuned else DEFAULT_BOOSTING,
        **overrides,
    )


def _source_layout_options(options: argparse.Namespace) -> dict:
    return {
        "paths": dict(options.source),
        "single_league": options.single_league,
        "multi_line": options.multi_line,
    }


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.show, truncate=False)


def _list() -> None:
    for title, jobs in JOB_GROUPS.items():
        print(f"{title}:")
        for job in jobs:
            print(f"  {job.__name__:28}{get_job_summary(job)}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    settings = _settings(options)
    job_kwargs = {
        name: getattr(options, name)
        for name in ("output_dir", "season", "stage", "saved_table", "store_dir")
    }
    job_kwargs["settings"] = None if settings == DEFAULT_SETTINGS else settings
    job_kwargs["boosting"] = _resolve_boosting_params(spark, options)
    job_kwargs = {
        name: value for name, value in job_kwargs.items() if value is not None
    }
    unsupported_args = sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    )
    if unsupported_args:
        raise UsageError(f"{options.job} takes no {' or '.join(unsupported_args)}.")
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.team:
        if not team_id_columns(result_df):
            raise UsageError(f"The result of {options.job} names no teams.")
        result_df = filter_by_teams(result_df, *options.team)
    if options.save_to:
        result_df.write.parquet(options.save_to, mode="errorifexists")
    else:
        _show(result_df, options)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    args = (
        options.data_dir,
        options.stage,
        options.season,
        options.output_dir,
        _settings(options),
    )
    report_df = build_stage(spark, *args, **_source_layout_options(options))
    _show(report_df.orderBy(report_df["season"].desc(), "output_name"), options)


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(
        configured_feature_build(
            spark, options.data_dir, options.output_dir, _settings(options)
        ),
        options,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    seasons = Seasons(options.played_since, options.season)
    args = (
        options.model,
        options.data_dir,
        options.output_dir,
        seasons,
        _settings(options),
    )
    _show(score_with_saved_model(spark, *args), options)


def _store(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(
        refresh_store(
            spark,
            options.data_dir,
            options.store_dir,
            _settings(options),
            options.buckets,
        ),
        options,
    )


def _get_requested_ids(
    spark: SparkSession, options: argparse.Namespace
) -> list[int] | DataFrame:
    return options.ids or csv_reader(spark).csv(options.ids_from)


def _teams(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.names:
        teams_df = find_teams_by_name(spark, options.data_dir, options.names).orderBy(
            "spelling", "position"
        )
    else:
        teams_df = find_teams(
            read_table(spark, options.data_dir, "teams"),
            _get_requested_ids(spark, options),
        ).orderBy("team_id")
    _show(teams_df, options)


def _chances(spark: SparkSession, options: argparse.Namespace) -> None:
    chances_df = lookup_team_chances(
        spark, options.table, _get_requested_ids(spark, options)
    )
    _show(
        chances_df.orderBy("team_id", chances_df["season"].desc(), "win_probability"),
        options,
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    stage = StageFolder(
        spark, options.data_dir, options.stage, **_source_layout_options(options)
    )
    stage.to_archive(
        options.archive_dir,
        [*SEASON_TABLES, *(["teams"] if stage.has("teams") else [])],
    )


def _catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    catalog = Catalog.build(
        read_folder_files(spark, options.folder),
        resolve_output_folder(spark, options.output_dir),
    )
    if options.columns:
        file_columns_df = catalog.entries.select("file_id", "file_name").join(
            catalog.columns, "file_id"
        )
        report_df = file_columns_df.drop("file_id", "fitting_types").orderBy(
            "file_name", "position"
        )
    else:
        report_df = catalog.entries.select(
            "file_name", "status", "n_columns", "n_rows"
        ).orderBy("status", "file_name")
    _show(report_df, options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list()
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("bracketloom").setLevel(logging.INFO)
    try:
        options.action(build_session(), options)
    except (SourceError, UsageError) as error:
        print(error, file=sys.stderr)
        return 2
    return 0
