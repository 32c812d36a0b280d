"""Test that every job with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import DataFrame

from bracketloom.definitions import list_defined_jobs
from bracketloom.jobs import JOBS
from bracketloom.session import run_concurrently
from tests.archives import write_archive
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_matches_sql_definition
from tests.plan_checks import find_unscalable_steps

# These SQL definitions derive feature names from the input rows, so empty input is tested separately.
SQL_REQUIRES_NONEMPTY_INPUT = {"feature_label_correlation", "feature_redundancy"}


@pytest.mark.parametrize("name", list_defined_jobs())
def test_job_matches_sql_on_sample_edge_case_and_empty_archives(
    spark, sample_dir, awkward_dir, empty_dir, written, name
):
    def run_and_validate(archive_dir: str) -> DataFrame:
        result_df = JOBS[name](spark, archive_dir)
        try:
            assert_matches_sql_definition(result_df, name, archive_dir)
        except AssertionError as exc:
            raise AssertionError(f"{name} is wrong on {archive_dir}") from exc
        return result_df

    archive_dirs = (
        [sample_dir, awkward_dir]
        if name in SQL_REQUIRES_NONEMPTY_INPUT
        else [sample_dir, awkward_dir, empty_dir]
    )
    result_dfs = run_concurrently(
        spark, [partial(run_and_validate, archive_dir) for archive_dir in archive_dirs]
    )
    assert [
        step for df in written + result_dfs for step in find_unscalable_steps(df)
    ] == []


@pytest.mark.parametrize(
    "name",
    [
        "full_build_run",
        "model_input",
        "corrected_features",
        "baseline_log_loss",
        "feature_redundancy",
    ],
)
def test_job_matches_sql_with_only_tournament_results(spark, tmp_path, name):
    archive_dir = write_archive(
        tmp_path, tourney_games=make_edge_case_tables()["tourney_games"]
    )
    assert_matches_sql_definition(JOBS[name](spark, archive_dir), name, archive_dir)
