"""Tests for fuzzy name matching by edit distance. All names are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from bracketloom.analysis.spellings import fuzzy_match_teams, team_name_matching
from bracketloom.cli import main
from bracketloom.operators.edit_distance import candidate_matches, edit_distance_join
from bracketloom.session import create_small_df
from tests.comparing import collect_sorted_tuples
from tests.plan_checks import find_unscalable_steps


def reference_edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def texts(spark, values):
    return create_small_df(spark, zip(values), "text string")


@pytest.mark.parametrize(("edits", "comparisons"), [(2, 0), (2, 32), (0, 0), (3, 2)])
def test_edit_distance_join_matches_brute_force(spark, edits, comparisons):
    rng = Random(edits)
    queries, names = (
        {"".join(rng.choices("aaab😀", k=rng.randrange(11))) for _ in range(250)}
        for _ in range(2)
    )
    pairs = sorted(
        (query, name, reference_edit_distance(query, name))
        for query in queries
        for name in names
    )
    matches_df = edit_distance_join(
        texts(spark, [*queries, *queries, None]),
        texts(spark, [*names, None]),
        edits,
        comparisons,
    )
    assert collect_sorted_tuples(matches_df) == [
        pair for pair in pairs if pair[2] <= edits
    ] and not find_unscalable_steps(matches_df)


def test_candidate_matches_prunes_pairs_despite_long_common_prefix(spark):
    rng = Random(0)
    names = {
        f"state university of {''.join(rng.choices('abcdefghijklmnopqrstuvwxyz', k=7))}"
        for _ in range(3000)
    }
    candidates_df = candidate_matches(
        texts(spark, names), texts(spark, names), edits=2, comparisons=32
    ).distinct()
    assert (
        candidates_df.where("query = name").count() == len(names)
        and candidates_df.count() < len(names) ** 2 / 30
    )


def test_teams_are_ranked_by_min_edit_distance_then_id(spark):
    team_rows = [(team_id, "Lakes") for team_id in range(10, 500)] + [
        (499, " LAKE"),
        (3, "lakers"),
        (2, None),
        (1, " "),
    ]
    spellings_df = create_small_df(
        spark, zip(["Lake ", "läkers", "hills", " ", None]), "spelling string"
    )
    matches_df = fuzzy_match_teams(
        spellings_df,
        create_small_df(spark, team_rows, "team_id long, team_name string"),
    )
    assert collect_sorted_tuples(matches_df) == [
        *[("Lake ", 1, 499, 0), ("Lake ", 2, 10, 1), ("Lake ", 3, 11, 1)],
        ("hills", 0, None, None),
        *[("läkers", 1, 3, 1), ("läkers", 2, 10, 2), ("läkers", 3, 11, 2)],
    ]


def test_reads_non_utf8_encodings_and_quarantines_invalid_records(
    spark, awkward_dir, tmp_path
):
    result_df = team_name_matching(spark, awkward_dir, str(tmp_path))
    assert ("��€€€", 9, 1, 5, 0) in collect_sorted_tuples(result_df)
    quarantine_df = spark.read.parquet(
        str(tmp_path / "names/team_spellings_quarantine")
    )
    assert collect_sorted_tuples(quarantine_df, "reason", "raw_line") == [
        ("bad_number", "x,ada"),
        ("missing_column", None),
    ]


def test_teams_command_looks_up_given_names(spark, awkward_dir, capsys):
    assert main(["teams", awkward_dir, "--names", 'elan, "the" a']) == 0
    assert '|elan,"the"a|1|7|1|' in capsys.readouterr().out.replace(" ", "")
