"""Tests for column type inference, using synthetic files with edge-case values."""

from __future__ import annotations

import csv
import math
from random import Random

import pytest

from bracketloom.cli import main
from bracketloom.ingest.catalog import Catalog, source_column_types
from bracketloom.ingest.column_types import (
    data_lines,
    infer_columns,
    find_type_conflicts,
)
from bracketloom.ingest.drift import detect_schema_drift
from bracketloom.ingest.formats import LINES_PER_CHUNK
from bracketloom.session import create_small_df
from tests.comparing import collect_sorted_tuples
from tests.plan_checks import max_partition_fraction

# Raw CSV values grouped by their narrowest compatible type.
VALUES_BY_TYPE = {
    "void": ["", '""', "NA", "N/A", "n/a", "NaN", '"nan"', "NULL", "null"],
    "boolean": ["true", "FALSE", '"tRue"'],
    "bigint": [
        "0",
        "+5",
        "-9223372036854775808",
        "9223372036854775807",
        "0" * 30 + "1",
        '"12"',
    ],
    "double": [
        "9223372036854775808",
        "-9223372036854775809",
        "1.",
        "-.5",
        "1e400",
        "+1.5E-3",
    ],
    "string": [
        "na",
        "None",
        " 1",
        "1 ",
        ".",
        "-",
        "e5",
        "1e",
        "1d",
        "0x1",
        "inf",
        "1_0",
        "٣",
        "falſe",
        '"1,5"',
        "t",
    ],
}


def make_files_df(spark, contents):
    return create_small_df(
        spark, enumerate(map(str.encode, contents)), "file_id long, content binary"
    )


@pytest.fixture(scope="module")
def catalog(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("catalog"))
    source_column_types(spark, awkward_dir, output_dir)
    return Catalog(spark, output_dir)


def test_single_scan_matches_per_file_inference(spark):
    rng = Random(0)
    type_by_value = {
        value: dtype for dtype, values in VALUES_BY_TYPE.items() for value in values
    }
    files = [[[value]] for value in type_by_value]
    for _ in range(150):
        candidate_values = [
            value
            for dtype in rng.sample(list(VALUES_BY_TYPE), 2)
            for value in VALUES_BY_TYPE[dtype]
        ]
        files.append(
            [
                rng.choices(candidate_values, k=rng.randint(1, 4))
                for _ in range(rng.randrange(5))
            ]
        )
    expected = []
    for file_id, lines in enumerate(files):
        valid_lines = [
            line
            for line in lines
            if len(next(csv.reader([",".join(line)]))) in (1, 2, 3)
        ]
        for index, name in enumerate("abc"):
            non_null_types = [
                type_by_value[line[index]]
                for line in valid_lines
                if index < len(line) and type_by_value[line[index]] != "void"
            ]
            dtype = (
                "double"
                if set(non_null_types) == {"bigint", "double"}
                else "string" if len(set(non_null_types)) > 1 else None
            )
            expected.append(
                (
                    file_id,
                    index + 1,
                    name,
                    dtype or [*non_null_types, "void"][0],
                    len(valid_lines),
                    len(valid_lines) - len(non_null_types),
                )
            )
    contents = ["\n".join(["a,b,c", *map(",".join, lines)]) for lines in files]
    assert (
        collect_sorted_tuples(
            infer_columns(make_files_df(spark, contents)).drop("fitting_types")
        )
        == expected
    )


def test_inference_includes_last_line_of_file_split_across_partitions(spark):
    n_lines = 64 * LINES_PER_CHUNK
    files_df = make_files_df(spark, ["a,b\n" + "1,\n" * n_lines + "1.5,true"])
    assert max_partition_fraction(data_lines(files_df).select("file_id")) < 0.2
    expected = [("boolean", n_lines + 1, n_lines), ("double", n_lines + 1, 0)]
    assert (
        collect_sorted_tuples(
            infer_columns(files_df), "inferred_type", "n_rows", "n_nulls"
        )
        == expected
    )


def test_type_conflicts_report_values_that_widen_column_type(spark):
    contents_by_name = {
        "games.csv": [
            "n,x\n1,1\n2,2",
            "x,n\n1.5,3\n,4",
            "n\n7O\nNA\n5\n1.5",
            "n\nNA",
            'n\n""',
        ],
        "notes.csv": ["n\nfine", "n\nlate", "n\n5"],
    }
    files = (
        (name, content.encode())
        for name, contents in contents_by_name.items()
        for content in contents
    )
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    files_df = create_small_df(
        spark, rows, "file_id long, file_name string, content binary"
    )
    assert collect_sorted_tuples(
        find_type_conflicts(files_df, infer_columns(files_df))
    ) == [
        (1, "games.csv", 1, "x", "double", "bigint", 2, 1, "1.5"),
        (2, "games.csv", 1, "n", "string", "bigint", 4, 2, "1.5"),
    ]


def test_schema_drift_compares_latest_files_of_successive_stages_per_folder(spark):
    deliveries = [
        ("east", 1, "same,gone,wide,narrow,blank,void,twin,twin\n1,1,1,x,1,,1,x"),
        ("east", 3, "superseded\n1"),
        ("east", 3, "same,new,wide,narrow,blank,void,twin\n2,1,1.5,true,NA,7,2"),
        ("west", 1, "a,b,flag\n1,2,0"),
        ("west", 2, "b,a,flag\n1,2,true"),
        ("west", 3, "b,a,flag"),
        ("north", 2, "alone\n1"),
    ]
    rows = [
        (file_id, folder, stage, "games.csv", text.encode())
        for file_id, (folder, stage, text) in enumerate(deliveries)
    ]
    files_df = create_small_df(
        spark,
        rows,
        "file_id long, folder string, stage int, file_name string, content binary",
    )
    drift_df = detect_schema_drift(files_df, infer_columns(files_df))
    assert collect_sorted_tuples(
        drift_df,
        "old_file_id",
        "file_id",
        "column_name",
        "namesake",
        "change",
        "fits_old_type",
    ) == [
        (0, 2, "blank", 1, "emptied", True),
        (0, 2, "gone", 1, "dropped", None),
        (0, 2, "narrow", 1, "retyped", True),
        (0, 2, "new", 1, "added", None),
        (0, 2, "twin", 2, "dropped", None),
        (0, 2, "void", 1, "filled", False),
        (0, 2, "wide", 1, "retyped", False),
        (3, 4, "a", 1, "moved", True),
        (3, 4, "b", 1, "moved", True),
        (3, 4, "flag", 1, "retyped", False),
        *((4, 5, name, 1, "emptied", True) for name in ("a", "b", "flag")),
    ]


def test_catalog_reads_file_with_inferred_types_and_unique_column_names(catalog):
    df = catalog.table("c", 1, "mixed")
    assert ", ".join(map(" ".join, df.dtypes)) == (
        "flag boolean, whole bigint, huge double, real double, _5 string, text string, FLAG_7 string, nothing void"
    )
    assert collect_sorted_tuples(
        df, "whole", "flag", "huge", "real", "text", "nothing"
    ) == [
        (None, None, None, None, None, None),
        (0, False, 2.0**63, 0.0005, "true", None),
        (7, True, 1.0, 1.0, "1", None),
        (9, None, None, math.inf, " 1", None),
    ]


def test_catalog_unions_same_named_files_by_column_name_with_widened_types(catalog):
    teams_df = catalog.stacked("teams.csv", 2)
    expected_types = {
        "file_id": "bigint",
        "LeagueID": "string",
        "TeamID": "bigint",
        "TeamName": "string",
        "x,y": "void",
    }
    assert dict(teams_df.dtypes) == expected_types
    assert collect_sorted_tuples(teams_df, "TeamID", "LeagueID") == [
        (None, None),
        (7, None),
        (7, "4"),
        (8, None),
        (8, None),
        (9, "x"),
    ]
    assert catalog.stacked("unknown.csv", 2).collect() == []


def test_catalog_command_prints_column_types_for_csv_directory(spark, tmp_path, capsys):
    (tmp_path / "scores.csv").write_text("points\n1\n2.5\n")
    assert main(["catalog", str(tmp_path), "--columns"]) == 0
    assert "|scores.csv|1|points|double|2|0|" in capsys.readouterr().out.replace(
        " ", ""
    )
