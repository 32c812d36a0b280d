from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bracketloom.llm.definitions import FILL_IN_MIDDLE_SQL
from bracketloom.llm.fill_in_middle import (
    InfillingConfig,
    assemble_documents,
    fill_in_middle,
    build_output_pieces,
    restore,
    restore_source_order,
)
from bracketloom.llm.queries import fill_in_middle_round_trip
from bracketloom.session import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    run_corpus_sql,
    assert_rows_equal,
    with_conflicting_columns,
)
from tests.plan_checks import max_partition_fraction, get_physical_plan

UNIT_PATTERNS = {
    "token": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    "character": r"(?s).",
    "line": r"[^\n]*\n|[^\n]+",
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_fim_transform(doc_id, text, config):
    units = re.findall(UNIT_PATTERNS[config.unit], text := text or "")
    seeded_hash = digest(f"{config.seed}:{'' if doc_id is None else doc_id}")
    split_draw_a, split_draw_b, apply_draw, form_draw = (
        int(seeded_hash[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or apply_draw % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, digest(text), text
    start, end = sorted(
        (split_draw_a % (len(units) + 1), split_draw_b % (len(units) + 1))
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if form_draw % 100 < config.spm_percent else "psm"
    output = (
        f"<S>{suffix}<P>{prefix}<M>{middle}"
        if form == "spm"
        else f"<P>{prefix}<S>{suffix}<M>{middle}"
    )
    return doc_id, len(units), form, len(prefix), len(middle), digest(output), output


def make_near_sentinel_rows():
    rng = random.Random(0)
    fragments = ["<", "P", "S>", "<M", ">", " ", "\n", "é", "😀", "word"]
    return [
        *make_edge_case_rows(),
        *((-i, "".join(rng.choices(fragments, k=i % 14))) for i in range(1, 400)),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(),
        InfillingConfig(percent=100, spm_percent=50, chunk_units=3),
        InfillingConfig(seed=1, percent=100, unit="character", chunk_units=50),
        InfillingConfig(percent=90, spm_percent=0, unit="line", chunk_units=1),
    ],
)
def test_transform_matches_reference_and_round_trips(spark, settings):
    rows = make_near_sentinel_rows()
    expected = [reference_fim_transform(*row, settings) for row in rows]
    transformed_df = fill_in_middle(make_corpus(spark, rows), settings)
    assert_rows_equal(transformed_df.collect(), expected)
    restored_df = restore(with_conflicting_columns(transformed_df), settings)
    assert_rows_equal(
        restored_df.collect(), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_hashes_incrementally_across_batches_with_one_shuffle(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    config = InfillingConfig(percent=80, unit="character", chunk_units=2)
    rows = [row for row in make_near_sentinel_rows() if len(row[1] or "") < 1000]
    pieces_df = build_output_pieces(make_corpus(spark, rows), config)
    assert pieces_df.agg(F.max(F.length("content"))).first()[0] == len(
        "<P>😀😀".encode()
    )
    result_df = assemble_documents(
        restore_source_order(pieces_df, config), with_text=False
    )
    assert get_physical_plan(result_df).count("Exchange") == 1
    expected = [
        (row[0], reference_fim_transform(*row, config)[5], digest(row[1] or ""))
        for row in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "output_sha256", "sha256").collect(), expected
    )


def test_restore_requires_only_output_text_and_form(spark):
    rows = [
        (1, "spm", "<S>c<P>a<M>b"),
        (2, "plain", "<S>c<P>a"),
        (3, None, None),
        (None, "psm", "a<S>c<M>b"),
    ]
    restored_df = restore(
        create_small_df(spark, rows, "doc_id long, form string, text string")
    )
    assert_rows_equal(
        restored_df.collect(), [(1, "abc"), (2, "<S>c<P>a"), (3, ""), (None, "abc")]
    )


def test_duplicate_rows_do_not_skew_partitions(spark):
    docs_df = spark.range(0, 3200, numPartitions=32).select(
        F.lit(7).alias("doc_id"), F.lit("a b c").alias("text")
    )
    result_df = fill_in_middle(docs_df, InfillingConfig(percent=100))
    assert (
        max_partition_fraction(result_df) < 0.3
        and result_df.groupBy("text").count().first()["count"] == 3200
    )


def test_empty_input_returns_no_rows(spark):
    assert restore(fill_in_middle(make_corpus(spark, []))).collect() == []


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("|P|", "|M|", "|S|"), ("", "<M>", "<S>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)


def test_sample_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        fill_in_middle_round_trip(spark, sample_dir),
        run_corpus_sql(sample_dir, FILL_IN_MIDDLE_SQL),
    )
