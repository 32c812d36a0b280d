from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bracketloom.session import create_small_df
from bracketloom.sources.workspace import materialize
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    apply_random_edits,
    generate_text,
    assert_rows_equal,
)

RNG = random.Random(7)
CLEAN_DOCS = dict(enumerate(generate_text(RNG, 150) for _ in range(30)))
SHARED_PASSAGE = generate_text(RNG, 60)
# Synthetic low-quality documents, duplicates and shared passages to mix in with the clean documents.
LOW_QUALITY_DOCS = {
    40 + i: generate_text(RNG, 80).upper().replace(" ", "!! ") for i in range(15)
}
INJECTED_DOCS = {
    60: CLEAN_DOCS[0],
    61: apply_random_edits(RNG, CLEAN_DOCS[1], 2),
    62: f"{generate_text(RNG, 90)} 1{SHARED_PASSAGE}1",
    63: f"{(OWN_PART := generate_text(RNG, 90))} 2{SHARED_PASSAGE}2",
    64: CLEAN_DOCS[2][:500],
    65: "too short",
    66: None,
}


def make_documents_df(spark, rows):
    metadata_cols = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    return make_corpus(spark, rows).withColumns(metadata_cols)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("planted"))
    make_documents_df(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 3
    ]
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def test_each_stage_consumes_previous_stage_output(spark, planted_dir, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df, name):
        materialized_dfs.append(materialize(df, name))
        return materialized_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    pieces_df = corpus_pipeline.run(spark, planted_dir)
    source_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    assert all(stage_df.dtypes == source_df.dtypes for stage_df in materialized_dfs[:3])
    quality_rows, near_dedup_rows, substring_dedup_rows = (
        stage_df.collect() for stage_df in materialized_dfs[:3]
    )
    assert_rows_equal(
        quality_rows,
        source_df.where(
            F.col("doc_id").isin(*CLEAN_DOCS, 60, 61, 62, 63, 64)
        ).collect(),
    )
    assert_rows_equal(
        near_dedup_rows, [row for row in quality_rows if row.doc_id not in (60, 61)]
    )
    assert_rows_equal(
        substring_dedup_rows,
        make_documents_df(
            spark, (CLEAN_DOCS | {62: INJECTED_DOCS[62], 63: f"{OWN_PART} 22"}).items()
        ).collect(),
    )
    assert {piece.doc_id for piece in pieces_df.collect()} == {
        row.doc_id for row in substring_dedup_rows
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, planted_dir, name, stage):
    rows = make_edge_case_rows()
    result_df = stage(spark, make_documents_df(spark, rows), planted_dir)
    distinct_rows = list(dict.fromkeys(rows))
    expected = {
        "quality_rules": [row for row in rows if row[0] in (100, 101, None)],
        "minhash_near_dedup": distinct_rows,
        "suffix_array_dedup": [
            (doc_id, "ab" if doc_id == 102 else text) for doc_id, text in distinct_rows
        ],
    }
    if name in expected:
        assert_rows_equal(
            result_df.collect(), make_documents_df(spark, expected[name]).collect()
        )
    else:
        assert_rows_equal(
            result_df.where("start = 0").select("doc_id").collect(),
            [row[:1] for row in rows],
        )
    assert stage(spark, make_documents_df(spark, []), planted_dir).collect() == []
