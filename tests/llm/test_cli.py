from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from bracketloom.llm.bpe import get_tokenizer_path
from bracketloom.llm.cli import main
from bracketloom.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from tests.llm.corpora import generate_text

# These texts and the license below are synthetic test data.
FIRST, SECOND = (generate_text(random.Random(seed), 80) for seed in (1, 2))
TEXTS = {1: FIRST, 2: SECOND, 3: FIRST, 4: "Shared under the Imaginary Terms."}


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return tmp_path / name

    return write_parquet


@pytest.fixture
def docs(stored):
    return stored("docs", doc_id=list(TEXTS), text=list(TEXTS.values()))


@pytest.fixture
def run(spark, tmp_path):
    run_ids = itertools.count()

    def run_command(command, input_path, *options):
        output_path = tmp_path / f"{command}-{next(run_ids)}"
        main([command, *map(str, (input_path, output_path, *options))])
        return output_path

    return run_command


def column(path, name, key="doc_id"):
    return {row[key]: row[name] for row in pq.read_table(path).to_pylist()}


def test_extracted_html_text_round_trips_through_encode_and_decode(run, stored):
    pages_path = stored(
        "pages", page_id=list(TEXTS), html=[f"<p>{text}" for text in TEXTS.values()]
    )
    tokenizer_args = "--tokenizer", get_tokenizer_path(BYTE_TOKENIZER)
    assert (
        column(
            run(
                "decode",
                run("encode", run("html", pages_path), *tokenizer_args),
                *tokenizer_args,
            ),
            "text",
        )
        == TEXTS
    )


def test_filter_commands_can_be_chained(run, stored, docs):
    filtered_path = run(
        "quality", docs, "--labels", stored("labels", doc_id=[1, 2], quality=[1, 1])
    )
    assert column(run("near-duplicates", filtered_path), "text") == {
        1: FIRST,
        2: SECOND,
    }


def test_repeats_removes_duplicate_text(run, docs):
    assert column(run("repeats", docs), "text") == TEXTS | {3: ""}


def test_licenses_uses_custom_templates_and_does_not_overwrite_output(
    run, docs, tmp_path
):
    (tmp_path / "Imaginary.txt").write_text("under the Imaginary Terms")
    output_path = run("licenses", docs, "--templates", tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["licenses", str(docs), str(output_path)])
    assert column(output_path, "license") == {1: None, 2: None, 3: None, 4: "Imaginary"}


def test_longer_text_has_more_tokens_and_lower_likelihood(run, docs):
    vocabulary_args = "--vocabulary", get_tokenizer_path(PIECE_MODEL)
    counts = column(run("token-counts", docs, *vocabulary_args), "n_tokens")
    scores = column(run("likelihood", docs, "--train", docs, *vocabulary_args), "score")
    assert counts[1] == counts[3] > counts[4] > 0 and scores[1] < scores[4] < 0


def test_packed_sequences_match_context_size(run, docs):
    output_path = run(
        "pack",
        docs,
        "--tokenizer",
        get_tokenizer_path(BYTE_TOKENIZER),
        "--end-id",
        50256,
        "--context-sizes",
        64,
    )
    assert set(map(len, column(output_path, "ids", "sequence_id").values())) == {4 * 64}


def test_search_reads_saved_index(run, stored):
    index_path = run(
        "index",
        stored(
            "vectors", vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]]
        ),
    )
    output_path = run(
        "search",
        stored("queries", vec_id=[9], embedding=[[1.0, 3.0]]),
        "--index",
        index_path,
        "-k",
        2,
    )
    assert column(output_path, "vec_id", "rank") == {1: 2, 2: 1}


def test_best_fit_sequences_are_padded_to_capacity(run, docs):
    output_path = run(
        "best-fit",
        docs,
        "--tokenizer",
        get_tokenizer_path(BYTE_TOKENIZER),
        "--end-id",
        50256,
        "--capacity",
        48,
    )
    assert set(map(len, column(output_path, "ids", "sequence_id").values())) == {4 * 48}


def test_fill_in_middle_round_trips_with_custom_sentinels(run, docs):
    sentinel_args = "--sentinels", "[before]", "[between]", "[after]"
    transformed_path = run(
        "fill-in-middle", docs, "--percent", 100, "--unit", "character", *sentinel_args
    )
    assert all(
        "[between]" in text for text in column(transformed_path, "text").values()
    )
    assert column(run("restore", transformed_path, *sentinel_args), "text") == TEXTS


def test_cluster_writes_assignments_and_reusable_centroids(run, stored, tmp_path):
    vectors_path = stored("vectors", vec_id=[1, 2, 3], embedding=[[0.0], [1.0], [9.0]])
    clustered_path = run(
        "cluster",
        vectors_path,
        "-k",
        2,
        "--dimensions",
        1,
        "--centroids",
        tmp_path / "centroids",
    )
    centroids = column(tmp_path / "centroids", "centroid", "cluster")
    assert [
        centroids[cluster]
        for _, cluster in sorted(column(clustered_path, "cluster", "vec_id").items())
    ] == [
        "512",
        "512",
        "9216",
    ]
    assigned_path = run(
        "assign",
        stored("further", vec_id=[4], embedding=[[8.0]]),
        "--centroids",
        tmp_path / "centroids",
    )
    assert centroids[column(assigned_path, "cluster", "vec_id")[4]] == "9216"
