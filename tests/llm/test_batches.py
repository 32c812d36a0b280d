from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bracketloom.llm.batches import PartitionedCorpus, map_texts
from bracketloom.llm.ragged import Ragged, lengths_to_offsets, portions
from bracketloom.llm.repeats import remove_repeats
from bracketloom.llm.words import (
    SPACE,
    split_before,
    lower_ascii,
    ngram_hashes,
    split_words,
)
from tests.llm.corpora import make_corpus, assert_rows_equal

TEXTS_STRATEGY = st.lists(
    st.text("aAZé \t\n\x0b\x08\x0e", max_size=12).map(str.encode), max_size=6
)


def decode_words(words) -> list[list[bytes]]:
    return [[words.distinct[code].tobytes() for code in codes] for codes in words.codes]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_batch_word_splitting_matches_per_text_splitting(texts):
    batch = Ragged.of_bytes(texts)
    assert decode_words(split_words(lower_ascii(batch))) == [
        text.lower().split() for text in texts
    ]
    chunks = split_before(batch, batch.values == SPACE, unless_after=b" ")
    assert decode_words(chunks) == [re.findall(rb" *[^ ]+| +", text) for text in texts]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_ngram_hashes_are_independent_of_batching(texts, n):
    def hash_ngrams(batch):
        return [
            row.tolist()
            for row in ngram_hashes(split_words(Ragged.of_bytes(batch)).hashes(), n)
        ]

    assert hash_ngrams(texts) == [hash_ngrams([text])[0] for text in texts]
    assert list(map(len, hash_ngrams(texts))) == [
        max(0, len(text.split()) - n + 1) for text in texts
    ]


@given(st.lists(st.integers(0, 30), max_size=20), st.integers(1, 40))
def test_portions_cover_each_row_once_with_bounded_size(lengths, size):
    row_ranges = list(portions(lengths_to_offsets(lengths), size))
    assert [row for start, end in row_ranges for row in range(start, end)] == list(
        range(len(lengths))
    )
    assert all(
        sum(lengths[start:end]) <= size + max(lengths[start:end])
        for start, end in row_ranges
    )


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    docs = make_corpus(spark, [(1, "été"), (2, None)])
    result_df = map_texts(
        docs,
        lambda texts: {"n": texts.lengths},
        "n long",
        carry=["doc_id", "text", "n"],
    )
    assert sorted(map(tuple, result_df.collect())) == [(1, "été", 5), (2, None, 0)]


@pytest.mark.parametrize("doc_id", ["id", "if(id % 3 = 0, 0, id)", "bigint(null)"])
def test_blocks_are_balanced_when_all_texts_are_identical(spark, doc_id):
    docs = spark.range(6000).select(
        F.expr(doc_id).alias("doc_id"), F.lit("x" * 68).alias("text")
    )
    block_sizes = (
        PartitionedCorpus(docs, block_bytes=40_000)
        .map(lambda block: {"n": [len(block.texts)]}, "n long")
        .toArrow()["n"]
    )
    assert (
        np.sum(block_sizes) == 6000
        and len(block_sizes) == 16
        and np.max(block_sizes) < 450
    )


@pytest.mark.parametrize("repeats", [2, 3000])
def test_blocks_are_independent_of_input_order_with_duplicate_rows(spark, repeats):
    def describe_block(block):
        return {"block": [block.number], "ids": [block.sort_keys()]}

    docs = spark.range(-repeats, 500).selectExpr(
        "greatest(id, -1) AS doc_id", "'text' AS text"
    )
    original, reordered = (
        PartitionedCorpus(df, 20_000)
        for df in (docs, docs.repartition(3).sortWithinPartitions(F.desc("doc_id")))
    )
    assert_rows_equal(
        *(
            corpus.map(describe_block, "block int, ids array<long>").collect()
            for corpus in (original, reordered)
        )
    )


def test_row_duplicated_across_blocks_keeps_one_copy_of_text(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.range(900).select(
        "id", F.lit(7).alias("doc_id"), F.lit(text).alias("text")
    )
    rows = remove_repeats(docs, block_bytes=20_000, payload=F.col("id")).collect()
    assert sorted(row.payload for row in rows) == list(range(900))
    assert [bytes(row.kept) for row in rows if row.kept] == [text.encode()]
