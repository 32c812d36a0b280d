from __future__ import annotations

import math
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketloom.llm.logistic import platt_scaling, sigmoid
from bracketloom.llm.quality import (
    NgramHasher,
    QualityModel,
    score_quality,
    train_quality_model,
)
from bracketloom.llm.queries import document_quality, read_corpus_table
from bracketloom.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_corpus,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ZERO_WEIGHT_MODEL = QualityModel(NgramHasher(bits=4), np.zeros(16), 0.0)


def reference_counts(doc_id, text):
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_chars, num_symbols = len(b"".join(words).decode()), sum(
        byte in b"#*$%&|<>" for byte in content
    )
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def reference_splitmix64(value):
    """Hash an integer with SplitMix64."""
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


def reference_probability(text, model):
    """Compute the expected quality probability by hashing one n-gram at a time."""
    words, buckets = text.encode().split(), Counter()
    word_hashes = [
        reference_splitmix64(
            sum(reference_splitmix64(i << 8 | byte) for i, byte in enumerate(word))
        )
        for word in words
    ]
    word_classes = [
        4 if word == prev_word else min(len(word) // 4, 3)
        for prev_word, word in zip([None, *words], words)
    ]
    for tokens, sizes in (
        (word_hashes, (1, 2)),
        (word_classes, (3,)),
        (list(map(ord, text)), (2, 4)),
    ):
        for ngram in (
            tokens[i : i + size]
            for size in sizes
            for i in range(len(tokens) - size + 1)
        ):
            ngram_hash = reduce(
                lambda acc, token: acc * 0x9E3779B97F4A7C15 + token, ngram, len(ngram)
            )
            buckets[reference_splitmix64(ngram_hash) >> 64 - model.hasher.bits] += 1
    margin = sum(
        model.weights[bucket] * math.sqrt(count / buckets.total())
        for bucket, count in buckets.items()
    )
    return 1 / (1 + math.exp(-margin - model.intercept))


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, verdict int")
    ).withColumn("quality", F.col("verdict"))


def test_counts_match_reference_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (200, "a b\n \n \na b\na b \n\n\na b"),
        (201, "go go go go"),
        (202, "go go"),
        (203, "go"),
    ]
    assert_rows_equal(
        score_quality(make_corpus(spark, rows), ZERO_WEIGHT_MODEL)
        .select(COUNT_COLUMNS)
        .collect(),
        [reference_counts(*r) for r in rows],
    )


def test_probabilities_match_per_document_reference(spark):
    model = QualityModel(
        NgramHasher(bits=8), np.random.default_rng(0).normal(size=256), 0.3
    )
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "go go go on", generate_text(random.Random(0), 300)]
        )
    )
    actual = dict(
        score_quality(make_corpus(spark, rows), model)
        .select("doc_id", "quality")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference_probability(text or "", model) for doc_id, text in rows},
        abs=1e-6,
    )


def test_thresholds_are_inclusive(spark):
    def make_text(num_distinct, num_repeated):
        return " ".join(
            [f"w{i}" for i in range(num_distinct)] + ["again"] * num_repeated
        )

    rows = enumerate(
        [make_text(50, 0), make_text(49, 0), make_text(30, 30), make_text(30, 31)]
    )
    scored_rows = (
        score_quality(make_corpus(spark, rows), ZERO_WEIGHT_MODEL)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True, False, True, False]


def test_report_on_sample_data(spark, sample_dir, sample_documents):
    rows = document_quality(spark, sample_dir).collect()
    assert_rows_equal(
        [row[: len(COUNT_COLUMNS)] for row in rows],
        [reference_counts(*row) for row in sample_documents],
    )
    assert all(row.kept == (not row.base_failed and row.quality >= 0.5) for row in rows)
    assert any(not row.kept and not row.base_failed for row in rows)


def test_held_out_labels_are_predicted_with_calibrated_probabilities(
    spark, large_sample_dir
):
    docs_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_rows=1000
    )
    holdout_df = docs_df.join(
        labels_df.where("doc_id % 2 = 1").withColumnRenamed("quality", "good"), "doc_id"
    )
    scored = score_quality(holdout_df, model, carry=["good"]).toPandas()
    assert ((scored.quality >= 0.5) == scored.good).mean() > 0.98
    assert abs(scored.quality.mean() - scored.good.mean()) < 0.01
    assert ((scored.quality - scored.good) ** 2).mean() < 0.015


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(0.4 * margins - 1)).astype(float)
    assert platt_scaling(margins, labels) == pytest.approx((0.4, -1), abs=0.05)


def test_training_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(1)
    low_quality_rows = [
        (300 + i, generate_text(rng, 60).replace(" ", "$$$ ")) for i in range(20)
    ]
    clean_rows = [(400 + i, generate_text(rng, 60)) for i in range(20)]
    labels = [
        *((doc_id, 0) for doc_id, _ in low_quality_rows[5:]),
        *((doc_id, 1) for doc_id, _ in clean_rows[5:]),
    ]
    labels += [
        (0, 0),
        (100, 1),
        (100, 1),
        (101, 1),
        (None, 0),
        (400, None),
        (401, 7),
        (999, 0),
        (319, 1),
    ]
    model = train_quality_model(
        make_corpus(spark, make_edge_case_rows() + low_quality_rows + clean_rows),
        make_labels_df(spark, labels),
    )
    accepted_rows = (
        score_quality(make_corpus(spark, low_quality_rows[:5] + clean_rows[:5]), model)
        .where("kept")
        .collect()
    )
    assert sorted(row.doc_id for row in accepted_rows) == [400, 401, 402, 403, 404]


@pytest.mark.parametrize(
    ("bounds", "drawn"), [({"max_rows": 3}, 3), ({"max_bytes": 20}, 2), ({}, 8)]
)
def test_single_class_training_returns_smoothed_prior_of_bounded_sample(
    spark, bounds, drawn
):
    docs_df = make_corpus(spark, enumerate(["ten bytes."] * 8))
    labels_df = make_labels_df(spark, enumerate([1] * 8))
    model = train_quality_model(docs_df, labels_df, **bounds)
    assert not model.weights.any() and sigmoid(model.intercept) == pytest.approx(
        (drawn + 1) / (drawn + 2)
    )


def test_empty_tables(spark):
    model = train_quality_model(make_corpus(spark, []), make_labels_df(spark, []))
    assert (
        model.intercept == 0
        and score_quality(make_corpus(spark, []), model).collect() == []
    )
