"""Quality filtering using count-based heuristics and logistic regression over hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.batches import MEGABYTE, Columns, map_texts, text_bytes
from bracketloom.llm.logistic import SparseRows, fit_calibrated, sigmoid
from bracketloom.llm.ragged import Ragged, lengths_to_offsets, run_offsets, segment_sums
from bracketloom.llm.words import EncodedWords, is_space, ngram_hashes, split_words

SYMBOLS = b"#*$%&|<>"

_NUM_FOLDS = 3
_CHUNK_BYTES = MEGABYTE // 2
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Word count, repetition and quality score thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5


def _is_utf8_char_start(content: np.ndarray) -> np.ndarray:
    return content & 0xC0 != 0x80


def _code_points(texts: Ragged) -> Ragged:
    strings = texts.to_strings()
    return Ragged(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
        lengths_to_offsets(list(map(len, strings))),
    )


def _word_classes(words: EncodedWords) -> Ragged:
    """Map each word to a language-independent class: its length bucket, or 4 if it repeats the previous word."""
    codes = words.codes.values
    repeats_previous = np.append(False, codes[1:] == codes[:-1])[: len(codes)] & (
        words.codes.positions() > 0
    )
    length_buckets = np.minimum(words.distinct.lengths // 4, 3).astype(np.uint8)
    return Ragged(
        np.where(repeats_previous, 4, length_buckets[codes]), words.codes.offsets
    )


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that counts word, word-class and character n-grams in ``2 ** bits`` buckets.

    Each feature is the square root of its bucket's relative frequency in the text, so feature
    vectors have unit L2 norm regardless of text length.
    """

    word_sizes: tuple[int, ...] = (1, 2)
    class_sizes: tuple[int, ...] = (3,)
    character_sizes: tuple[int, ...] = (2, 4)
    bits: int = 18

    def features(self, texts: Ragged, words: EncodedWords) -> SparseRows:
        key_type = np.min_scalar_type(len(texts) << self.bits | 1 << 31)
        row_keys = (np.arange(len(texts) + 1) << self.bits).astype(key_type)
        keys = []
        streams = (words.hashes(), _word_classes(words), _code_points(texts))
        for tokens, sizes in zip(
            streams, (self.word_sizes, self.class_sizes, self.character_sizes)
        ):
            for size in sizes:
                ngrams = ngram_hashes(tokens, size)
                keys.append(
                    np.repeat(row_keys[:-1], ngrams.lengths)
                    | (ngrams.values >> 64 - self.bits).astype(key_type)
                )
        keys = np.sort(np.concatenate(keys))
        runs = run_offsets(keys)
        unique_keys = keys[runs[:-1]]
        counts = np.diff(runs)
        offsets = np.searchsorted(unique_keys, row_keys)
        frequencies = counts / np.repeat(
            segment_sums(counts, offsets), np.diff(offsets)
        )
        return SparseRows(
            offsets,
            (unique_keys % (1 << self.bits)).astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
        )


@dataclass(frozen=True)
class QualityModel:
    """Classifier that predicts the calibrated probability of a text being labelled good."""

    hasher: NgramHasher
    weights: np.ndarray
    intercept: float

    def probability(self, texts: Ragged, words: EncodedWords) -> np.ndarray:
        return sigmoid(
            self.hasher.features(texts, words).dot(self.weights) + self.intercept
        )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the labelled documents with the lowest doc_id hashes into a single partition, sorted by hash."""
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(1)
        .sortWithinPartitions(id_hash)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 32 * MEGABYTE,
    hasher: NgramHasher = NgramHasher(),
    penalty: float = 0.02,
) -> QualityModel:
    """Fit the classifier to ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 for good, 0 for bad).

    Labels that are null, neither 0 nor 1, or without a matching document are ignored. Ids are deduplicated,
    keeping the lowest label. If either class has fewer than three examples, the model predicts
    the smoothed positive rate for every text, which is 0.5 if there are no labels.

    Args:
        max_rows: Maximum rows in the training sample, which is selected by hash and fitted in a single task.
        max_bytes: Sampling stops once the total text size reaches this limit. Texts are never truncated.
        penalty: L2 regularization strength, relative to the summed log loss.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled_texts = []
        sampled_labels = []
        remaining_bytes = max_bytes
        for batch in batches:
            texts = Ragged.from_binary(batch["text"])
            rows = np.flatnonzero(texts.offsets[:-1] < remaining_bytes)
            sampled_texts.append(texts.take(rows))
            sampled_labels += batch["label"].take(rows).to_pylist()
            remaining_bytes -= len(texts.values)
        sample = Ragged.stack(sampled_texts, np.uint8)
        targets = np.array(sampled_labels, float)
        folds = []
        for fold in range(_NUM_FOLDS):
            rows = np.argsort(targets, kind="stable")[fold::_NUM_FOLDS]
            features = [
                hasher.features(chunk, split_words(chunk))
                for chunk in sample.take(rows).portions(_CHUNK_BYTES)
            ]
            folds.append((features, targets[rows]))
        weights, intercept = fit_calibrated(folds, 1 << hasher.bits, penalty)
        yield pa.record_batch(
            {"weights": [weights.tobytes()], "intercept": [intercept]}
        )

    fitted = (
        _sample_labelled_docs(docs, labels, max_rows)
        .mapInArrow(fit_partition, "weights binary, intercept double")
        .collect()
    )
    if not fitted:
        return QualityModel(hasher, np.zeros(1 << hasher.bits), 0.0)
    return QualityModel(hasher, np.frombuffer(fitted[0].weights), fitted[0].intercept)


def _count_duplicate_lines(texts: Ragged) -> np.ndarray:
    distinct, codes = split_words(texts, inside=texts.values != ord("\n"))
    has_word = segment_sums(~is_space(distinct.values), distinct.offsets) > 0
    is_duplicate = pd.Index(
        codes.row_numbers() * len(distinct) + codes.values
    ).duplicated()
    return segment_sums(is_duplicate & has_word[codes.values], codes.offsets)


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    codes = words.codes.values
    rows = words.codes.row_numbers()
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    bigram_codes, _ = pd.factorize(
        (rows[starts] * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
    )
    repeat_starts = starts[
        pd.Index(bigram_codes * vocab_size + codes[starts + 2]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_repeated, words.codes.offsets)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score the full ``text`` of every row in a single scan. Words are delimited by ASCII whitespace.

    Rows are scored independently, including duplicates and null ids. Empty input yields empty output.
    Null text is treated as empty and fails the minimum word count. Thresholds are inclusive.

    Returns:
        The ``carry`` columns; n_words; word_chars, the code points in those words; n_symbols (``#*$%&|<>``);
        n_dup_lines, the non-blank lines that duplicate an earlier line; n_repeat_words, the words in
        repeated trigrams; base_failed, true if the word count or repetition rule fails; quality, the
        predicted probability; and kept, true if the row passes both rules and the quality threshold.
    """

    def score_batch(texts: Ragged) -> Columns:
        content, words = texts.values, split_words(texts)
        n_words = words.codes.lengths
        n_repeated = _count_repeated_words(words)
        failed = (n_words < thresholds.min_words) | (
            100 * n_repeated > thresholds.max_repeat_percent * n_words
        )
        quality = model.probability(texts, words)
        return {
            "n_words": n_words,
            "word_chars": segment_sums(
                _is_utf8_char_start(content) & ~is_space(content), texts.offsets
            ),
            "n_symbols": segment_sums(
                np.logical_or.reduce([content == symbol for symbol in SYMBOLS]),
                texts.offsets,
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": n_repeated,
            "base_failed": failed,
            "kept": ~failed & (quality >= thresholds.min_quality),
            "quality": quality,
        }

    return map_texts(docs, score_batch, _RESULT_SCHEMA, carry, batch_bytes=_CHUNK_BYTES)
