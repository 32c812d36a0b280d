from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bracketloom.llm import repeats
from bracketloom.llm.batches import PartitionedCorpus
from bracketloom.llm.queries import read_corpus_table, removed_repeats
from bracketloom.llm.ragged import Ragged
from bracketloom.llm.repeats import remove_repeats, find_repeat_groups
from bracketloom.llm.shards import ShardingConfig
from bracketloom.llm.suffix_array import build_suffix_array, find_maximal_repeats
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    apply_random_edits,
    generate_text,
    assert_rows_equal,
)
from tests.plan_checks import get_physical_plan


def reference_repeat_removal(rows, width):
    """Yield each row's ID, size, removed size, spans, retained bytes and largest group size by tracking every window."""
    contents = [(text or "").encode() for _, text in rows]
    seen = set()
    counts = Counter(
        doc_bytes[i : i + width]
        for doc_bytes in contents
        for i in range(len(doc_bytes) - width + 1)
    )
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        content = (text or "").encode()
        removal_mask, max_count = bytearray(len(content)), 1
        for start in range(len(content) - width + 1):
            if (window := content[start : start + width]) in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(window)
            max_count = max(max_count, counts[window])
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield doc_id, len(content), removal_mask.count(
            b"x"
        ), spans, retained_bytes, max_count * (max_count > 1)


def assert_removal_matches_reference(spark, rows, sharding, **options):
    actual = remove_repeats(make_corpus(spark, rows), sharding, **options).collect()
    assert_rows_equal(
        [
            (*row[:3], list(map(tuple, row.spans)), row.kept, row.largest_group)
            for row in actual
        ],
        reference_repeat_removal(rows, sharding.width),
    )


def reference_maximal_repeats(texts, width):
    occurrences, offset = defaultdict(list), 0
    for doc_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + width, len(text) + 1):
                left_context = text[start - 1 : start] or doc_index
                right_context = text[end : end + 1] or doc_index
                occurrences[text[start:end]].append(
                    (offset + start, left_context, right_context)
                )
        offset += len(text)
    for substring, matches in occurrences.items():
        starts, left_context, right_context = zip(*matches)
        if len(set(left_context)) > 1 and len(set(right_context)) > 1:
            yield len(substring), list(starts), starts[0]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("ab\0", max_size=30).map(str.encode), max_size=4),
    st.sampled_from([1, 2, 3, 5, 9]),
    st.data(),
)
def test_maximal_repeats_and_occurrences_match_reference(texts, width, data):
    texts += [text[data.draw(st.integers(0, 5)) :] for text in texts]
    suffix_array = build_suffix_array(Ragged.of_bytes(texts), width)
    starts = suffix_array.starts.tolist()
    maximal_repeats = find_maximal_repeats(suffix_array, starts, width)
    actual = [
        (repeat.length, sorted(starts[repeat.low : repeat.high]), starts[repeat.first])
        for repeat in maximal_repeats
    ]
    assert_rows_equal(actual, reference_maximal_repeats(texts, width))


def make_overlapping_rows(seed, width):
    """Generate duplicates, near-duplicates, shared passages, common lines and periodic texts with random IDs."""
    rng = random.Random(seed)
    original = generate_text(rng, width)
    passage = generate_text(rng, width // 2)
    line = generate_text(rng, width)[: width * 3 // 4]
    texts = [original] * 15 + [
        apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(40)
    ]
    texts += [
        generate_text(rng, rng.randint(0, 9)) + shared + generate_text(rng, 8)
        for shared in (passage, line) * 30
    ]
    texts += [
        pattern * rng.randint(1, 3 * width)
        for pattern in ("a", "ab", "éa ", line[:7]) * 4
    ]
    texts += ["".join(rng.choices("ab", k=4 * width)) for _ in range(10)] + [
        passage + "-" + passage
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(100),
        ShardingConfig(100, crowd=4, owner_bytes=300),
        ShardingConfig(9, crowd=2),
        ShardingConfig(20, crowd=1),
    ],
)
def test_removal_matches_reference_across_sharding_configs(spark, sharding):
    assert_removal_matches_reference(
        spark,
        make_overlapping_rows(sharding.crowd, sharding.width),
        sharding,
        block_bytes=1500,
    )


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    assert_removal_matches_reference(
        spark,
        [*rows, (300, rows[-1][1]), (301, dict(rows)[101][70_000:190_000])],
        ShardingConfig(100),
    )


def test_long_single_byte_run(spark):
    assert_removal_matches_reference(
        spark, [(1, "a" * 300_000), (2, "b" + "a" * 500)], ShardingConfig(100)
    )


def test_long_run_is_distributed_across_shards(spark):
    fragments_df = ShardingConfig(100).fragments(
        PartitionedCorpus(make_corpus(spark, [(1, "-" * 2_000_000)]), 1 << 22)
    )
    assert (
        max(
            size
            for _, size in fragments_df.groupBy("route")
            .agg(F.sum(F.length("content")))
            .collect()
        )
        < 150_000
    )


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(random.Random(0), 99).replace("é", "e").replace("ß", "s")
    rows = enumerate(
        [
            text[:150],
            text[150:300],
            text[100:200],
            "-" + text[:99],
            "+" + text[:100] + "+",
        ]
    )
    actual = remove_repeats(make_corpus(spark, rows)).orderBy("doc_id").collect()
    assert [row.n_removed for row in actual] == [0, 0, 0, 0, 100] and actual[
        -1
    ].kept == b"++"


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    passage = generate_text(random.Random(0), 40)
    docs_df = make_corpus(spark, [(1, f"é{passage}é"), (2, f"©{passage}è")])
    assert remove_repeats(docs_df).where("doc_id = 2").first().kept == b"\xc2\xa8"
    assert (
        remove_repeats(docs_df, whole_characters=True).where("doc_id = 2").first().kept
        == "©è".encode()
    )


def test_groups_list_all_occurrences_of_nested_repeats(spark):
    rng = random.Random(0)
    prefix = generate_text(rng, 30)
    suffix = generate_text(rng, 30)
    docs_df = make_corpus(
        spark,
        [
            (7, f"3{prefix}3"),
            (2, f"11{prefix}{suffix}1"),
            (5, f"2{prefix}{suffix}2"),
            (9, f"{prefix}4"),
        ],
    )
    actual = find_repeat_groups(docs_df, block_bytes=500).collect()
    short_len = len(prefix.encode())
    long_len = len((prefix + suffix).encode())
    expected = [
        (short_len, 2, 2, True),
        (short_len, 5, 1, False),
        (short_len, 7, 1, False),
        (short_len, 9, 0, False),
    ]
    assert_rows_equal(
        [row[1:] for row in actual],
        [*expected, (long_len, 2, 2, True), (long_len, 5, 1, False)],
    )
    assert len({row.repeat_id for row in actual}) == 2


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(4, owner_bytes=8), ShardingConfig(5, crowd=2)]
)
def test_groups_are_globally_maximal_across_sharding_configs(
    spark, monkeypatch, sharding
):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 1)
    rng = random.Random(sharding.width)
    a, b, c = (rng.randbytes(9).hex() for _ in range(3))
    texts = [
        a,
        b,
        c,
        a + b + c,
        a + b + c,
        "x" * 14,
        *["-" + b + "-"] * 9,
        "",
        c[3:] + a,
    ]
    texts += ["".join(rng.choices("ab", k=30)) for _ in range(8)]
    offsets = np.cumsum([0, *map(len, texts)]).tolist()
    groups = defaultdict(list)
    for row in find_repeat_groups(
        make_corpus(spark, enumerate(texts)), sharding, block_bytes=200
    ).collect():
        groups[row.repeat_id, row.length].append(
            (offsets[row.doc_id] + row.start, row.is_first)
        )
    actual = [
        (
            length,
            sorted(start for start, _ in occurrences),
            *(start for start, is_first in occurrences if is_first),
        )
        for (_, length), occurrences in groups.items()
    ]
    assert_rows_equal(
        actual, reference_maximal_repeats(list(map(str.encode, texts)), sharding.width)
    )


@pytest.mark.parametrize("kind", ["copies", "near copies", "common line"])
def test_text_shared_by_all_documents_does_not_skew_shards(spark, kind):
    rng = random.Random(0)
    original = generate_text(rng, 80)
    make_text = {
        "copies": lambda: original,
        "near copies": lambda: apply_random_edits(rng, original, 1),
        "common line": lambda: generate_text(rng, 20)
        + original[:85]
        + generate_text(rng, 20),
    }[kind]
    corpus = PartitionedCorpus(
        make_corpus(spark, [(doc_id, make_text()) for doc_id in range(600)]), 50_000
    )
    fragments = ShardingConfig(100, crowd=16).fragments(corpus).toPandas()
    shard_bytes = fragments["content"].map(len).groupby(fragments["route"]).sum()
    shared_bytes = 600 * (85 if kind == "common line" else len(original))
    assert shard_bytes.max() < 0.1 * shared_bytes


def test_sharding_skips_unique_text_and_emits_each_duplicate_once(spark):
    rng = random.Random(0)
    texts = [rng.randbytes(2000).hex() for _ in range(20)]
    fragments = (
        ShardingConfig(100)
        .fragments(
            PartitionedCorpus(make_corpus(spark, enumerate([*texts, texts[3]])), 10_000)
        )
        .collect()
    )
    assert_rows_equal(
        [(row.doc_id, row.content) for row in fragments],
        [(3, texts[3].encode()), (20, texts[3].encode())],
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    result_df = remove_repeats(read_corpus_table(spark, sample_dir, "documents"))
    assert np.sum(result_df.toArrow()["n_removed"]) > 0
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_empty_table(spark):
    assert (
        remove_repeats(make_corpus(spark, [])).collect()
        == find_repeat_groups(make_corpus(spark, [])).collect()
        == []
    )


def test_report_on_sample_data(spark, sample_dir, sample_documents):
    expected = [
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            largest_group,
        )
        for doc_id, size, num_removed, spans, retained_bytes, largest_group in reference_repeat_removal(
            sample_documents, 100
        )
    ]
    assert_rows_equal(removed_repeats(spark, sample_dir).collect(), expected)
