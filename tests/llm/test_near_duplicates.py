from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bracketloom.llm import near_duplicates
from bracketloom.llm.bitmaps import Bitmaps
from bracketloom.llm.collisions import PostingLists, SimilarityConfig
from bracketloom.llm.components import connected_components
from bracketloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from bracketloom.llm.overlap_bounds import count_shared_shingles
from bracketloom.llm.queries import near_duplicate_components, read_corpus_table
from bracketloom.llm.ragged import Ragged, lengths_to_offsets
from bracketloom.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_corpus,
    apply_random_edits,
    generate_text,
    assert_rows_equal,
)
from tests.plan_checks import get_physical_plan


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(members) for node, members in components.items()}


def reference_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }


def reference_duplicate_groups(rows, percent):
    """Compute the expected near-duplicate groups from all-pairs Jaccard similarity."""
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    ]


def assert_groups_match_reference(spark, rows, percent, **options):
    groups_df = near_duplicate_groups(
        make_corpus(spark, rows), SimilarityConfig(percent), **options
    )
    assert_rows_equal(
        [row[:4] for row in groups_df.collect()],
        reference_duplicate_groups(rows, percent),
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 39), min_size=1), min_size=2, max_size=12),
    st.integers(1, 30),
)
def test_prefix_and_skip_merging_finds_all_sets_meeting_threshold(
    missing_keys, threshold
):
    sets = [set(range(41)) - keys for keys in missing_keys]
    keys = Ragged(
        np.concatenate([sorted(keys) for keys in sets]),
        lengths_to_offsets(list(map(len, sets))),
    )
    matches = PostingLists(keys, threshold).matching(0, np.arange(len(sets)) > 0)
    assert sorted(matches) == [
        i for i in range(1, len(sets)) if len(sets[0] & sets[i]) >= threshold
    ]


def test_signature_match_counts_follow_binomial_distribution():
    similarity = SimilarityConfig(85)
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 1 << 64, (3000, 200), np.uint64)
    offsets = lengths_to_offsets([185] * len(shingles))
    overlapping = (shingles[:, :185], shingles[:, 15:])
    left, right = (
        similarity.signatures(Ragged(part.ravel(), offsets)) for part in overlapping
    )
    matches = (left == right).sum(axis=1)
    assert (matches.mean(), matches.var()) == pytest.approx(
        (64 * 0.85, 64 * 0.85 * 0.15), abs=0.6
    )
    assert matches.min() >= similarity.min_matches() > 32


def test_threshold_boundary_case_folding_and_short_texts(spark):
    def make_numbered_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 85),
        make_numbered_text("b", 100),
        make_numbered_text("b", 84),
        "two words",
        "É",
        "é",
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS * 2))
    assert [row[2] for row in reference_duplicate_groups(rows, 85)[:4]] == [0, 0, 2, 3]
    assert_groups_match_reference(spark, rows, 85)


@pytest.mark.parametrize("slice_documents", [512, 7])
def test_clusters_and_chains_match_reference_across_tile_sizes(spark, slice_documents):
    rng = random.Random(slice_documents)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *chain,
        *[chain[9]] * 20,
        *(apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(120)),
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 60))}" for _ in range(60)]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert_groups_match_reference(spark, rows, 85, slice_documents=slice_documents)


@pytest.fixture
def tiles(monkeypatch):
    """Record the document count of each tile compared during the test."""
    sizes = []
    original_links = near_duplicates._TiledJoin._links

    def spy_links(join, tiled_df):
        sizes.extend(row["count"] for row in tiled_df.groupBy("tile").count().collect())
        return original_links(join, tiled_df)

    monkeypatch.setattr(near_duplicates._TiledJoin, "_links", spy_links)
    return sizes


@settings(deadline=None)
@given(st.integers(0, 1000), st.integers(1, 140), st.sampled_from([30, 80, 85, 100]))
def test_bitmap_filter_has_no_false_negatives(seed, size, percent):
    rng = np.random.default_rng(seed)
    members = rng.integers(0, 1 << 64, size, np.uint64)
    num_shared = math.ceil(size * percent / 100)
    num_left_only = rng.integers(size - num_shared + 1)
    sets = Ragged(
        np.append(members[: num_left_only + num_shared], members[num_left_only:]),
        lengths_to_offsets([num_left_only + num_shared, size - num_left_only]),
    )
    assert (
        Bitmaps.of(sets)
        .with_a_chance(np.array([0]), np.array([1]), np.arange(2), percent)
        .all()
    )


def test_texts_just_below_threshold_are_not_replicated_to_every_tile(spark, tiles):
    rng = random.Random(0)
    template = generate_text(rng, 300)
    rows = [(doc_id, apply_random_edits(rng, template, 5)) for doc_id in range(600)]
    rows += [
        (-1 - doc_id, apply_random_edits(rng, text, 1)) for doc_id, text in rows[:3]
    ]
    assert_groups_match_reference(spark, rows, 85, slice_documents=20)
    assert sum(tiles) < 25 * len(rows)


def test_counts_only_shingles_shared_across_components(spark):
    rng = random.Random(0)
    template = generate_text(rng, 60)
    rows = [(node, node % 4, apply_random_edits(rng, template, 6)) for node in range(8)]
    rows += [
        (8 + node, label, apply_random_edits(rng, text, 1))
        for node, label, text in rows
    ] + [(99, 99, generate_text(rng, 30))]
    external_shingles = {
        component: set().union(
            *(reference_shingles(t) for _, label, t in rows if label != component)
        )
        for _, component, _ in rows
    }
    expected = [
        (node, len(reference_shingles(text) & external_shingles[label]))
        for node, label, text in rows[:-1]
    ]
    texts_df = create_small_df(
        spark, rows, "node long, label long, text string"
    ).repartition(3)
    assert_rows_equal(
        count_shared_shingles(texts_df, SimilarityConfig()).collect(), expected
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, tiles, monkeypatch):
    rng = random.Random(0)
    remaining_tile_dfs = []
    original_remaining_tiles = near_duplicates._TiledJoin._remaining_tiles

    def spy_remaining_tiles(join, *args):
        remaining_tile_dfs.append(original_remaining_tiles(join, *args))
        return remaining_tile_dfs[-1]

    monkeypatch.setattr(
        near_duplicates._TiledJoin, "_remaining_tiles", spy_remaining_tiles
    )
    template = generate_text(rng, 200)
    sizes = [4, *(rng.randint(24, 90) for _ in range(599))]
    rows = [
        (page, " ".join([template, *(f"p{page}w{n}" for n in range(size))]))
        for page, size in enumerate(sizes)
    ]
    assert_groups_match_reference(spark, rows, 80, slice_documents=20)
    assert (
        100
        < sum(root == 0 for _, _, root, _ in reference_duplicate_groups(rows, 80))
        < 500
    )
    assert remaining_tile_dfs and all(
        tiled_df.count() < len(rows) / 10 for tiled_df in remaining_tile_dfs
    )
    assert sum(tiles) < 10 * len(rows)


def test_large_near_duplicate_group_uses_small_tiles_and_linear_work(spark, tiles):
    rng = random.Random(0)
    original = generate_text(rng, 200)
    docs_df = make_corpus(
        spark,
        [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(1500)],
    )
    assert [
        row.doc_id
        for row in drop_near_duplicates(docs_df, slice_documents=20).collect()
    ] == [0]
    assert max(tiles) < 60 and sum(tiles) < 8 * 1500


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rows += [(300, rows[-1][1]), (301, dict(rows)[101] + " more"), (None, "alone")]
    docs_df = make_corpus(spark, rows)
    actual = [
        (row.doc_id, row.component_id, row.kept)
        for row in near_duplicate_groups(docs_df).collect()
    ]
    representatives = [
        (doc_id, doc_id, True)
        for doc_id in [*range(len(EDGE_CASE_TEXTS)), 100, 100, 101, 102, 300, None]
    ]
    assert_rows_equal(
        actual,
        [*representatives, (100, 100, False), (301, 101, False), (None, 300, False)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id").collect(), [row[:1] for row in representatives]
    )


def test_deduplication_shuffles_full_rows_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_physical_plan(
        drop_near_duplicates(read_corpus_table(spark, sample_dir, "documents"))
    )
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_empty_table(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (400, 400),
        (501, 500),
        (500, 501),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), links_per_task=10
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        components_df.collect(),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_report_on_sample_data(spark, sample_dir, sample_documents):
    actual = near_duplicate_components(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:4] for row in actual], reference_duplicate_groups(sample_documents, 85)
    )
