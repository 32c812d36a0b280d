"""Find near-duplicate groups with an inverted-index join on the coordinates of MinHash signatures.

1. Compute a signature for each text. Texts with identical shingle sets are deduplicated into one node.
2. Build and count a posting list for each (coordinate, value) key. Drop nodes with fewer shared keys than
   a match requires. Apply prefix filtering to the rest: any matching pair must collide on one of their
   rarest keys, so the long posting lists of common passages are rarely scanned.
3. The smallest node of a posting list is its owner. The nodes of all prefix lists with the same owner form a
   group, within which collisions are counted and matching pairs are verified on the full shingle sets.
4. Split groups too large for one task into tiles. Random tiles first connect dense clusters. An overlap bound
   then prunes nodes with too many private shingles, and the rest are compared with the group's pivot: the node
   with the fewest private shingles (the ``plainest`` column).
5. Compare only the nodes still outside the group's largest component with all the others, so no pair is missed.
   A bitmap prefilter first eliminates most near misses, which avoids shuffling their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bracketloom.llm.batches import Columns, map_texts, text_bytes
from bracketloom.llm.bitmaps import Bitmaps
from bracketloom.llm.collisions import (
    PostingLists,
    ShingleSets,
    SimilarityConfig,
    find_spanning_edges,
)
from bracketloom.llm.components import connected_components
from bracketloom.llm.overlap_bounds import (
    count_shared_shingles,
    filter_by_overlap_bound,
)
from bracketloom.llm.ragged import Ragged, lengths_to_offsets
from bracketloom.operators.joins import skew_safe_join
from bracketloom.session import get_shuffle_partitions
from bracketloom.sources.workspace import materialize

# Minimum weight of a document when sizing tiles. Larger documents are weighted by their size in bytes.
_DOCUMENT_BYTES = 8192
# One slice of bitmaps covers as many documents as this many slices of texts.
_SCREENED_SLICES = 32


def _row_address() -> Column:
    """Build a row key that distinguishes texts sharing an id and sorts by id, nulls last."""
    address = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(text_bytes()))
    return address.cast("struct<unnamed: boolean, doc_id: long, text: long>")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's address, shingle count, shingle set digest, MinHash signature and unique node id."""

    def sketch_batch(batch: Ragged) -> Columns:
        shingle_sets = similarity.shingles(batch)
        signatures = similarity.signatures(shingle_sets).view(np.int64)
        return {
            "n_shingles": shingle_sets.lengths,
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "signature": pa.FixedSizeListArray.from_arrays(
                signatures.ravel(), similarity.coordinates
            ),
        }

    rows = map_texts(
        texts,
        sketch_batch,
        "n_shingles long, digest binary, signature array<long>",
        carry=["address"],
    )
    return materialize(
        rows.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )


def _candidates(nodes: DataFrame, texts: DataFrame, min_matches: int) -> DataFrame:
    """Return the nodes that may have a match, with their shared keys (rarest first), prefix list owners and text."""
    postings = nodes.select("node", F.posexplode("signature")).select(
        "node", F.xxhash64("pos", "col").alias("key")
    )
    key_stats = (
        postings.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("node").alias("owner"))
        .where("size > 1")
    )
    by_frequency = F.array_sort(F.collect_list(F.struct("size", "key", "owner"))).alias(
        "lists"
    )
    shared_keys = (
        skew_safe_join(postings, key_stats, ["key"], "inner")
        .groupBy("node")
        .agg(by_frequency)
    )
    prefix_length = F.size("lists") - min_matches + 1
    prefixes = shared_keys.where(prefix_length > 0).select(
        "node",
        F.col("lists.key").alias("keys"),
        F.array_distinct(F.slice("lists.owner", 1, prefix_length)).alias("owners"),
    )
    with_text = prefixes.join(
        nodes.select("node", "address", "n_shingles"), "node"
    ).join(texts, "address")
    weight = F.greatest(F.lit(_DOCUMENT_BYTES), F.octet_length("text"))
    return materialize(
        with_text.dropDuplicates(["address"])
        .drop("address")
        .withColumn("weight", weight),
        "candidates",
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    return df.repartition(get_shuffle_partitions(df.sparkSession), "tile").groupBy(
        "tile"
    )


def _tile_key(left: str, right: str) -> Column:
    """Build the tile key for an unordered pair of slices in an owner's group."""
    return F.struct(
        "owner",
        F.least(left, right).alias("low"),
        F.greatest(left, right).alias("high"),
    ).alias("tile")


def _with_component_labels(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``label`` column with each member's current connected component."""
    return (
        members.join(roots, "node", "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )


class _TiledJoin:
    """Similarity self-join that finds edges between candidates, in tiles of one or two slices of a group."""

    def __init__(
        self, candidates: DataFrame, similarity: SimilarityConfig, slice_documents: int
    ):
        self._candidates = candidates
        self._similarity = similarity
        self._slice_weight = slice_documents * _DOCUMENT_BYTES
        members = candidates.select(
            "node", "n_shingles", "weight", F.explode("owners").alias("owner")
        )
        groups = members.groupBy("owner").agg(
            F.count("*").alias("size"), self._slices(F.sum("weight")).alias("slices")
        )
        self._members = materialize(
            skew_safe_join(members, groups.where("size > 1"), ["owner"], "inner"),
            "members",
        )

    def components(self) -> DataFrame:
        """Map each connected node to its root, the smallest node of its component. Roots themselves are omitted."""
        roots = connected_components(self._links(self._random_tiles()))
        large_group_members = self._members.where("slices > 1")
        if large_group_members.isEmpty():
            return roots
        eligible = self._hopeful(large_group_members, roots)
        roots = connected_components(
            roots.union(self._links(self._tiles_around_plainest(eligible)))
        )
        remaining_tiles = self._remaining_tiles(self._screened(eligible, roots), roots)
        return connected_components(roots.union(self._links(remaining_tiles)))

    def _slices(self, weight: Column) -> Column:
        return F.ceil(weight / self._slice_weight)

    def _random_tiles(self) -> DataFrame:
        """Assign a small group to one tile. In a large group, hash each node to up to two tiles so that tiles overlap."""
        buckets = [
            F.pmod(F.xxhash64("node", "owner", F.lit(salt)), 2 * F.col("slices") - 1)
            for salt in range(2)
        ]
        sliced = self._members.withColumn(
            "slice", F.explode(F.array_distinct(F.array(*buckets)))
        )
        return sliced.select(
            "node",
            _tile_key("slice", "slice"),
            F.col("node").alias("label"),
            F.col("node").alias("side"),
        )

    def _hopeful(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Keep the members that share enough shingles with other components to possibly match within their group."""
        labelled = _with_component_labels(members, roots)
        disconnected = (
            labelled.groupBy("owner")
            .agg((F.min("label") < F.max("label")).alias("divided"))
            .where("divided")
        )
        labelled = materialize(
            skew_safe_join(
                labelled, disconnected.select("owner"), ["owner"], "left_semi"
            ),
            "divided",
        )
        texts = self._candidates.join(
            labelled.select("node", "label").distinct(), "node"
        )
        with_counts = labelled.join(
            materialize(
                count_shared_shingles(texts, self._similarity), "shared-counts"
            ),
            "node",
        )
        return materialize(
            filter_by_overlap_bound(with_counts, self._similarity.percent), "hopeful"
        )

    def _tiles_around_plainest(self, eligible: DataFrame) -> DataFrame:
        """Pair a group's pivot with each slice of the members not yet connected to it."""
        unconnected = eligible.where(F.col("label") != F.col("plainest.label"))
        both_sides = "stack(2, plainest.node, plainest.label, 0L, node, label, 1L) AS (node, label, side)"
        assignments = unconnected.selectExpr(
            "owner", "pmod(xxhash64(node), slices) AS slice", both_sides
        )
        return assignments.select(
            "node", _tile_key("slice", "slice"), "label", "side"
        ).distinct()

    def _remaining_tiles(
        self, members: DataFrame, roots: DataFrame, slice_scale: int = 1
    ) -> DataFrame:
        """Pair each slice of the nodes outside a group's largest component with every slice of the group."""
        labelled = _with_component_labels(members, roots)
        component_weights = labelled.groupBy("owner", "label").agg(
            F.sum("weight").alias("weight")
        )
        groups = component_weights.groupBy("owner").agg(
            F.max(F.struct("weight", "label"))["label"].alias("largest"),
            self._slices((F.sum("weight") - F.max("weight")) / slice_scale).alias(
                "outer"
            ),
            self._slices(F.max("weight") / slice_scale).alias("inner"),
        )
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        node_hash = F.xxhash64("node")
        in_largest = F.col("label") == F.col("largest")
        paired = skew_safe_join(
            labelled, groups.where(n_outer > 0), ["owner"], "inner"
        ).select(
            "node",
            "owner",
            "label",
            F.when(in_largest, n_outer + F.pmod(node_hash, n_inner))
            .otherwise(F.pmod(node_hash, n_outer))
            .alias("slice"),
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1,
                )
            ).alias("other"),
        )
        side = F.when(F.col("slice") == F.col("other"), F.col("node")).otherwise(
            F.col("slice")
        )
        return paired.select(
            "node", _tile_key("slice", "other"), "label", side.alias("side")
        )

    def _screened(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Keep the members whose bitmaps don't rule out a match in another component of their group."""
        similarity = self._similarity

        def compute_bitmaps(texts: Ragged) -> Columns:
            bitmaps = Bitmaps.of(similarity.shingles(texts))
            return {"size": bitmaps.sizes, "bitmap": bitmaps.words.to_binary()}

        def filter_tile(tile: pa.Table) -> pa.Table:
            key = tile["tile"][0].as_py()
            sides = tile["side"].to_numpy()
            side_indices = (
                np.flatnonzero((key["low"] == key["high"]) | (sides == key[field]))
                for field in ("low", "high")
            )
            bitmaps = Bitmaps(
                tile["size"].to_numpy(), Ragged.from_binary(tile["bitmap"], np.uint64)
            )
            may_match = bitmaps.with_a_chance(
                *side_indices, tile["label"].to_numpy(), similarity.percent
            )
            return tile.select(["node", "tile"]).filter(may_match)

        assignments = materialize(
            self._remaining_tiles(members, roots, _SCREENED_SLICES), "screening-tiles"
        )
        texts = self._candidates.join(
            assignments.select("node").distinct(), "node", "left_semi"
        )
        rows = assignments.join(
            map_texts(
                texts, compute_bitmaps, "size long, bitmap binary", carry=["node"]
            ),
            "node",
        )
        passed = (
            _group_by_tile(rows)
            .applyInArrow(filter_tile, assignments.select("node", "tile").schema)
            .select("node", "tile.owner")
        )
        return materialize(
            members.join(passed.distinct(), ["node", "owner"], "left_semi"), "screened"
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        similarity = self._similarity
        min_matches = self._similarity.min_matches()

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("side", "ascending"), ("node", "ascending")])
            key_lists = tile["keys"].combine_chunks()
            keys = Ragged(
                key_lists.flatten().to_numpy(),
                lengths_to_offsets(key_lists.value_lengths().to_numpy()),
            )
            shingle_sets = ShingleSets(
                similarity.shingles(Ragged.from_binary(tile["text"])),
                similarity.percent,
            )
            labels = tile["label"].to_numpy()
            sides = tile["side"].to_numpy()
            edges = np.array(
                find_spanning_edges(
                    PostingLists(keys, min_matches), shingle_sets, labels, sides
                ),
                np.int64,
            )
            return pa.table(list(edges.reshape(-1, 2).T), ["node", "root"])

        rows = assignments.join(self._candidates.select("node", "keys", "text"), "node")
        return materialize(
            _group_by_tile(rows).applyInArrow(find_tile_edges, "node long, root long"),
            "links",
        )


def _grouped(
    docs: DataFrame, similarity: SimilarityConfig, slice_documents: int
) -> DataFrame:
    """Return each row's address, node id, shingle count and group id (the group's representative node)."""
    texts = docs.select(_row_address().alias("address"), text_bytes().alias("text"))
    sketches = _compute_sketches(texts, similarity)
    distinct_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("delegate"))
    )
    distinct_sets = materialize(distinct_sets, "equal-sets")
    nodes = sketches.join(
        distinct_sets.select(F.col("delegate").alias("node")), "node", "left_semi"
    )
    roots = _TiledJoin(
        _candidates(nodes, texts, similarity.min_matches()), similarity, slice_documents
    ).components()
    digest_roots = distinct_sets.join(
        roots.withColumnRenamed("node", "delegate"), "delegate", "left"
    )
    group = F.coalesce("root", "delegate", "node").alias("group")
    return skew_safe_join(sketches, digest_roots, ["digest"]).select(
        "address", "node", "n_shingles", group
    )


def _first_row_per_group(grouped: DataFrame) -> DataFrame:
    return grouped.groupBy("group").agg(
        F.min(F.struct("address", "node")).alias("first"), F.count("*").alias("size")
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_documents: int = 512,
) -> DataFrame:
    """Group ``docs`` (doc_id, text) into connected components by whole-text similarity.

    The similarity threshold is inclusive. Null texts and texts without words never match.
    The output has one row per input row, so empty input gives empty output. Exactly one row per group is marked
    as kept, even with duplicate ids: one with the smallest id, nulls last. ``slice_documents`` controls task size
    and does not affect the result.

    Returns:
        doc_id, n_shingles, component_id (the group's smallest doc_id), kept and component_size.
    """
    grouped = _grouped(docs, similarity, slice_documents)
    return skew_safe_join(grouped, _first_row_per_group(grouped), ["group"]).select(
        "address.doc_id",
        "n_shingles",
        F.col("first.address.doc_id").alias("component_id"),
        (F.col("node") == F.col("first.node")).alias("kept"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_documents: int = 512,
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all their columns, deduplicated on id and text."""
    retained_keys = (
        _first_row_per_group(_grouped(docs, similarity, slice_documents))
        .select("first.address")
        .distinct()
    )
    rows = docs.select(
        _row_address().alias("address"), F.struct("*").alias("row")
    ).join(retained_keys, "address")
    row_number = F.row_number().over(Window.partitionBy("address").orderBy("address"))
    return rows.withColumn("copy", row_number).where("copy = 1").select("row.*")
