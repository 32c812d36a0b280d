"""Prune texts from a group using an upper bound on shingle overlap, without pairwise comparisons.

A shingle is private if it occurs in only one component. Against any text of another component, private shingles add
to the union but never to the intersection. This alone prunes most pages that fill a common template with unique
content. Those that remain are similar to the group's pivot, the page with the fewest private shingles, so one
comparison each resolves them. A page stays unresolved only if it passes the bound through shingles shared with
several different pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.batches import MEGABYTE, to_arrow_batch, schemas
from bracketloom.llm.collisions import SimilarityConfig
from bracketloom.llm.ragged import Ragged, portions, run_offsets
from bracketloom.operators.joins import skew_safe_join
from bracketloom.sources.workspace import materialize

_BATCH_BYTES = 2 * MEGABYTE


def _holders(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a posting list per batch and shingle: its ``nodes`` and their min (``low``) and max (``high``) label."""
    schema, arrow_schema = schemas(
        "shingle long, low long, high long, nodes array<long>"
    )

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = similarity.shingles(Ragged.from_binary(batch["text"]))
        order = np.argsort(shingle_sets.values)
        shingles = shingle_sets.values[order].view(np.int64)
        row_indices = shingle_sets.row_numbers()[order]
        offsets = run_offsets(shingles)
        labels = batch["label"].to_numpy()[row_indices]
        columns = {
            "shingle": shingles[offsets[:-1]],
            "low": np.minimum.reduceat(labels, offsets[:-1]),
            "high": np.maximum.reduceat(labels, offsets[:-1]),
            "nodes": pa.ListArray.from_arrays(offsets, batch["node"].take(row_indices)),
        }
        return to_arrow_batch(columns, arrow_schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in portions(
                Ragged.from_binary(batch["text"]).offsets, _BATCH_BYTES
            ):
                yield build_postings(batch[start:end])

    return texts.select("node", "label", "text").mapInArrow(index_partition, schema)


def count_shared_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each node in ``texts`` (node, label, text), count its shingles that occur under another label (``n_shared``).

    Nodes with no shared shingles are omitted. Each shingle is shuffled once per batch, however frequent it is.
    """
    postings = _holders(texts, similarity)
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("low") < F.max("high")).alias("is_shared")
    )
    shared_shingles = materialize(
        shingle_flags.where("is_shared").select("shingle"), "shared-shingles"
    )
    nodes = postings.join(shared_shingles, "shingle", "left_semi").select(
        F.explode("nodes").alias("node")
    )
    return nodes.groupBy("node").agg(F.count("*").alias("n_shared"))


def filter_by_overlap_bound(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep the ``members`` (owner, node, label, n_shingles, n_shared) that may match one with a different label.

    The bound assumes the best case: a single match contains all of the member's shared shingles, and has both the
    smallest size and the fewest private shingles in the owner's group. The member with the fewest private shingles
    (the pivot) is added to each row as ``plainest`` (node, label).
    """
    n_shingles = F.col("n_shingles")
    n_shared = F.col("n_shared")
    candidates = members.where(100 * n_shared >= threshold_pct * n_shingles)
    group_minima = candidates.groupBy("owner").agg(
        F.min(
            F.struct((n_shingles - n_shared).alias("n_private"), "node", "label")
        ).alias("plainest"),
        F.min(n_shingles).alias("smallest"),
    )
    min_union = n_shingles + F.greatest(
        "plainest.n_private", F.col("smallest") - n_shared
    )
    return (
        skew_safe_join(candidates, group_minima, ["owner"], "inner")
        .where(100 * n_shared >= threshold_pct * min_union)
        .drop("smallest")
    )
