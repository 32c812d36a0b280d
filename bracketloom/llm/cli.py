"""Apply one operator to a Parquet table and write the result (texts, token ids, an index) to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.best_fit import (
    SEQUENCE_TOKENS,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from bracketloom.llm.bpe import BytePairCodec, decode_ids, encode_texts
from bracketloom.llm.clustering import (
    assign_vectors,
    collect_centroids,
    cluster_vectors,
)
from bracketloom.llm.collisions import SimilarityConfig
from bracketloom.llm.fill_in_middle import (
    UNITS,
    InfillingConfig,
    fill_in_middle,
    restore,
)
from bracketloom.llm.html_text import extract_text
from bracketloom.llm.license_templates import read_templates, load_standard_templates
from bracketloom.llm.licenses import scan_licenses
from bracketloom.llm.likelihood import score_documents, train_language_model
from bracketloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from bracketloom.llm.neighbours import build_index, search_index
from bracketloom.llm.packing import CONTEXT_SIZES, assemble_sequences, pack_documents
from bracketloom.llm.pieces import PieceVocabulary
from bracketloom.llm.quality import (
    QualityThresholds,
    score_quality,
    train_quality_model,
)
from bracketloom.llm.repeats import MIN_REPEAT_BYTES, remove_repeats, find_repeat_groups
from bracketloom.llm.shards import ShardingConfig
from bracketloom.llm.token_counts import count_tokens
from bracketloom.session import build_session


def _html(pages: DataFrame, options: Namespace) -> DataFrame:
    """Extract the visible text from pages (page_id, html) into documents (doc_id, title, text)."""
    return extract_text(pages).withColumnRenamed("page_id", "doc_id")


def _quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Filter documents by quality, using heuristic rules and a classifier trained on the labelled documents."""
    model = train_quality_model(docs, docs.sparkSession.read.parquet(options.labels))
    thresholds = QualityThresholds(min_quality=options.min_quality)
    if options.report:
        return score_quality(docs, model, thresholds)
    return (
        score_quality(docs, model, thresholds, ("doc_id", "text"))
        .where("kept")
        .select("doc_id", "text", "quality")
    )


def _near_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate documents, keeping one from each group of near-duplicates."""
    return (near_duplicate_groups if options.report else drop_near_duplicates)(
        docs, SimilarityConfig(options.percent)
    )


def _repeats(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove long duplicate substrings, keeping the first occurrence."""
    sharding = ShardingConfig(options.min_bytes)
    if options.report:
        return find_repeat_groups(docs, sharding)
    deduplicated_df = remove_repeats(docs, sharding, whole_characters=True)
    return deduplicated_df.select(
        "doc_id", F.col("kept").cast("string").alias("text"), "spans"
    )


def _licenses(docs: DataFrame, options: Namespace) -> DataFrame:
    """Find the licence texts and notices in each document."""
    custom_templates = read_templates(options.templates) if options.templates else []
    return scan_licenses(docs, load_standard_templates() + custom_templates)


def _likelihood(docs: DataFrame, options: Namespace) -> DataFrame:
    """Score each document's likelihood under a subword language model."""
    train_df = docs.sparkSession.read.parquet(options.train)
    return score_documents(
        docs,
        train_language_model(
            train_df, PieceVocabulary.from_sentencepiece(options.vocabulary)
        ),
    )


def _token_counts(docs: DataFrame, options: Namespace) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(docs, PieceVocabulary.from_sentencepiece(options.vocabulary))


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Encode each text to BPE token ids, stored as little-endian 32-bit integers."""
    return encode_texts(docs, BytePairCodec(options.tokenizer))


def _decode(encoded: DataFrame, options: Namespace) -> DataFrame:
    """Decode the output of the encode command back to text."""
    return decode_ids(encoded, BytePairCodec(options.tokenizer))


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Pack the documents' BPE ids into training sequences."""
    pieces = pack_documents(
        docs, BytePairCodec(options.tokenizer), options.end_id, options.context_sizes
    )
    return assemble_sequences(pieces, options.pad_id)


def _best_fit(docs: DataFrame, options: Namespace) -> DataFrame:
    """Pack the documents' BPE ids into as few sequences as possible, splitting only documents that are too long."""
    pieces = tokenize_and_split(
        docs, BytePairCodec(options.tokenizer), options.end_id, options.capacity
    )
    step_cols = {"context_size": F.lit(options.capacity), "step_id": F.lit(0)}
    assigned_df = assign_pieces_to_sequences(pieces, options.capacity).withColumns(
        step_cols
    )
    return assemble_sequences(assigned_df, options.pad_id).drop(*step_cols)


def _fill_in_middle(docs: DataFrame, options: Namespace) -> DataFrame:
    """Apply fill-in-the-middle to a sample of texts: move a random span to the end, marked by sentinel tokens."""
    config_args = (
        options.seed,
        options.percent,
        options.spm_percent,
        options.unit,
        tuple(options.sentinels),
    )
    return fill_in_middle(docs, InfillingConfig(*config_args))


def _restore(transformed: DataFrame, options: Namespace) -> DataFrame:
    """Turn the output of fill-in-middle back into the source texts."""
    return restore(transformed, InfillingConfig(sentinels=tuple(options.sentinels)))


def _cluster(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Assign each embedding (vec_id, embedding) to one of k clusters."""
    initial_centroids = (
        collect_centroids(vectors.sparkSession.read.parquet(options.start))
        if options.start
        else None
    )
    clustering = cluster_vectors(
        vectors, options.k, options.dimensions, options.rounds, start=initial_centroids
    )
    if options.centroids:
        clustering.clusters().write.parquet(options.centroids)
    return clustering.assignments


def _assign(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Assign each embedding (vec_id, embedding) to the nearest centroid saved by the cluster command."""
    return assign_vectors(
        vectors, collect_centroids(vectors.sparkSession.read.parquet(options.centroids))
    ).assignments


def _index(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Build a nearest-neighbour index of embeddings (vec_id, embedding)."""
    return build_index(vectors)


def _search(queries: DataFrame, options: Namespace) -> DataFrame:
    """Find the nearest neighbours of each query (vec_id, embedding) in a saved index."""
    return search_index(
        queries.sparkSession.read.parquet(options.index), queries, options.k
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m bracketloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, operator: Callable[[DataFrame, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=operator.__doc__, description=operator.__doc__
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        subparser.set_defaults(operator=operator)
        return subparser

    add_command("html", _html)
    quality = add_command("quality", _quality)
    quality.add_argument(
        "--labels",
        required=True,
        help="Parquet rows of doc_id and quality, 1 for good or 0",
    )
    quality.add_argument(
        "--min-quality", type=float, default=QualityThresholds.min_quality
    )
    quality.add_argument(
        "--report",
        action="store_true",
        help="write every verdict instead of the good documents",
    )
    near_duplicates = add_command("near-duplicates", _near_duplicates)
    near_duplicates.add_argument(
        "--percent",
        type=int,
        default=SimilarityConfig.percent,
        help="the least share of common shingles",
    )
    near_duplicates.add_argument(
        "--report", action="store_true", help="write every document's group instead"
    )
    repeats = add_command("repeats", _repeats)
    repeats.add_argument("--min-bytes", type=int, default=MIN_REPEAT_BYTES)
    repeats.add_argument(
        "--report",
        action="store_true",
        help="write every occurrence of every repeat instead",
    )
    add_command("licenses", _licenses).add_argument(
        "--templates", help="a local folder of further <licence>.txt files"
    )
    likelihood = add_command("likelihood", _likelihood)
    likelihood.add_argument(
        "--train", required=True, help="the Parquet documents to learn from"
    )
    for subparser in (likelihood, add_command("token-counts", _token_counts)):
        subparser.add_argument(
            "--vocabulary", required=True, help="a local SentencePiece model"
        )
    pack = add_command("pack", _pack)
    best_fit = add_command("best-fit", _best_fit)
    pack.add_argument("--context-sizes", type=int, nargs="+", default=CONTEXT_SIZES)
    best_fit.add_argument(
        "--capacity", type=int, default=SEQUENCE_TOKENS, help="the ids in a sequence"
    )
    for subparser in (pack, best_fit):
        subparser.add_argument(
            "--end-id",
            type=int,
            required=True,
            help="the id that follows each document",
        )
        subparser.add_argument("--pad-id", type=int, default=0)
    for subparser in (
        pack,
        best_fit,
        add_command("encode", _encode),
        add_command("decode", _decode),
    ):
        subparser.add_argument(
            "--tokenizer", required=True, help="a local JSON file of a BPE tokenizer"
        )
    infilling = add_command("fill-in-middle", _fill_in_middle)
    infilling.add_argument("--seed", type=int, default=InfillingConfig.seed)
    infilling.add_argument(
        "--percent",
        type=int,
        default=InfillingConfig.percent,
        help="the share of texts to rearrange",
    )
    infilling.add_argument(
        "--spm-percent",
        type=int,
        default=InfillingConfig.spm_percent,
        help="of those, suffix first",
    )
    infilling.add_argument(
        "--unit",
        choices=UNITS,
        default=InfillingConfig.unit,
        help="what the cuts fall between",
    )
    for subparser in (infilling, add_command("restore", _restore)):
        subparser.add_argument(
            "--sentinels",
            nargs=3,
            metavar=("PREFIX", "MIDDLE", "SUFFIX"),
            default=InfillingConfig.sentinels,
        )
    cluster = add_command("cluster", _cluster)
    cluster.add_argument("-k", type=int, required=True, help="the number of clusters")
    cluster.add_argument(
        "--dimensions",
        type=int,
        required=True,
        help="vectors of another length are left out",
    )
    cluster.add_argument("--rounds", type=int, default=10)
    cluster.add_argument(
        "--centroids",
        help="a further new folder, for the clusters' centroids, sizes and inertias",
    )
    cluster.add_argument(
        "--start", help="the centroids that an earlier run saved, to go on from"
    )
    add_command("assign", _assign).add_argument(
        "--centroids", required=True, help="the centroids that cluster saved"
    )
    add_command("index", _index)
    search = add_command("search", _search)
    search.add_argument("--index", required=True, help="the output of index")
    search.add_argument(
        "-k", type=int, default=5, help="the neighbours wanted for each query"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If the output directory already exists, fail without modifying it."""
    options = _build_parser().parse_args(argv)
    options.operator(
        build_session().read.parquet(options.input), options
    ).write.parquet(options.output)
