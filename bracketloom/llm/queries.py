"""Queries that run each operator with production settings on the full tables at ``<data_dir>/<name>.parquet``.

The results are reports, with digests in place of the operators' output texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.llm.best_fit import tokenize_and_split, assign_pieces_to_sequences
from bracketloom.llm.bpe import (
    BytePairCodec,
    decode_ids,
    encode_texts,
    get_tokenizer_path,
)
from bracketloom.llm.clustering import cluster_vectors
from bracketloom.llm.collisions import SimilarityConfig
from bracketloom.llm.fill_in_middle import (
    assemble_documents,
    build_output_pieces,
    restore_source_order,
)
from bracketloom.llm.html_text import extract_text
from bracketloom.llm.licenses import scan_licenses
from bracketloom.llm.likelihood import score_documents, train_language_model
from bracketloom.llm.near_duplicates import near_duplicate_groups
from bracketloom.llm.neighbours import build_index, search_index
from bracketloom.llm.packing import pack_documents
from bracketloom.llm.pieces import PieceVocabulary
from bracketloom.llm.quality import score_quality, train_quality_model
from bracketloom.llm.repeats import remove_repeats
from bracketloom.llm.token_counts import count_tokens

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using a classifier trained on the ``labels`` table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 4096 tokens and return each piece's position and token id checksum."""
    codec = BytePairCodec(get_tokenizer_path(PACKING_TOKENIZER))
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), codec, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, keeping first occurrences, and report removals per document."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "largest_group",
    )


def visible_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return extract_text(
        read_corpus_table(spark, data_dir, "pages"), carry=("page_id", "url")
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on an 80% split of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(
        docs.where(~held_out),
        PieceVocabulary.from_sentencepiece(get_tokenizer_path(PIECE_MODEL)),
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "dice", "matches"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = PieceVocabulary.from_sentencepiece(get_tokenizer_path(PIECE_MODEL))
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        vocabulary,
        carry=("doc_id", "lang", "source"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER))
    encoded = encode_texts(read_corpus_table(spark, data_dir, "documents"), codec)
    passthrough_cols = ("doc_id", "n_tokens", "ids_sha256")
    decoded = decode_ids(
        encoded.withColumn("ids_sha256", F.sha2("ids", 256)), codec, passthrough_cols
    )
    return decoded.select(
        *passthrough_cols, F.sha2("text", 256).alias("decoded_sha256")
    )


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, with digests of the transformed and restored text."""
    restored = restore_source_order(
        build_output_pieces(read_corpus_table(spark, data_dir, "documents"))
    )
    return assemble_documents(restored, with_text=False).withColumnRenamed(
        "sha256", "restored_sha256"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of eight clusters, with inertia metrics and a centroid digest."""
    clustering = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), k=8, dimensions=64
    )
    clusters = clustering.clusters().withColumn(
        "centroid_sha256", F.sha2("centroid", 256)
    )
    return clustering.assignments.join(F.broadcast(clusters), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
        "rescans",
    )


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, splitting longer ones, and return piece positions and id checksums."""
    codec = BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER))
    pieces = tokenize_and_split(
        read_corpus_table(spark, data_dir, "documents"), codec, END_OF_DOCUMENT
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    )
