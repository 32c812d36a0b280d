"""Turn raw documents into training sequences: filter by quality, deduplicate documents and substrings, and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve their input columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.llm.bpe import BytePairCodec, get_tokenizer_path
from bracketloom.llm.near_duplicates import drop_near_duplicates
from bracketloom.llm.packing import pack_documents
from bracketloom.llm.quality import score_quality, train_quality_model
from bracketloom.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_corpus_table,
)
from bracketloom.llm.repeats import remove_repeats
from bracketloom.sources.workspace import materialize


def _pack_row_without_text() -> Column:
    """Wrap all columns in a struct to avoid name collisions with operator columns. Non-null text is emptied."""
    return F.struct("*").withField("text", F.substring("text", 1, 0))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the classifier trained on ``labels``.

    The classifier is trained on the labelled documents in ``sf_dir``. Each row is scored independently of its id
    and of other rows.
    """
    model = train_quality_model(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    scored_df = score_quality(
        docs.select("text", _pack_row_without_text().alias("row")),
        model,
        carry=("text", "row"),
    )
    return (
        scored_df.where("kept")
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep one lowest-id document per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, without splitting characters, and update ``n_chars``.

    Documents whose text is removed entirely are dropped. Documents with nothing removed are returned unchanged.
    """
    deduped_df = remove_repeats(
        docs, whole_characters=True, payload=_pack_row_without_text()
    )
    is_changed = F.col("n_removed") > 0
    text = F.concat("payload.text", F.col("kept").cast("string"))
    row = F.col("payload").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col("payload.n_chars"))
        )
    return (
        deduped_df.where(~is_changed | (F.col("n_removed") < F.col("n_bytes")))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4096 tokens and return each piece with its token ids and position."""
    pieces_df = pack_documents(
        docs, BytePairCodec(get_tokenizer_path(PACKING_TOKENIZER)), END_OF_DOCUMENT
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
