"""Small test corpora and related helpers. All text is synthetic, including the malformed samples."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS\n",
    "Ünïcödé  naïve ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} 中文字符 😀😀",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE} wide \x85 next\x1c \x00nul",
    "it's  they'll 're 12.5% <b>#*$&|</b>",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>\n\n",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "address block bounds cluster content copy digest distance document end facts group ids kept key label length lot "
    "matches n n_bytes n_tokens n_words node offset owner payload piece pieces position quality rank root row score "
    "serial shard start title vector weight width word"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "ing",
        "st",
        "re",
        "tion",
        "é",
        "ou",
        "ble",
        "ka",
        "mi",
        "ß",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(30):x}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of doc_id and text, plus extra columns whose names collide with operator columns."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def make_edge_case_rows(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a very long text, a very long word, a duplicate row, a duplicate id and a null id."""
    rng = random.Random(seed)
    duplicate_row = (100, generate_text(rng, 70))
    long_rows = [(101, generate_text(rng, 200_000)), (102, "ab" * 4000)]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        *long_rows,
        (100, generate_text(rng, 60)),
        (None, generate_text(rng, 80)),
    ]


def assert_rows_equal(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB over the documents and embeddings tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
