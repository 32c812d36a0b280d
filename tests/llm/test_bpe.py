from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.normalizers import NFKC
from tokenizers.pre_tokenizers import Whitespace

from bracketloom.llm import merges
from bracketloom.llm.bpe import (
    BytePairCodec,
    decode_ids,
    encode_texts,
    get_tokenizer_path,
    unpack_ids,
)
from bracketloom.llm.merges import MAX_LINEAR_SCAN_LENGTH
from bracketloom.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    byte_pair_round_trip,
)
from bracketloom.llm.ragged import Ragged
from bracketloom.session import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    measure_peak_memory,
    assert_rows_equal,
)

CODEC = BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER))
REFERENCE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
WORD_CODEC = BytePairCodec(get_tokenizer_path(PACKING_TOKENIZER))
REFERENCE_WORD_TOKENIZER = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\N{EM SPACE}",
    "\x1c",
    "'s",
    "'",
    "the",
    "A",
    "é",
    "1",
    "!",
    "<|endoftext|>",
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(texts):
    encoded = CODEC.encode(Ragged.of_bytes(texts))
    assert [ids.tolist() for ids in encoded] == list(map(library_ids, texts))
    assert CODEC.decode(encoded) == texts
    expected_word_codec_ids = [
        encoding.ids
        for encoding in REFERENCE_WORD_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        ids.tolist() for ids in WORD_CODEC.encode(Ragged.of_bytes(texts))
    ] == expected_word_codec_ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=10
        ).map("".join),
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert_encoding_matches_reference(texts)


def test_encodes_unicode_characters_next_to_letters_digits_and_spaces():
    characters = map(chr, [*range(0x3100), *range(0xE000, 0x30000, 97)])
    assert_encoding_matches_reference(
        [
            f"a{char}B 1{char}2 {char}{char} !{char}'s{char} \n{char}"
            for char in characters
        ]
    )


def test_encodes_words_around_linear_scan_threshold():
    rng = random.Random(0)
    lengths = [
        MAX_LINEAR_SCAN_LENGTH - 1,
        MAX_LINEAR_SCAN_LENGTH,
        MAX_LINEAR_SCAN_LENGTH + 1,
        20_000,
    ]
    alphabets = ["a", "ab", "etaoinsh", "=-", " ", "\n", "0123", "中文é"]
    assert_encoding_matches_reference(
        [
            "".join(rng.choices(alphabet, k=length))
            for length in lengths
            for alphabet in alphabets
        ]
    )


@pytest.mark.parametrize("stretch", [1, 5, 70])
def test_long_word_encoding_is_independent_of_chunk_boundaries(monkeypatch, stretch):
    monkeypatch.setattr(merges, "STRETCH_BYTES", stretch)
    rng = random.Random(stretch)
    alphabets = [
        "a",
        "ab",
        "etaoinsh",
        "-",
        "=-",
        ["inter", "nation", "al", "ly"],
        "中文é",
    ]
    assert_encoding_matches_reference(
        ["".join(rng.choices(alphabet, k=400)) for alphabet in alphabets]
    )


def test_long_word_encoding_has_bounded_peak_memory():
    word = Ragged.of_bytes(["-" * 200_000])
    assert measure_peak_memory(lambda: CODEC.encode(word)) < 50 * len(word.values)


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    encoded_df = encode_texts(make_corpus(spark, rows), CODEC)
    actual = [
        (row.doc_id, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in encoded_df.collect()
    ]
    assert_rows_equal(
        actual, [(doc_id, len(ids := library_ids(text)), ids) for doc_id, text in rows]
    )
    assert_rows_equal(
        decode_ids(encoded_df, CODEC).collect(),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decoding_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(0)
    id_lists = [
        [],
        [50256, 99_999, 64],
        *(
            [rng.randrange(upper_bound) for _ in range(30)]
            for upper_bound in (256, 50257) * 20
        ),
    ]
    rows = [*enumerate(np.array(ids, "<u4").tobytes() for ids in id_lists), (-1, None)]
    encoded_df = create_small_df(spark, rows, "doc_id long, ids binary")
    expected = [
        *enumerate(
            REFERENCE_TOKENIZER.decode_batch(id_lists, skip_special_tokens=False)
        ),
        (-1, ""),
    ]
    assert_rows_equal(decode_ids(encoded_df, CODEC).collect(), expected)
    assert_rows_equal(
        encoded_df.select("doc_id", unpack_ids(F.col("ids"))).collect(),
        [*enumerate(id_lists), (-1, None)],
    )


def test_empty_table(spark):
    assert (
        decode_ids(encode_texts(make_corpus(spark, []), CODEC), CODEC).collect() == []
    )


@pytest.mark.parametrize(
    ("part", "other"),
    [
        ("normalizer", NFKC()),
        ("pre_tokenizer", Whitespace()),
        ("model", WordLevel({"a": 0}, unk_token="a")),
    ],
)
def test_rejects_unsupported_tokenizers(tmp_path, part, other):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    setattr(tokenizer, part, other)
    tokenizer.save(path := str(tmp_path / "changed.json"))
    with pytest.raises(ValueError, match="not supported"):
        BytePairCodec(path)


def test_byte_pair_round_trip_on_sample_data(spark, sample_dir, sample_documents):
    def make_expected_row(doc_id, text):
        ids = np.array(library_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert_rows_equal(
        byte_pair_round_trip(spark, sample_dir).collect(),
        [make_expected_row(*row) for row in sample_documents],
    )
