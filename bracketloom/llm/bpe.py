"""Byte-level BPE encoding and decoding.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers, which is
the format training data loaders read. Use ``unpack_ids`` to convert them to an array.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bracketloom.llm.batches import MEGABYTE, Columns, map_texts
from bracketloom.llm.merges import TOKEN_ID_DTYPE, MergeTable
from bracketloom.llm.ragged import Ragged, lengths_to_offsets, segment_sums
from bracketloom.llm.words import SPACE, split_before, is_space

# The regex that the ByteLevel pre-tokenizer uses to split text into words.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WHITESPACE_FINAL_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)

# UTF-8 bytes of visible ASCII and of Latin and Cyrillic letters, which behave the same in all Unicode versions.
_PLAIN_BYTES = [*range(0x21, 0x7F), *range(0x80, 0xC0), *range(0xC3, 0xCA), 0xD0, 0xD1]

_LOWERCASE = {"type": "Lowercase"}
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
)
_PROBE_TEXT = "It's One of  the\ttests.\n\n With 12345 odd bits:\r\nété ! "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible bytes map to themselves; the rest are numbered from U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE]
    remapped = sorted(set(range(256)) - set(visible))
    return {byte: byte for byte in visible} | dict(enumerate(remapped, 256))


def _get_pretokenizer_pattern(spec: dict) -> str:
    """Return the regex that the pre-tokenizer uses to match words."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "The tokenizer is not supported: its words must be the bytes of a pattern's matches."
    )


def _get_normalizers(spec: dict) -> list[dict]:
    normalizer = spec["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("The tokenizer is not supported: its model must be plain BPE.")
    if any(step not in _SUPPORTED_NORMALIZERS for step in _get_normalizers(spec)):
        raise ValueError(
            "The tokenizer is not supported: it may only compose, lower the case and collapse spaces."
        )
    unsupported_flags = (
        "lstrip",
        "rstrip",
        "single_word",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if any(
        regex.search(r"\s", token["content"]) or any(map(token.get, unsupported_flags))
        for token in added_tokens
    ):
        raise ValueError(
            "The tokenizer is not supported: its added tokens must be matched just as they are written."
        )


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file. The file is only needed on the driver.

    Raises:
        ValueError: If the file uses a feature for which the ids would differ from the ``tokenizers`` library's.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        hf_tokenizer = Tokenizer.from_str(content)
        _check_supported(spec)
        self._words = regex.compile(_get_pretokenizer_pattern(spec))
        self._lowers = _LOWERCASE in _get_normalizers(spec)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_tokens = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._is_plain = np.isin(np.arange(256), _PLAIN_BYTES)
        self._is_plain[[token.encode()[0] for token in self._special]] = False

        model = spec["model"]
        self._alphabet = _byte_alphabet()
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._merges = MergeTable(
            vocab,
            [
                pair.split(" ") if isinstance(pair, str) else pair
                for pair in model["merges"]
            ],
        )
        symbols = [chr(code) for code in sorted(self._alphabet, key=self._alphabet.get)]
        self._byte_ids, self._last_byte_ids = np.array(
            [
                [vocab[symbol + suffix] for symbol in symbols]
                for suffix in ("", word_suffix)
            ]
        )
        id_to_bytes = {
            token_id: self._spelling(token, word_suffix)
            for token, token_id in (vocab | self._special).items()
        }
        self._spellings = Ragged.of_bytes(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)]
        )

        hf_tokenizer.no_padding()
        hf_tokenizer.no_truncation()
        expected = hf_tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(Ragged.of_bytes([_PROBE_TEXT])).values.tolist() != expected:
            raise ValueError(
                "The tokenizer is not supported: its words must end where white space begins."
            )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text to token ids. Texts are split before whitespace, and each distinct chunk is encoded once."""
        chunks = split_before(
            texts, is_space(texts.values), unless_after=_WHITESPACE_FINAL_BYTES
        )
        encoded = [
            self._encode_chunks(batch)
            for batch in chunks.distinct.portions(MEGABYTE // 4)
        ]
        return chunks.spelled_with(Ragged.stack(encoded, TOKEN_ID_DTYPE))

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids to text.

        Unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and the end-of-word suffix becomes a space.
        """
        clipped_ids = np.minimum(ids.values, len(self._spellings) - 1)
        return self._spellings.take(clipped_ids).joined(ids.offsets).to_strings()

    def _spelling(self, token: str, word_suffix: str = "") -> bytes:
        if token in self._special:
            return token.encode()
        stem = token.removesuffix(word_suffix)
        return stem.translate(self._alphabet).encode("latin-1") + b" " * (stem != token)

    def _encode_chunks(self, chunks: Ragged) -> Ragged:
        needs_fallback = ~self._is_plain[chunks.values]
        needs_fallback[chunks.offsets[:-1]] &= (
            chunks.values[chunks.offsets[:-1]] != SPACE
        )
        is_plain = segment_sums(needs_fallback, chunks.offsets) == 0
        indices = np.flatnonzero(is_plain), np.flatnonzero(~is_plain)
        pretokenized = self._split_plain(chunks.take(indices[0])), self._split_any(
            chunks.take(indices[1])
        )
        encoded = [
            self._merges.apply(words).joined(word_offsets)
            for words, word_offsets in pretokenized
        ]
        return Ragged.stack(encoded, TOKEN_ID_DTYPE).take(
            np.argsort(np.concatenate(indices))
        )

    def _unmerged(self, words: Sequence[str | bytes]) -> Ragged:
        word_bytes = Ragged.of_bytes(words)
        ids = self._byte_ids[word_bytes.values].astype(np.int32)
        last_indices = word_bytes.offsets[1:] - 1
        ids[last_indices] = self._last_byte_ids[word_bytes.values[last_indices]]
        return Ragged(ids, word_bytes.offsets)

    def _split_plain(self, chunks: Ragged) -> tuple[Ragged, np.ndarray]:
        """Pre-tokenize plain chunks by regex. Return the words (one id per byte) and each chunk's word offset."""
        strings = chunks.to_strings()
        matches = list(
            map(
                self._words.findall,
                map(str.lower, strings) if self._lowers else strings,
            )
        )
        return self._unmerged(list(chain.from_iterable(matches))), lengths_to_offsets(
            list(map(len, matches))
        )

    def _split_any(self, chunks: Ragged) -> tuple[Ragged, np.ndarray]:
        """Like ``_split_plain``, but use the configured normalizer and pre-tokenizer, with one id per special token."""
        words, word_offsets, special_ids = [], [0], {}
        for chunk in chunks.to_strings():
            for segment in self._special_tokens.split(chunk):
                if segment in self._special:
                    special_ids[len(words)] = self._special[segment]
                    words.append(b" ")
                else:
                    normalized = (
                        self._normalizer.normalize_str(segment)
                        if self._normalizer
                        else segment
                    )
                    words += [
                        self._spelling(word)
                        for word, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            word_offsets.append(len(words))
        ids = self._unmerged(words)
        ids.values[ids.offsets[list(special_ids)]] = list(special_ids.values())
        return ids, np.array(word_offsets)


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each full ``text`` in a single scan, returning the ``carry`` columns, n_tokens and the packed ids.

    The ids match the ``tokenizers`` library: the lowest-ranked merge applies first, ties go to the leftmost
    pair, and a literal special token in the text maps to its id. A null or empty text has no ids.
    Duplicate rows and null ids are preserved. Empty input produces empty output.
    """

    def encode_batch(texts: Ragged) -> Columns:
        ids = codec.encode(texts)
        return {"n_tokens": ids.lengths, "ids": ids.to_binary()}

    return map_texts(
        docs, encode_batch, "n_tokens long, ids binary", carry, batch_bytes=6 * MEGABYTE
    )


def decode_ids(
    encoded: DataFrame, codec: BytePairCodec, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the packed ``ids``, returning the ``carry`` columns and the text.

    Special tokens are included, and null decodes to an empty string.
    """

    def decode_batch(packed_ids: Ragged) -> Columns:
        return {
            "text": codec.decode(
                Ragged.from_binary(packed_ids.to_binary(), TOKEN_ID_DTYPE)
            )
        }

    return map_texts(encoded, decode_batch, "text string", carry, column="ids")


def unpack_ids(ids: Column) -> Column:
    """Convert packed token ids to an array of integers."""

    def read_id(_: Column, index: Column) -> Column:
        big_endian = F.concat(
            *(F.substring(ids, 4 * index + byte, 1) for byte in (4, 3, 2, 1))
        )
        return F.conv(F.hex(big_endian), 16, 10).cast("long")

    return F.transform(
        F.array_repeat(F.lit(0), (F.length(ids) / 4).cast("int")), read_id
    )
