"""Detect license texts and notices by comparing documents to templates with the Dice coefficient of word bigrams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.batches import Columns, map_texts
from bracketloom.llm.license_templates import Template, load_standard_templates
from bracketloom.llm.passages import min_shared_bigrams, matching_passages
from bracketloom.llm.ragged import Ragged, concat_ranges, run_offsets
from bracketloom.llm.words import lower_ascii, ngram_hashes, split_words, word_bounds

# Equivalent spellings. Both sides of each pair have the same length to preserve byte offsets.
_SPELLING_VARIANTS = {"licenc": "licens", "authoris": "authoriz", "organis": "organiz"}

_MATCHES_SCHEMA = (
    "matches array<struct<license: string, dice: double, start: long, end: long>>"
)


class _NormalisedTexts:
    """Texts represented as word bigrams, ignoring case and punctuation.

    Words are runs of letters and digits. A period between digits is kept so that a version number is one word.
    """

    def __init__(self, texts: Ragged):
        binary_texts = lower_ascii(texts).to_binary()
        for variant, canonical in _SPELLING_VARIANTS.items():
            binary_texts = pc.replace_substring(binary_texts, variant, canonical)
        texts = Ragged.from_binary(binary_texts)
        content = texts.values
        is_digit = content - np.uint8(ord("0")) < 10
        word_mask = is_digit | (content - np.uint8(ord("a")) < 26) | (content >= 0x80)
        word_mask[1:-1] |= (content[1:-1] == ord(".")) & is_digit[:-2] & is_digit[2:]
        boundaries = np.concatenate([texts.offsets[:-1], texts.offsets[1:] - 1])[
            np.tile(texts.lengths > 0, 2)
        ]
        word_mask[boundaries] &= content[boundaries] != ord(".")
        # These UTF-8 lead bytes start Latin-1 symbols and Unicode quotes, dashes and symbols.
        for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
            word_mask.put(
                np.flatnonzero(content == lead_byte)[:, None] + np.arange(size),
                False,
                mode="clip",
            )
        words = split_words(texts, word_mask)
        self.bigrams = ngram_hashes(words.hashes(), 2)
        self._starts, self._ends = word_bounds(texts, word_mask)
        self._first_words = words.codes.offsets
        self._first_bytes = texts.offsets

    def byte_span(self, row: int, first: int, last: int) -> tuple[int, int]:
        """Return the start and end byte offsets of bigrams ``first`` through ``last`` in the text at ``row``."""
        word_offset = self._first_words[row]
        byte_offset = self._first_bytes[row]
        return int(self._starts[word_offset + first] - byte_offset), int(
            self._ends[word_offset + last + 1] - byte_offset
        )


class LicenseMatcher:
    """Match texts to license templates using bigram sets and an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        templates = sorted(templates)
        bigrams = _NormalisedTexts(
            Ragged.of_bytes([template.text for template in templates])
        ).bigrams
        codes, unique_bigrams = pd.factorize(bigrams.values)
        pairs = np.unique(np.column_stack([codes, bigrams.row_numbers()]), axis=0)
        self._names = [template.license for template in templates]
        self._threshold = threshold
        self._known = pd.Index(unique_bigrams)
        self._sets = [
            np.unique(template_codes)
            for template_codes in Ragged(codes, bigrams.offsets)
        ]
        self._least_shared = min_shared_bigrams(
            np.array([len(bigram_set) for bigram_set in self._sets]), threshold
        )
        self._holders = Ragged(pairs[:, 1], run_offsets(pairs[:, 0]))

    def scan(self, texts: Ragged) -> list[list[dict]]:
        """Return each text's matches, best first. Where matches overlap, keep only the best."""
        normalised = _NormalisedTexts(texts)
        results = [[] for _ in range(len(texts))]
        codes = Ragged(
            self._known.get_indexer(normalised.bigrams.values),
            normalised.bigrams.offsets,
        )
        for row, template_ids in self._candidates(codes):
            candidates = {
                i: (len(self._sets[i]), np.isin(codes[row], self._sets[i]))
                for i in template_ids.tolist()
            }
            for passage in matching_passages(
                normalised.bigrams[row], candidates, self._threshold
            ):
                start, end = normalised.byte_span(row, passage.first, passage.last)
                name = self._names[passage.template]
                results[row].append(
                    {"license": name, "dice": passage.dice, "start": start, "end": end}
                )
        return results

    def _candidates(self, codes: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Return (row, template ids) pairs for texts and templates that share enough bigrams for a possible match."""
        hits = np.flatnonzero(codes.values >= 0)
        rows = np.searchsorted(codes.offsets, hits, side="right") - 1
        rows, bigrams = np.divmod(np.unique(rows << 32 | codes.values[hits]), 1 << 32)
        template_counts = self._holders.lengths[bigrams]
        template_ids = self._holders.values[
            concat_ranges(self._holders.offsets[bigrams], template_counts)
        ]
        pairs, shared_counts = np.unique(
            np.repeat(rows, template_counts) << 32 | template_ids, return_counts=True
        )
        rows, template_ids = np.divmod(
            pairs[shared_counts >= self._least_shared[pairs % (1 << 32)]], 1 << 32
        )
        row_offsets = run_offsets(rows)
        return zip(rows[row_offsets[:-1]], Ragged(template_ids, row_offsets))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.9,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find passages matching the ``templates`` anywhere in each document's ``text``, in a single scan.

    A passage matches if the Dice coefficient between its word bigram set and the template's is at least
    ``threshold``. Size bounds prune most templates and passages; no other pruning is applied. Where matches
    overlap, the one that exceeds the threshold by more bigrams is kept. Ties are broken by earliest end,
    then longest passage, then license name in alphabetical order.

    Null or empty texts have no matches. Duplicate rows and rows with null ids each produce a result.
    Empty input produces empty output.

    Returns:
        The ``carry`` columns; all matches (license, dice, and start and end byte offsets), best first;
        and the best match's license and dice, which are null if there is no match.
    """
    matcher = LicenseMatcher(
        load_standard_templates() if templates is None else templates, threshold
    )

    def scan_batch(texts: Ragged) -> Columns:
        return {"matches": matcher.scan(texts)}

    best_match = F.get("matches", 0)
    return map_texts(docs, scan_batch, _MATCHES_SCHEMA, carry).withColumns(
        {"license": best_match.license, "dice": best_match.dice}
    )
