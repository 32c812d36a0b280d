from __future__ import annotations

import random
import re
import textwrap
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bracketloom.llm import licenses
from bracketloom.llm.license_templates import (
    Template,
    read_templates,
    load_standard_templates,
)
from bracketloom.llm.licenses import LicenseMatcher, scan_licenses
from bracketloom.llm.queries import document_licenses
from bracketloom.llm.ragged import Ragged
from tests.llm.corpora import (
    make_edge_case_rows,
    make_corpus,
    apply_random_edits,
    generate_text,
    assert_rows_equal,
)

TEMPLATES = load_standard_templates()
FULL_TEXTS = {
    name: " ".join(text.split()) for name, text in TEMPLATES if 300 < len(text) < 3000
}
LONG_TEXTS = [template for template in TEMPLATES if len(template.text) >= 3000]
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}
NOTICE_VARIANTS = {
    "© 2020 — “UNDER the  MIT\nLicence”": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "SPDX-License-Identifier: MIT-0": "MIT-0",
    "Shared as CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
    "See https://creativecommons.org/licenses/by/4.0/": "CC-BY-4.0",
    "the GNU Lesser General Public License version 2.1": "LGPL-2.1",
    "the GNU General Public License, version 7": "GPL",
    "Released under the Imaginary License.": None,
    "She studied at MIT. All rights matter, and a license is reserved.": None,
}


def scan(text, threshold=0.9, templates=TEMPLATES):
    return LicenseMatcher(templates, threshold).scan(Ragged.of_bytes([text]))[0]


def reference_dice_coefficient(left, right):
    token_lists = [
        re.findall(r"(?:[a-z0-9]|(?<=\d)\.(?=\d))+", text.lower())
        for text in (left, right)
    ]
    left, right = (set(zip(tokens, tokens[1:])) for tokens in token_lists)
    return 2 * len(left & right) / (len(left) + len(right))


@pytest.mark.parametrize(
    ("notice", "name"), [*NOTICES.items(), *NOTICE_VARIANTS.items()]
)
def test_detects_notices_in_prose(notice, name):
    rng = random.Random(0)
    assert [
        match["license"]
        for match in scan(f"{generate_text(rng, 50)} {notice} {generate_text(rng, 50)}")
    ] == [name][: bool(name)]


def test_every_template_matches_its_own_license():
    results = LicenseMatcher(TEMPLATES, 0.9).scan(
        Ragged.of_bytes([text for _, text in TEMPLATES])
    )
    assert [(matches[0]["license"], matches[0]["dice"]) for matches in results] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize("name", FULL_TEXTS)
def test_edited_license_in_comment_matches_with_passage_dice_score(name):
    rng = random.Random(name)
    comment = textwrap.indent(
        textwrap.fill(apply_random_edits(rng, FULL_TEXTS[name], 2), 60), " * "
    )
    text = f"{generate_text(rng, 300)}\n/*\n{comment}\n */\n{generate_text(rng, 300)}"
    (match,) = scan(text)
    passage = text.encode()[match["start"] : match["end"]].decode()
    assert (
        match["license"] == name
        and 0.9
        <= match["dice"]
        == reference_dice_coefficient(passage, FULL_TEXTS[name])
        < 1
    )


@pytest.mark.parametrize("work", ["program", "library"])
@pytest.mark.parametrize(
    ("kind", "version", "name"),
    [
        ("", "1", "GPL-1.0"),
        ("", "2", "GPL-2.0"),
        ("", "3", "GPL-3.0"),
        ("Library", "2", "LGPL-2.0"),
        ("Lesser", "2.1", "LGPL-2.1"),
        ("Lesser", "3", "LGPL-3.0"),
        ("Affero", "3", "AGPL-3.0"),
    ],
)
def test_distinguishes_near_identical_gnu_headers(work, kind, version, name):
    header = f"""
        # This {work} is free software; you can redistribute it and/or modify it under the terms of the
        # GNU {kind} General Public License as published by the Free Software Foundation; either
        # version {version} of the License, or (at your option) any later version.
        #
        # This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        # the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        # GNU {kind} General Public License for more details.
    """
    assert [match["license"] for match in scan(header)] == [name]


def test_added_or_removed_clause_changes_detected_license():
    restricted_text = FULL_TEXTS["MIT"].replace(
        "THE SOFT", "The Software shall be used for Good, not Evil. THE SOFT", 1
    )
    unconditional_text = re.sub(r", provided that .* all copies", "", FULL_TEXTS["ISC"])
    assert [
        scan(text)[0]["license"] for text in (restricted_text, unconditional_text)
    ] == ["JSON", "0BSD"]


def test_template_pruning_preserves_full_text_matches():
    rng = random.Random(0)
    texts = [
        apply_random_edits(rng, text, num_edits)
        for text in FULL_TEXTS.values()
        for num_edits in range(0, 30, 2)
    ]
    texts += [
        text[: len(text) * tenths // 10]
        for text in FULL_TEXTS.values()
        for tenths in range(5, 10)
    ]
    for name, template in FULL_TEXTS.items():
        results = LicenseMatcher([Template(name, template)], 0.8).scan(
            Ragged.of_bytes(texts)
        )
        assert all(
            matches
            for text, matches in zip(texts, results)
            if reference_dice_coefficient(text, template) >= 0.8
        )


def reference_matches(tokens, templates, threshold):
    """Yield matches by comparing every passage with every template. Each character represents one word."""
    candidates, matched_positions = [], set()
    for name, template in templates.items():
        for first, last in combinations(range(len(tokens)), 2):
            passage_bigrams = set(pairwise(tokens[first : last + 1]))
            template_bigrams = set(pairwise(template))
            numerator = 2 * len(passage_bigrams & template_bigrams)
            denominator = len(passage_bigrams) + len(template_bigrams)
            candidates.append(
                (
                    Fraction(threshold) * denominator - numerator,
                    last,
                    first,
                    name,
                    numerator / denominator,
                )
            )
    for deficit, last, first, name, dice in sorted(candidates):
        if (
            deficit <= 0
            and tokens[first : first + 2] in templates[name]
            and matched_positions.isdisjoint(range(first, last))
        ):
            matched_positions.update(range(first, last))
            yield {
                "license": name,
                "dice": dice,
                "start": 2 * first,
                "end": 2 * last + 1,
            }


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("abcd", min_size=2, max_size=12), min_size=1, max_size=3),
    st.data(),
)
def test_scan_matches_brute_force_reference(template_texts, data):
    fragment_strategy = st.one_of(
        st.sampled_from([*template_texts, "xy" * 4]), st.text("abcdx", max_size=6)
    )
    tokens = "".join(data.draw(st.lists(fragment_strategy, max_size=6)))
    templates_by_name = dict(zip("ABC", template_texts))
    threshold = data.draw(st.sampled_from(["0.3", "0.6", "0.8", "0.9", "1"]))
    templates = [
        Template(name, " ".join(text)) for name, text in templates_by_name.items()
    ]
    assert scan(" ".join(tokens), float(threshold), templates) == list(
        reference_matches(tokens, templates_by_name, threshold)
    )


def test_repeated_inserted_line_counts_once_in_dice_score():
    text = FULL_TEXTS["MIT"].replace(
        "THE SOFTWARE IS", "Copyright 2020 by Some One. " * 10 + "THE SOFTWARE IS"
    )
    assert [(match["license"], match["dice"]) for match in scan(text)] == [
        ("MIT", reference_dice_coefficient(text, FULL_TEXTS["MIT"]))
    ]


@pytest.mark.parametrize(
    ("name", "text"), LONG_TEXTS, ids=[name for name, _ in LONG_TEXTS]
)
def test_long_license_matches_once_with_or_without_preamble(name, text):
    rng = random.Random(name)
    edited_text = f"{generate_text(rng, 100)} {apply_random_edits(rng, ' '.join(text.split()), 20)} {generate_text(rng, 100)}"
    assert [match["license"] for match in scan(edited_text)] == [name]


@pytest.mark.parametrize(
    "expression", ["MIT OR Apache-2.0", "Apache-2.0 OR MIT", "(Apache-2.0 AND MIT)"]
)
def test_detects_every_license_in_spdx_expression(expression):
    assert {
        match["license"] for match in scan(f"SPDX-License-Identifier: {expression}")
    } == {"MIT", "Apache-2.0"}


def test_detects_every_occurrence_of_repeated_license():
    assert [match["license"] for match in scan(f"{FULL_TEXTS['MIT']}\n" * 500)] == [
        "MIT"
    ] * 500


def test_prunes_candidate_templates_for_short_notice(monkeypatch):
    compared_templates = []
    monkeypatch.setattr(
        licenses,
        "matching_passages",
        lambda text, templates, _: compared_templates.extend(templates) or [],
    )
    scan("Released under the MIT License.")
    assert len(compared_templates) == 1


def test_threshold_is_inclusive_and_ties_break_by_name(tmp_path):
    for name in "BA":
        (tmp_path / f"{name}.txt").write_text("one two three four")
    templates = read_templates(tmp_path)
    assert scan("one two three", 0.8, templates) == [
        {"license": "A", "dice": 0.8, "start": 0, "end": 13}
    ]
    assert scan("one two three", 0.81, templates) == scan("one two", templates=[]) == []


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    trailing_license_row = (
        None,
        dict(rows)[101] + " All rights reserved. " + FULL_TEXTS["ISC"],
    )
    result_df = scan_licenses(
        make_corpus(spark, [*rows, trailing_license_row, trailing_license_row])
    ).select("doc_id", "license", "dice", "matches.license")
    expected_matches = [(None, "ISC", 1.0, ["ISC", "All-Rights-Reserved"])] * 2
    assert_rows_equal(
        result_df.collect(),
        [*expected_matches, *((doc_id, None, None, []) for doc_id, _ in rows)],
    )
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_sample_report_detects_expected_licenses(spark, sample_dir, sample_documents):
    rows = document_licenses(spark, sample_dir).collect()
    licenses_by_doc = {
        row.doc_id: {match.license for match in row.matches} for row in rows
    }
    assert licenses_by_doc == {
        doc_id: {NOTICES[notice] for notice in NOTICES if notice in text}
        for doc_id, text in sample_documents
    }
