"""Tests for license detection, using synthetic documents with embedded license notices."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.alignment import align_in_band
from tallyhouse.llm.license_templates import Template, common_templates, read_templates
from tallyhouse.llm.licenses import TemplateIndex, winnow
from tests.llm.support import prose, read_rows

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def render_template(template: Template) -> str:
    return template.text.replace("{", "").replace("}", "").strip().rstrip("./")


def get_longest_license_text(license_id: str) -> str:
    return max(
        (render_template(t) for t in common_templates() if t.license == license_id),
        key=len,
    )


@pytest.fixture(scope="module")
def scan():
    index = TemplateIndex(common_templates(), min_coverage=0.8)

    def find_matches(*texts: str) -> list[list[tuple]]:
        return [
            [
                (m["license"], m["coverage"], text[m["span_start"] : m["span_end"]])
                for m in matches
            ]
            for text, matches in zip(texts, index.scan(pa.array(texts)).to_pylist())
        ]

    return find_matches


def test_license_spans_finds_all_notices_without_false_positives(spark, corpus_dir):
    expected = Counter()
    for row in read_rows(corpus_dir):
        text = row["text"] or ""
        matches = [
            (license_id, 1.0, text.index(notice), text.index(notice) + len(notice))
            for notice, license_id in NOTICES.items()
            if notice in text
        ]
        expected.update((row["doc_id"], *match) for match in matches or [(None,) * 4])
    assert Counter(queries.license_spans(spark, corpus_dir).collect()) == expected


def test_each_template_matches_only_its_own_license(scan):
    templates = common_templates()
    texts = [
        f"é\N{PILL} {prose(1, 30)}\n{render_template(t)}\n{prose(2, 30)}"
        for t in templates
    ]
    assert scan(*texts) == [[(t.license, 1.0, render_template(t))] for t in templates]


def test_detects_edited_license_comment_in_long_text(scan):
    words = get_longest_license_text("MIT").upper().split()
    words[20:23], words[70:70], words[120] = (
        [],
        ["(see", "the", "note", "below)"],
        "nobody",
    )
    edited = "\n # ".join(words)
    [[(license_id, coverage, span)]] = scan(f"{prose(1, 50_000)} {edited} {prose(2)}")
    assert (license_id, span) == ("MIT", edited) and 0.95 < coverage < 1


def test_long_custom_template_aligns_across_paragraph_sized_gaps(tmp_path):
    words = prose(5, 3000).split()
    (tmp_path / "Long-1.0.txt").write_text(" ".join([*words[:9], "{year}", *words[9:]]))
    (tmp_path / "Long-2.0.txt").write_text(" ".join([*words[:2700], prose(6, 300)]))
    (tmp_path / "notes.md").write_text("no template")
    edited = " ".join(
        [*words[:800], *words[950:2000], prose(7, 200), *words[2000:]]
    ).rstrip(".")
    text = f"Terms: {edited}"

    index = TemplateIndex(read_templates(str(tmp_path)), 0.8)
    [[match]] = index.scan(pa.array([text])).to_pylist()
    assert (match["license"], text[match["span_start"] : match["span_end"]]) == (
        "Long-1.0",
        edited,
    )
    assert match["coverage"] == pytest.approx(2850 / 3001)


def test_multiple_notices_are_reported_in_order(scan):
    [matches] = scan("All rights reserved. " * 3 + "Shared under the MIT licence.")
    assert [span for _, _, span in matches] == [
        *["All rights reserved"] * 3,
        "under the MIT licence",
    ]


def test_near_misses_are_not_reported(scan):
    near_misses = [
        "Released under the Example License",
        "This work is licensed under the GNU General Public License, version 9",
        "Licensed under the GNU Lesser General Public License, version 2",
        "All rights are not reserved",
        get_longest_license_text("ISC")[:90],
        "This text ends with all rights",
        "reserved for the next text",
    ]
    assert scan(*near_misses) == [[]] * len(near_misses)


def test_rejects_invalid_templates():
    for templates in ([], [Template("X", "too short")]):
        with pytest.raises(ValueError):
            TemplateIndex(templates, 0.8)


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.array([5, 3, 9, 3, 8, 7, 6, 9, 1, 4])
    assert winnow(hashes, 4).tolist() == [3, 6, 8]


def best_local_alignment_score(template: list[int], words: list[int]) -> int:
    best_score, prev_row = 0, [0] * (len(words) + 1)
    for template_word in template:
        row = [0]
        for j, word in enumerate(words):
            diagonal_score = prev_row[j] + (2 if template_word == word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_wide_band_alignment_matches_smith_waterman():
    rng = random.Random(1)
    for _ in range(200):
        template, words = (
            rng.choices(range(4), k=rng.randint(1, 14)) for _ in range(2)
        )
        limits = (np.array([0]), np.array([len(words)]))
        no_phrases = np.zeros(len(template), int)
        arrays = np.array(template), no_phrases, np.array(words)
        alignment = align_in_band(*arrays, places=np.array([0]), limits=limits, band=14)
        score = alignment.score[0]
        span = words[max(0, alignment.first[0]) : alignment.last[0] + 1]
        assert (
            score
            == best_local_alignment_score(template, words)
            == best_local_alignment_score(template, span)
        )
