"""Tests for license scanning, using injected notices and a substring-search reference."""

import random

import pytest

from cartlake.llm import licenses, queries
from cartlake.llm.license_templates import COMMON_NOTICES
from cartlake.llm.licenses import BandingConfig, scan_licenses
from tests.llm.corpus import (
    documents,
    random_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, final_plan, make_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def names(scan_df):
    return [row.licenses for row in scan_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    "banding", [BandingConfig(), BandingConfig(window=4, piece=2, rows=2)]
)
def test_lsh_banding_meets_miss_probability_bound(banding):
    min_similarity = 1 / (banding.window + banding.piece - 1)
    assert (
        1 - min_similarity**banding.rows
    ) ** banding.bands <= banding.miss_probability


def test_each_notice_matches_only_its_license_at_every_alignment(spark):
    cases = [
        (
            f"{random_text(n, words_before)}\n{notice.upper()}\n{random_text(n, words_after)}",
            [name],
        )
        for n, (name, notices) in enumerate(COMMON_NOTICES.items())
        for notice in notices
        for words_before, words_after in [(0, 0), (1, 30), (2, 1), (3, 9), (100, 0)]
    ]
    texts, expected = zip(*cases)
    assert names(scan_licenses(documents(spark, texts))) == list(expected)


def test_containment_is_exact_and_scattered_fragments_do_not_match(spark):
    words = [f"term{n}" for n in range(102)]  # A synthetic license with 100 shingles.

    def replace_words(positions):
        return " ".join(
            "other" if n in positions else word for n, word in enumerate(words)
        )

    scattered = " ".join(
        f"{' '.join(words[n : n + 36])} {random_text(n, 700)}" for n in (0, 33, 66)
    )
    texts = [
        f"{random_text(0, 250)} {replace_words(range(10, 70, 10))}",
        replace_words(range(10, 80, 10)),
        scattered,
    ]
    result = scan_licenses(documents(spark, texts), {"Made-Up": [" ".join(words)]})
    matches = [
        list(map(tuple, row.matches)) for row in result.orderBy("doc_id").collect()
    ]
    assert matches == [[("Made-Up", 0.82, 82, 251, 352)], [], []]


def test_large_template_set_is_scanned_in_batches(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_SHELF_CHARACTERS", 400)
    templates = {f"Made-Up-{n}": [random_text(n, 20)] for n in range(5)}
    doc_licenses = [random.Random(n).sample(sorted(templates), n % 3) for n in range(9)]
    texts = [
        " and ".join(templates[name][0] for name in selected)
        for selected in doc_licenses
    ]
    result = scan_licenses(
        documents(spark, texts), templates, banding=BandingConfig(4, 4, 2, rows=2)
    )
    assert names(result) == list(map(sorted, doc_licenses))


def test_edge_case_rows(spark):
    notice = "All\r\nrights,  reserved"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, notice),
        (4, notice),
        (None, notice),
    ]
    rows += [
        (5, f"{random_text(1, 200_000)} {notice}"),
        (6, f"{notice} under the MIT license " * 500),
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows), "words license"
    )
    expected = [(1, []), (2, []), (3, []), (6, [ALL_RIGHTS_RESERVED, "MIT"])]
    expected += [(doc_id, [ALL_RIGHTS_RESERVED]) for doc_id in (4, 5, None)]
    assert_same_rows(scan_licenses(docs).drop("matches"), expected)


def test_tied_short_and_missing_templates_and_empty_input(spark):
    docs = documents(spark, ["one two three"])
    templates = {
        "A": ["one two three"],
        "B": ["One, two, three."],
        "C": ["one two", ""],
    }
    assert names(scan_licenses(docs, templates)) == [["A", "B"]]
    assert names(scan_licenses(docs, {})) == [[]]
    assert names(scan_licenses(documents(spark, []))) == []


def test_sample_data_matches_substring_search_without_python_udfs(spark, medium_dir):
    phrases = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        ALL_RIGHTS_RESERVED: "all rights reserved",
        "MIT": "under the mit license",
    }
    expected = [
        (
            doc["doc_id"],
            [name for name, phrase in phrases.items() if phrase in doc["text"].lower()],
        )
        for doc in read_table_rows(medium_dir, "documents")
    ]
    result = queries.document_licenses(spark, medium_dir).select("doc_id", "licenses")
    assert_same_rows(result, expected)
    assert not any(
        keyword in final_plan(result)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
