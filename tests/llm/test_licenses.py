"""Test license scanning against a brute-force comparison of every block with every template."""

import random
import re
from fractions import Fraction

import pytest

from ovenbird.llm import jobs, licenses
from ovenbird.llm.license_notices import PHRASES, TEMPLATES
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    DOCUMENTS_WITH_IDS,
    make_df,
    lower_ascii,
    collect_rows,
)

pytestmark = pytest.mark.side_by_side


def extract_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def find_all_matches(
    text, templates=TEMPLATES, threshold=licenses.CONTAINMENT_THRESHOLD
):
    template_words = [
        (label, set(extract_words(notice))) for label, notice in templates
    ]
    for block_index, sentence in enumerate(
        re.split(r"[.!?]\s|\n[ \t\r]*\n", text, flags=re.ASCII)
    ):
        block_words = set(extract_words(sentence))
        for template_index, (label, words) in enumerate(template_words):
            if words and Fraction(len(words & block_words), len(words)) >= Fraction(
                str(threshold)
            ):
                yield block_index, template_index, label, len(
                    words & block_words
                ) / len(words)


def expected_scan(doc_id, text):
    words = extract_words(text)
    template_matches = list(find_all_matches(text))
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    labels = [
        ",".join(sorted(label_set))
        for label_set in (
            phrase_labels,
            phrase_labels | {match[2] for match in template_matches},
        )
    ]
    score = (
        1.0
        if phrase_matches
        else max((match[3] for match in template_matches), default=0.0)
    )
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def test_detects_license_phrases_and_notices(spark):
    # Synthetic documents.
    docs = [
        (1, "Photo: CC-BY-NC 4.0. All\nrights... RESERVED; cc by"),
        (
            2,
            "Intro.\nPermission is granted, free of charge, to any\nperson obtaining a copy of this software.",
        ),
        (
            3,
            "Accby call rights reserved. The MIT press has a license. Released under protest.",
        ),
    ]
    assert collect_rows(
        licenses.scan_licenses(make_df(spark, docs, DOCUMENT_SCHEMA))
    ) == [
        (1, 11, 3, 1, 9, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (2, 16, 0, None, None, "", "mit", 14 / 15),
        (3, 13, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def generate_sentence(max_words):
        return " ".join(
            f"w{int(rng.paretovariate(0.6)) % 30}"
            for _ in range(rng.randint(0, max_words))
        )

    templates = [(f"t{index}", generate_sentence(16)) for index in range(25)]
    docs = [
        (doc_id, ". ".join(generate_sentence(40) for _ in range(4)))
        for doc_id in range(120)
    ]
    expected = [
        (doc_id, *match)
        for doc_id, text in docs
        for match in find_all_matches(text, templates, threshold)
    ]
    matches_df = licenses.find_matching_blocks(
        make_df(spark, docs, DOCUMENT_SCHEMA), templates, threshold
    )
    assert expected and sorted(collect_rows(matches_df)) == expected


def test_sample_corpus(spark, sample_dir, sample_documents):
    expected = sorted(
        expected_scan(doc["doc_id"], doc["text"]) for doc in sample_documents
    )
    assert collect_rows(jobs.license_scan(spark, sample_dir)) == expected


def test_edge_case_rows(odd_docs):
    assert collect_rows(licenses.scan_licenses(odd_docs)) == [
        expected_scan(*row) for row in DOCUMENTS_WITH_IDS
    ]


def test_empty_table(no_docs):
    assert collect_rows(licenses.scan_licenses(no_docs)) == []


def test_empty_phrases_and_templates(spark):
    result_df = licenses.scan_licenses(
        make_df(spark, [(1, "cc by")], DOCUMENT_SCHEMA), phrases={}, templates=[]
    )
    assert collect_rows(result_df) == [(1, 2, 0, None, None, "", "", 0.0)]
