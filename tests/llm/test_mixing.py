"""Test per-source target sizes against iterative budget redistribution, and check systematic sampling properties."""

import math
from collections import Counter, defaultdict

import pytest

from ovenbird.llm import jobs, mixing
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_df,
    collect_rows,
)


def expected_target_sizes(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_valid_plan(plan_df, docs):
    expected_doc_sizes = sorted(
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, _, source in docs
    )
    sizes, rows_by_source, rows = Counter(), defaultdict(list), plan_df.collect()
    assert (
        sorted((row.doc_id, row.size, row.source) for row in rows) == expected_doc_sizes
    )
    for row in rows:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in expected_target_sizes(sizes).items():
        rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def make_default_plan(docs_df, seed=0):
    return mixing.plan_mix(docs_df, mixing.cycled_weights(3, 1, 2), 1.5, 2, seed)


@pytest.mark.side_by_side
def test_sample_corpus(spark, sample_dir, sample_documents):
    docs = [
        (doc["doc_id"], doc["text"], None, doc["source"]) for doc in sample_documents
    ]
    assert_valid_plan(jobs.source_mix(spark, sample_dir), docs)


@pytest.mark.side_by_side
def test_edge_case_rows(odd_docs):
    assert_valid_plan(
        make_default_plan(odd_docs),
        [doc for doc in EDGE_CASE_DOCUMENTS if doc[0] is not None],
    )


def test_skewed_source_sample_is_independent_of_partitioning(spark, settings):
    docs = [
        (n, "w " * (1 + n * n % 37), None, "hot" if n % 2 else f"s{n % 22}")
        for n in range(1500)
    ]
    baseline_rows = collect_rows(
        make_default_plan(make_df(spark, docs, DOCUMENT_SCHEMA))
    )
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    partitioned_plan_df = make_default_plan(make_df(spark, docs[::-1], DOCUMENT_SCHEMA))
    assert_valid_plan(partitioned_plan_df, docs)
    assert (
        collect_rows(partitioned_plan_df)
        == baseline_rows
        != collect_rows(
            make_default_plan(make_df(spark, docs, DOCUMENT_SCHEMA), seed=1)
        )
    )


@pytest.mark.side_by_side
def test_named_weights_produce_expected_source_counts(spark):
    docs_df = make_df(
        spark,
        [(n, "two words", None, "abbbbbcd"[n]) for n in range(8)],
        DOCUMENT_SCHEMA,
    )
    mixed_df = mixing.mix_sources(
        docs_df,
        mixing.named_weights({"a": 9, "b": 0.5, "c": -1}),
        budget=0.75,
        max_repeats=3,
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 3, "b": 3}


@pytest.mark.side_by_side
def test_mix_replicates_rows_as_planned_and_preserves_columns(odd_docs):
    mixed_df = mixing.mix_sources(odd_docs, mixing.cycled_weights(3, 1, 2), 1.5, 2)
    expected = [
        (n, "x")
        for n, copies in collect_rows(make_default_plan(odd_docs), "doc_id", "copies")
        for _ in range(copies)
    ]
    assert (
        mixed_df.columns == odd_docs.columns
        and collect_rows(mixed_df, "doc_id", "copies") == expected
    )


@pytest.mark.side_by_side
def test_documents_with_duplicate_ids_keep_separate_copy_counts(spark):
    docs_df = make_df(
        spark,
        [(1, "one", None, "a"), (1, "two", None, "a"), (1, "three", None, "unwanted")],
        DOCUMENT_SCHEMA,
    )
    mixed_df = mixing.mix_sources(docs_df, mixing.named_weights({"a": 1}), budget=2)
    assert Counter(row.text for row in mixed_df.collect()) == {"one": 2, "two": 2}


@pytest.mark.side_by_side
def test_empty_table(no_docs):
    assert collect_rows(make_default_plan(no_docs)) == []
