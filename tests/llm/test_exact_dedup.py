"""Test chunk-based exact deduplication against full-text comparison."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col, length

from ovenbird.llm import exact_dedup, jobs, jobs_sql
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    DOCUMENTS_WITH_IDS,
    LONG_TEXT,
    make_df,
    lower_ascii,
    generate_text,
    collect_rows,
)


def expected_groups(docs):
    rows = []
    for doc_id, text in docs:
        group_ids = [
            other_id
            for other_id, other_text in docs
            if lower_ascii(other_text) == lower_ascii(text)
        ]
        digest = sha256(lower_ascii(text).encode()).hexdigest()
        rows.append(
            (doc_id, max(group_ids), len(group_ids), doc_id == max(group_ids), digest)
        )
    return rows


@pytest.mark.side_by_side
def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = sorted(conn.sql(jobs_sql.EXACT_DUPLICATES).fetchall())
    assert collect_rows(jobs.exact_duplicates(spark, sample_dir)) == expected


@pytest.mark.side_by_side
def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [
        LONG_TEXT,
        "Something new in front. " + LONG_TEXT,
        "",
        ".",
        "\n\n..",
        "🍕" * 700,
    ]
    chunked_df = make_df(spark, enumerate(texts), DOCUMENT_SCHEMA).withColumn(
        "text", exact_dedup.split_content_chunks(col("text"))
    )
    chunks = [row[1] for row in collect_rows(chunked_df)]
    assert ["".join(parts) for parts in chunks] == texts and all(chunks)
    assert len(chunks[0]) > 100 and len(set(chunks[0]) - set(chunks[1])) <= 2


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "chunk_hash", lambda chunk: (length(chunk) % 2).cast("long")
    )
    docs = list(
        enumerate(
            [generate_text(200, seed % 20) for seed in range(30)]
            + ["ab", "ba", "AB", ""]
        )
    )
    assert collect_rows(
        exact_dedup.find_exact_duplicate_groups(make_df(spark, docs, DOCUMENT_SCHEMA))
    ) == expected_groups(docs)


@pytest.mark.side_by_side
def test_edge_case_rows(odd_docs):
    assert collect_rows(
        exact_dedup.find_exact_duplicate_groups(odd_docs)
    ) == expected_groups(DOCUMENTS_WITH_IDS)


@pytest.mark.side_by_side
def test_deduplication_keeps_all_columns_and_one_row_per_text(odd_docs):
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "kept_id") == [
        (doc_id, "x") for doc_id in (*range(2, 11), 2**62)
    ]


@pytest.mark.side_by_side
def test_case_sensitive_matching(spark):
    docs_df = make_df(spark, [(1, "Abc"), (2, "abc"), (3, "Abc")], DOCUMENT_SCHEMA)
    groups_df = exact_dedup.find_exact_duplicate_groups(docs_df, ignore_case=False)
    assert collect_rows(groups_df, "doc_id", "keep_id") == [(1, 3), (2, 2), (3, 3)]


@pytest.mark.side_by_side
def test_empty_table(no_docs):
    assert collect_rows(exact_dedup.find_exact_duplicate_groups(no_docs)) == []
