"""Test SimHash clustering against bit-by-bit reference fingerprints and all-pairs Hamming distances."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from ovenbird.llm import jobs, simhash
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    DOCUMENTS_WITH_IDS,
    make_df,
    find_connected_components,
    generate_text,
    collect_rows,
)


def compute_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes))
        or "0",
        2,
    )


def expected_components(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def to_signed_int64(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


@pytest.mark.side_by_side
def test_sample_corpus(spark, sample_dir, sample_documents):
    fingerprints = {
        doc["doc_id"]: compute_simhash(doc["text"]) for doc in sample_documents
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in expected_components(fingerprints).items()
    )
    assert collect_rows(jobs.simhash_near_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize("shared_blocks", [1, 3])
def test_dense_clusters_transitive_chains_and_borderline_pairs(
    spark, monkeypatch, settings, shared_blocks
):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(shared_blocks)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    values = [flip_random_bits(2**64 - 1, rng.randint(0, 4)) for _ in range(150)]
    for _ in range(60):
        values.append(flip_random_bits(values[-1], 4))
    for distance in [4, 5] * 100:
        values += [
            base_fingerprint := rng.getrandbits(64),
            flip_random_bits(base_fingerprint, distance),
        ]
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    fingerprints_df = make_df(
        spark,
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
        "doc_id long, fingerprint long",
    )
    components_df = simhash.cluster_fingerprints(fingerprints_df, 4, shared_blocks)
    assert dict(
        collect_rows(components_df, "doc_id", "component_id")
    ) == expected_components(fingerprints)


@pytest.mark.side_by_side
def test_edge_case_rows(odd_docs):
    fingerprints = {
        doc_id: compute_simhash(text) for doc_id, text in DOCUMENTS_WITH_IDS
    }
    roots = expected_components(fingerprints)
    assert (fingerprints[1], roots[3], roots[4], roots[10]) == (0, 1, -7, 9)
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), roots[doc_id])
        for doc_id, _ in DOCUMENTS_WITH_IDS
    ]
    assert collect_rows(simhash.find_near_duplicate_groups(odd_docs)) == expected


@pytest.mark.side_by_side
def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(3000, seed=1)
    docs_df = make_df(
        spark,
        [(3, text + "more"), (2, text), (2, text), (1, generate_text(3000, seed=2))],
        DOCUMENT_SCHEMA,
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_rows(
        deduplicated_df, "doc_id"
    ) == [(1,), (2,)]


@pytest.mark.side_by_side
def test_empty_table(no_docs):
    assert collect_rows(simhash.find_near_duplicate_groups(no_docs)) == []
