"""Test SimHash fingerprints and near-duplicate groups against naive bit counting and all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from hullmark.llm import queries, simhash
from hullmark.llm.simhash import find_near_duplicates, link_fingerprints
from tests.brute_force import group
from tests.helpers import read_raw_rows, settings, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, min_non_null_id, split_words


def compute_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(fingerprints, max_distance=3):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, pairs)


def expected_groups(rows):
    doc_fingerprints = [(row[0], compute_simhash(row[1])) for row in rows]
    roots = brute_force_clusters({fingerprint for _, fingerprint in doc_fingerprints})
    for members in group(doc_fingerprints, lambda row: roots[row[1]]).values():
        yield from (
            (*member, min_non_null_id(doc_id for doc_id, _ in members), len(members))
            for member in members
        )


def test_edge_case_document_groups_match_brute_force(odd_docs):
    actual = collect_sorted_tuples(find_near_duplicates(odd_docs))
    expected = [
        (doc_id, to_signed_int64(fingerprint), *rest)
        for doc_id, fingerprint, *rest in expected_groups(EDGE_CASE_ROWS)
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    canonical_rows = [row for row in actual if row[4]]
    assert all(row[0] == row[2] for row in canonical_rows) and sum(
        row[3] for row in canonical_rows
    ) == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "max_distance, block", [(0, 1024), (2, 1024), (3, 1024), (3, 8), (6, 50)]
)
def test_index_clusters_match_brute_force(spark, monkeypatch, max_distance, block):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", block)
    monkeypatch.setattr(simhash, "TALLY_ENTRIES", 5000)
    rng = random.Random(max_distance)

    def flip_bits(value, bits):
        return to_signed_int64(value ^ sum(1 << bit for bit in bits))

    fingerprints = {
        flip_bits(0, rng.sample(range(30), rng.randrange(8))) for _ in range(200)
    }
    for _ in range(400):
        base, byte_indices = rng.getrandbits(64), rng.sample(
            range(8), max_distance + rng.randrange(2)
        )
        fingerprints |= {
            to_signed_int64(base),
            flip_bits(base, [8 * byte + rng.randrange(8) for byte in byte_indices]),
        }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        fingerprints_df = spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        )
        edges = link_fingerprints(fingerprints_df, max_distance).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, max_distance
    )


def test_empty_input_and_unsupported_max_distance(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        link_fingerprints(no_docs, 7)


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_raw_rows(sample_dir, "documents")
    ]
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id, _ in expected_groups(rows)
    )
    actual_df = queries.near_duplicate_groups(spark, sample_dir)
    assert (
        collect_sorted_tuples(actual_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
