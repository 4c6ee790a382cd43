"""Tests for exact deduplication against a reference that groups by whitespace-normalized text."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, crc32

from hullmark.llm import exact_dedup, queries, queries_sql
from hullmark.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.brute_force import group
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    collect_document_rows,
    generate_text,
    min_non_null_id,
)

DUPLICATE_GROUPS = group(
    EDGE_CASE_ROWS, lambda row: re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")
)


@pytest.mark.parametrize(
    "n_digests", [None, 3], ids=["a good hash", "a hash that always collides"]
)
def test_groups_duplicates_by_normalized_text(odd_docs, monkeypatch, n_digests):
    if n_digests:
        monkeypatch.setattr(
            exact_dedup, "_digest", lambda chunk: crc32(chunk) % n_digests
        )
    expected = Counter(
        (
            doc_id,
            keep_id,
            len(ids),
            i == ids.index(keep_id),
            sha256(text.encode()).hexdigest(),
        )
        for text, rows in DUPLICATE_GROUPS.items()
        for ids in [[row[0] for row in rows]]
        for keep_id in [min_non_null_id(ids)]
        for i, doc_id in enumerate(ids)
    )
    assert Counter(collect_sorted_tuples(find_exact_duplicates(odd_docs))) == expected


def test_keeps_one_full_row_per_group_without_broadcast(odd_docs, as_if_huge):
    expected = [
        min(rows, key=lambda row: (row[0] is None, row[0] or 0))
        for rows in DUPLICATE_GROUPS.values()
    ]
    assert Counter(collect_document_rows(drop_exact_duplicates(odd_docs))) == Counter(
        expected
    )


def test_chunking_is_lossless_and_stable_under_edits(spark):
    text = generate_text(1, 5000)
    texts_df = spark.createDataFrame(
        [(text,), (f"A new start. {text}",), ("",), (" a  b ",)], "text string"
    )
    chunks = dict(
        texts_df.select("text", split_content_defined_chunks(col("text"), 32)).collect()
    )
    assert all(" ".join(parts) == original for original, parts in chunks.items())
    assert (
        len(chunks[text]) > 100
        and len(set(chunks[text]) - set(chunks[f"A new start. {text}"])) <= 1
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        queries.exact_duplicate_groups(spark, sample_dir),
        queries_sql.EXACT_DUPLICATE_GROUPS,
        sample_dir,
    )
