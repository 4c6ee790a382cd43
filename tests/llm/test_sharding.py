"""Test shard assignment against a global prefix sum over all rows."""

import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from hullmark.llm import queries
from hullmark.llm.ordering import range_partition_and_sort, with_prefix_sums
from hullmark.llm.sharding import assign_shards, write_shards
from tests.helpers import read_raw_rows, collect_rows, settings, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_shard_slots(sizes, n_shards):
    next_slot, total_size = Counter(), sum(sizes)
    for size, end in zip(sizes, accumulate(sizes)):
        shard = (2 * end - size) * n_shards // (2 * total_size)
        yield shard, next_slot[shard]
        next_slot[shard] += 1


@pytest.mark.parametrize("n_shards", [1, 200])
def test_edge_case_rows_are_sharded_in_order_and_round_trip(
    spark, odd_docs, tmp_path, n_shards
):
    with settings(spark, NO_COALESCE_CONF):
        manifest_df = write_shards(
            assign_shards(odd_docs, n_shards), str(tmp_path / "shards")
        )
    rows = collect_rows(
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(EDGE_CASE_ROWS)
    ids = [row["doc_id"] for row in rows]
    sizes = [len((row["text"] or "").encode()) + 1 for row in rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
    assert [(row["shard"], row["slot"]) for row in rows] == list(
        expected_shard_slots(sizes, n_shards)
    )
    assert manifest_df.selectExpr("sum(n_docs)", "sum(size)").first() == (
        len(sizes),
        sum(sizes),
    )


def test_range_partitions_stay_balanced_with_skewed_key(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    with settings(spark, NO_COALESCE_CONF):
        rows = (
            with_prefix_sums(range_partition_and_sort(skewed_df, "key"), before=lit(1))
            .orderBy("key", "before")
            .collect()
        )
    assert [row.before for row in rows] == list(range(30_000))
    assert max(Counter(row.range_no for row in rows).values()) < 6000


def test_empty_input_and_invalid_shard_count(no_docs):
    assert assign_shards(no_docs).collect() == []
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(no_docs, 0)


def test_query_assigns_sixteen_shards_balanced_by_bytes(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"].encode())
        for row in read_raw_rows(sample_dir, "documents")
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", *shard_slot, None)
        for (doc_id, text), shard_slot in zip(
            docs, expected_shard_slots([len(text) + 1 for _, text in docs], 16)
        )
    ]
    assert collect_sorted_tuples(queries.document_shards(spark, sample_dir)) == expected
