"""End-to-end tests that chain CLI commands and verify the data they write."""

import numpy as np
from tokenizers import Tokenizer

from hullmark.llm import queries
from hullmark.llm.cli import main
from hullmark.session import get_shared_dir
from hullmark.sources.files import list_names
from tests.llm.corpus import make_documents_df


def test_deduplicates_shards_and_packs_documents(spark, tmp_path):
    tokenizer_path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    make_documents_df(
        spark, [(1, "Fair winds", "a"), (2, "Fair  winds", "a")]
    ).write.parquet(f"{tmp_path}/raw")
    main(["drop-duplicates", f"{tmp_path}/raw", f"{tmp_path}/distinct"])
    main(["shard", f"{tmp_path}/distinct", f"{tmp_path}/shards", "--shards", "2"])
    main(
        [
            "pack",
            f"{tmp_path}/shards",
            f"{tmp_path}/packed",
            "--tokenizer",
            tokenizer_path,
            "--end-id",
            "13",
        ]
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/packed").collect()
    assert (
        Tokenizer.from_file(tokenizer_path).decode(
            np.frombuffer(sequence.ids, "<u4").tolist()
        )
        == "Fair winds."
    )


def test_warc_round_trip_returns_pages_as_chunks(spark, tmp_path):
    spark.sql(
        "SELECT 1 AS page_id, 'https://a.example' AS url, '<p>Ahoy' AS html"
    ).write.parquet(f"{tmp_path}/pages")
    main(["write-warc", f"{tmp_path}/pages", f"{tmp_path}/archives"])
    main(["read-warc", f"{tmp_path}/archives", f"{tmp_path}/chunks"])
    assert [
        chunk.data for chunk in spark.read.parquet(f"{tmp_path}/chunks").collect()
    ] == [b"<p>Ahoy"]


def test_command_leaves_no_intermediate_data_in_shared_dir(spark, tmp_path):
    make_documents_df(
        spark, [(1, "Fair winds", "a"), (2, "Foul weather", "a")]
    ).write.parquet(f"{tmp_path}/raw")
    entries_before = list_names(spark, get_shared_dir(spark))
    main(["shard", f"{tmp_path}/raw", f"{tmp_path}/shards"])
    assert (
        list_names(spark, get_shared_dir(spark)) == entries_before
        and spark.read.parquet(f"{tmp_path}/shards").count() == 2
    )
