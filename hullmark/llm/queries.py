"""Queries that run the text operators with default settings on a data directory. Each takes ``(spark, data_dir)``.

Large outputs, such as texts and token ids, are reported as digests. Call the operator directly for the full values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from hullmark.llm import warc
from hullmark.llm.exact_dedup import find_exact_duplicates
from hullmark.llm.mixing import MixConfig, plan_mix
from hullmark.llm.packing import pack_pieces
from hullmark.llm.quality import evaluate_quality
from hullmark.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from hullmark.llm.sharding import assign_shards
from hullmark.llm.simhash import find_near_duplicates
from hullmark.llm.token_counts import count_tokens, read_piece_scores
from hullmark.llm.tokenizing import tokenize_documents
from hullmark.session import new_scratch_path
from hullmark.sources.tables import spread, table_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), scale=1.0, max_copies=3)
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small for the scan to use every core."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` into sequences of ``SEQUENCE_TOKENS``, replacing token ids with their CRC-32."""
    pieces = tokenize_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and tokens, using a unigram model over a public vocabulary."""
    piece_scores = read_piece_scores(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_corpus(spark, data_dir), piece_scores)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether its source is rejected, and whether it is kept."""
    return evaluate_quality(read_corpus(spark, data_dir), host="source")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_dir)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.list_records(warc.read_chunks(spark, archive_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards.

    The sharding strategy (``law``) balances shards by bytes, so adding a shard moves every boundary.
    """
    return assign_shards(
        spark.read.parquet(table_path(data_dir, "documents")), n_shards=16
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(nvl(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its source's target."""
    return plan_mix(read_corpus(spark, data_dir), TRAINING_MIX)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_corpus(spark, data_dir))
