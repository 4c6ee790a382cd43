"""Pipeline from raw documents to training sequences: quality filtering, exact and near dedup, mixing and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return rows of ``docs`` with every column unchanged, regardless of its name. Any column may be null, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hullmark.llm.exact_dedup import drop_exact_duplicates
from hullmark.llm.mixing import mix_sources
from hullmark.llm.quality import drop_low_quality
from hullmark.llm.queries import TRAINING_MIX, pack_documents
from hullmark.llm.simhash import drop_near_duplicates
from hullmark.session import materialize
from hullmark.sources.tables import spread, table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a rejected source."""
    return drop_low_quality(spread(docs), host="source")


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row with the smallest id, even if rows are identical."""
    return drop_exact_duplicates(spread(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster. Keep one row with the smallest id, even if rows are identical."""
    return drop_near_duplicates(spread(docs), shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. A row appears up to three times and keeps its id."""
    return mix_sources(spread(docs), TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a sequence. Copies of a document are packed independently."""
    return pack_documents(spread(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
