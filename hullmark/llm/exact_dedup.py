"""Exact duplicates, found by comparing recipes of content-defined chunks. Built-in functions only.

A text is cut where its own words say so, and its *recipe* lists the identifiers of its chunks in order. Chunks cross
the network once, to prove that no two different ones have the same identifier. From then on only recipes move, and
equal recipes mean equal texts with no trust in any hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat_ws,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    split,
    transform,
    xxhash64,
    zip_with,
)

from hullmark.functions.columns import evaluated_once
from hullmark.llm.columns import bind_once, text_or_empty
from hullmark.llm.selection import replicate_rows, row_key, mark_rows_to_keep
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize, scratch_tables

WORDS_PER_CHUNK = 256

# Every run of white space but a lone space, which needs no replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(
    docs: DataFrame, words_per_chunk: int = WORDS_PER_CHUNK
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are once each run of ASCII white space is one space; the digest is of that form. Of
    equal texts the row with the smallest ``doc_id`` is kept. A null text equals the empty one, a null id loses to
    any other, and of repeated rows exactly one is kept. Texts of any length are compared whole. Other columns are
    ignored, and an empty table gives an empty result.
    """
    return _compute_dedup_decisions(docs, words_per_chunk).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, words_per_chunk: int = WORDS_PER_CHUNK
) -> DataFrame:
    """The rows that ``find_exact_duplicates`` keeps, with all their columns unchanged."""
    return replicate_rows(docs, _compute_dedup_decisions(docs, words_per_chunk), "kept")


def split_content_defined_chunks(
    text: Column, words_per_chunk: int = WORDS_PER_CHUNK
) -> Column:
    """A text cut at the spaces whose two neighbouring words hash to a multiple of ``words_per_chunk``.

    An edit therefore changes only the chunks that it touches. Joined by spaces, the chunks give the text again.
    """

    def cut(words: Column) -> Column:
        def ends_chunk(count: Column) -> Column:
            return (
                xxhash64(words[count - 1], get(words, count)) % words_per_chunk == 0
            ) | (count == size(words))

        def chunks(ends: Column) -> Column:
            starts = F.slice(array_prepend(ends, 0), 1, size(ends))
            return zip_with(
                starts,
                ends,
                lambda start, end: concat_ws(
                    " ", F.slice(words, start + 1, end - start)
                ),
            )

        return bind_once(F.filter(sequence(lit(1), size(words)), ends_chunk), chunks)

    return bind_once(split(text, " "), cut)


def _digest(chunk: Column) -> Column:
    return xxhash64(chunk)


def _compute_dedup_decisions(docs: DataFrame, words_per_chunk: int) -> DataFrame:
    normal = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
        "text"
    )
    chunked = evaluated_once(
        docs.select(row_key(docs), "doc_id", normal), ["text"]
    ).select(
        monotonically_increasing_id().alias("row_id"),
        "row_key",
        "doc_id",
        sha2("text", 256).alias("text_sha256"),
        split_content_defined_chunks(col("text"), words_per_chunk).alias("chunks"),
    )
    with scratch_tables(docs.sparkSession, "chunks") as save:
        stored = save(chunked.withColumn("digests", transform("chunks", _digest)))
        recipes = materialize(_with_chunk_ids(stored), "recipes")
    return mark_rows_to_keep(recipes, "recipe")


def _with_chunk_ids(stored: DataFrame) -> DataFrame:
    """Replace chunks by identifiers: the digest, and the chunk's number among the different ones that share it."""
    uses = stored.select("row_id", posexplode("chunks").alias("chunk_no", "chunk"))
    digest = _digest(col("chunk")).alias("digest")
    shared = (
        uses.select("chunk")
        .distinct()
        .groupBy(digest)
        .count()
        .filter("count > 1")
        .select("digest")
    )
    contested = join_lookup(
        uses.select("*", digest),
        materialize(shared, "collisions"),
        ["digest"],
        "left_semi",
    )
    contested = materialize(contested, "collisions")

    number = (
        row_number()
        .over(Window.partitionBy("digest").orderBy("chunk"))
        .alias("variant")
    )
    variants = contested.select("digest", "chunk").distinct().select("chunk", number)
    by_row = join_lookup(contested, variants, ["chunk"]).groupBy("row_id")
    marks = by_row.agg(
        expr("map_from_entries(collect_list(struct(chunk_no, variant)))").alias(
            "variants"
        )
    )
    recipe = expr(
        "transform(digests, (digest, i) -> named_struct('digest', digest, 'variant', nvl(variants[i], 1)))"
    )
    marked = stored.drop("chunks").join(marks, "row_id", "left")
    return marked.withColumn("recipe", recipe).drop("digests", "variants")
