"""Read and write WARC 1.1 archives through a DataFrame of chunks.

A record consists of the rows that share a ``record_id``, numbered by ``chunk_no`` from 0, with ``is_last`` set on the
final row. Each row holds a bounded slice of the payload in ``data``, so a record is never assembled in memory: reads
buffer a few chunks at a time, and writes split each page into chunks before it leaves the JVM. Tasks stream the files
through pyarrow, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    greatest,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hullmark.functions.columns import evaluated_once
from hullmark.llm import warc_streams
from hullmark.llm.columns import bind_once, text_or_empty
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize
from hullmark.sources.files import exists, qualify_path

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 256 * 1024 * 1024
MANIFEST_FILENAME = "manifest.parquet"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> None:
    """Write a record for each row's ``page_id``, ``url`` and ``html`` into ``.warc.gz`` files in a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes a
    response record, and the others become revisit records that refer to it. The manifest (``MANIFEST_FILENAME``) is
    committed last and lists only files from successful tasks, so orphaned files from lost executors are never read.

    Null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``UNKNOWN_URL``. Spaces, tabs and line
    breaks in URLs are percent-encoded. Invalid UTF-8 is replaced with U+FFFD in URLs but preserved in payloads. Null
    ids sort last. Rows with the same id and payload produce duplicate records of the same type. Long pages produce
    more chunks. Other columns are ignored, and empty input writes no archive.
    """
    page_id = col("page_id").cast("bigint").alias("page_id")
    url = make_valid_utf8(
        when(text_or_empty("url") == "", UNKNOWN_URL).otherwise(text_or_empty("url"))
    )
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payloads = pages.select(
        page_id, url.alias("url"), text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = evaluated_once(
        payloads.withColumn("digest", sha2("payload", 256)), ["digest"]
    )

    first_page = F.min(
        struct(col("page_id").isNull().alias("is_null"), "page_id", "url")
    ).alias("original")
    dedup_candidates = payloads.where(length("payload") >= min_revisit_bytes)
    originals = (
        dedup_candidates.groupBy("digest")
        .agg(first_page, count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    records = join_lookup(
        payloads, materialize(originals, "originals"), ["digest"], "left"
    )
    uri = qualify_path(pages.sparkSession, folder)
    write = partial(
        warc_streams.write_chunks,
        folder=uri,
        archive_bytes=archive_bytes,
        level=compression_level,
    )
    files = _to_chunks(records, captured_at, chunk_bytes).mapInArrow(
        write, "name string, n_records long, n_bytes long"
    )
    files.write.parquet(f"{folder}/{MANIFEST_FILENAME}")


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read chunks from the archives in a folder's manifest, or from all its WARC files if there is no manifest.

    ``bytes_so_far`` and ``digest_so_far`` (SHA-256) are cumulative, so the last chunk describes the whole payload.
    That chunk also has a ``labelled_digest``, computed with the algorithm that the record declares, such as the base32
    SHA-1 used by most crawlers. The first and last chunks include the WARC and HTTP ``header``. A record without a
    payload has one empty chunk. A corrupt file fails the job with an error that names the file.
    """
    if exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        manifest = spark.read.schema("name string").parquet(
            f"{folder}/{MANIFEST_FILENAME}"
        )
        paths = manifest.select(
            concat(lit(f"{qualify_path(spark, folder)}/"), "name").alias("path")
        )
    else:
        files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
        paths = files.selectExpr("_metadata.file_path AS path")
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    read = partial(warc_streams.read_chunks, chunk_bytes=chunk_bytes)
    return partitioned_paths.mapInArrow(
        read, from_arrow_schema(warc_streams.CHUNK_SCHEMA)
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, using only its last chunk, and resolve each revisit to its original record.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload, and are null for a revisit whose
    original is missing. ``refers_to`` is the original's ``page_id``. ``is_intact`` compares the computed digest with
    the declared one. It is null if no digest is declared, the algorithm is unsupported, or a revisit uses a different
    digest format than its original.
    """
    declared_digest = lower(
        regexp_replace(_extract_header_field("WARC-Payload-Digest"), r"[=\s]+$", "")
    )
    summaries = chunks.where("is_last").select(
        "record_id",
        expr(
            "struct(bytes_so_far AS bytes, digest_so_far AS digest, labelled_digest AS labelled) AS payload"
        ),
        _extract_header_field("Page-ID").try_cast("bigint").alias("page_id"),
        _extract_header_field("WARC-Type").alias("record_type"),
        _extract_header_field("WARC-Target-URI").alias("url"),
        _extract_header_field("WARC-Refers-To").alias("original_id"),
        declared_digest.alias("stated_digest"),
    )
    records = materialize(summaries, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("payload")
    originals = (
        non_revisits.selectExpr(
            "record_id AS original_id", "page_id AS refers_to", "payload"
        )
        .join(revisits.select("original_id").distinct(), "original_id", "left_semi")
        .dropDuplicates(["original_id"])
    )
    resolved = join_lookup(
        revisits, materialize(originals, "originals"), ["original_id"], "left"
    )
    is_comparable = f"{_digest_format_sql('payload.labelled')} = {_digest_format_sql('stated_digest')}"
    return non_revisits.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload.bytes AS payload_bytes",
        "payload.digest AS payload_digest",
        "record_type",
        "refers_to",
        "url",
        "record_id",
        f"if({is_comparable}, payload.labelled = stated_digest, NULL) AS is_intact",
    )


def _digest_format_sql(digest_col: str) -> str:
    """Return SQL for a labelled digest's algorithm and length. The length identifies the encoding."""
    return (
        f"concat_ws(':', substring_index({digest_col}, ':', 1), length({digest_col}))"
    )


def _extract_header_field(name: str) -> Column:
    warc_header = substring_index("header", "\r\n\r\n", 1)
    return nullif(
        regexp_extract(warc_header, rf"\n(?i){name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can derive its original's record id without a lookup."""
    name_hash = sha2(concat_ws(":", "digest", page_id_col), 256)
    return regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _to_chunks(records: DataFrame, captured_at: str, chunk_bytes: int) -> DataFrame:
    """Split each record into ordered chunks. The order is preserved because no shuffle follows."""
    is_revisit = expr(
        "original IS NOT NULL AND original.page_id IS DISTINCT FROM page_id"
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original.page_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header).cast("bigint") + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)

    def split(payload: Column) -> Column:
        def to_chunk(start: Column, chunk_no: Column) -> Column:
            return struct(
                chunk_no.alias("chunk_no"),
                (length(payload) - start < chunk_bytes).alias("is_last"),
                when(chunk_no == 0, header).alias("header"),
                substring(payload, start, chunk_bytes).alias("data"),
            )

        return transform(
            sequence(lit(1), greatest(length(payload), lit(1)), lit(chunk_bytes)),
            to_chunk,
        )

    return records.withColumn("record_id", _record_id("page_id")).select(
        "record_id", inline(bind_once(body, split))
    )
