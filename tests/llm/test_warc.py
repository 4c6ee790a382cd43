"""Test WARC archives with round trips and a minimal independent parser. All pages and corrupt files are synthetic."""

import gzip
import tracemalloc
from base64 import b32encode
from collections import Counter
from hashlib import md5, sha1, sha256
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hullmark.llm import queries, queries_sql, warc, warc_streams
from tests.brute_force import group
from tests.helpers import read_raw_rows, collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    make_documents_df,
    min_non_null_id,
)

PAGES = [
    *EDGE_CASE_ROWS,
    *(
        (page_id, "é" * 50, "https://a.example/ é\r\nWARC-Type: revisit")
        for page_id in (1003, 1001, 1002)
    ),
    *((page_id, "x" * 99, None) for page_id in (1004, 1005)),
    (1006, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n", None),
    (1007, "y" * 2 * 4096, None),
]
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def to_pages_df(docs_df):
    return docs_df.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url", "key": "digest"}
    )


def expected_records(pages):
    for payload, rows in group(pages, lambda row: (row[1] or "").encode()).items():
        canonical_id = min_non_null_id(row[0] for row in rows)
        for page_id, *_ in rows:
            type_and_ref = (
                ("revisit", canonical_id)
                if len(payload) >= 100 and page_id != canonical_id
                else ("response", None)
            )
            yield page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref


def make_warc_record(block, kind="resource"):
    header = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_warc_file(path):
    return warc_streams.read_chunks(
        [pa.record_batch({"path": [str(path)]})], warc.CHUNK_BYTES
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "first crawl"
    warc.write_archives(
        to_pages_df(make_documents_df(spark, PAGES)),
        str(archive_dir),
        chunk_bytes=1000,
        archive_bytes=20_000,
    )
    return archive_dir


def test_records_round_trip_and_orphaned_file_is_ignored(spark, folder):
    (folder / "lost.warc").write_bytes(b"WARC/1.1\r\nWARC-Ty")
    records_df = warc.list_records(warc.read_chunks(spark, str(folder)))
    assert Counter(collect_sorted_tuples(records_df, *RECORD_COLUMNS)) == Counter(
        expected_records(PAGES)
    )
    assert records_df.filter("is_intact IS NOT TRUE").isEmpty()


def test_chunks_have_bounded_size_and_running_digest(spark, folder):
    chunks = collect_rows(
        warc.read_chunks(spark, str(folder), chunk_bytes=4096)
        .distinct()
        .orderBy("chunk_no")
    )
    payloads = set()
    for record_chunks in group(chunks, lambda chunk: chunk["record_id"]).values():
        for chunk_no, (chunk, payload_prefix) in enumerate(
            zip(record_chunks, accumulate(part["data"] for part in record_chunks))
        ):
            assert (chunk["chunk_no"], chunk["is_last"]) == (
                chunk_no,
                chunk is record_chunks[-1],
            ) and len(chunk["data"]) <= 4096
            assert (chunk["bytes_so_far"], chunk["digest_so_far"]) == (
                len(payload_prefix),
                sha256(payload_prefix).hexdigest(),
            )
        payloads.add(payload_prefix)
    assert payloads == {(html or "").encode() for _, html, _ in PAGES}


def test_archives_are_readable_by_independent_parser(folder):
    paths = list(folder.glob("*.warc.gz"))
    record_ids = []
    original_ids = set()
    remaining = b"".join(gzip.decompress(path.read_bytes()) for path in paths)
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (
            version == "WARC/1.1"
            and remaining.startswith(b"HTTP/1.1 200")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        assert (
            len(fields) == len(lines)
            and {"WARC-Type", "WARC-Date", "WARC-Target-URI"} <= fields.keys()
        )
        record_ids.append(fields["WARC-Record-ID"])
        original_ids.add(fields.get("WARC-Refers-To", record_ids[-1]))
        remaining = remaining[length + 4 :]
    assert (
        len(record_ids) == len(PAGES)
        and original_ids <= set(record_ids)
        and len(paths) > 3
    )


def test_reads_third_party_archives_without_manifest(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(make_warc_record(b"made up", "warcinfo"))
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(make_warc_record(b"\xff\0") + make_warc_record(b"", "revisit"))
    )
    records_df = warc.list_records(warc.read_chunks(spark, str(tmp_path)))
    assert collect_sorted_tuples(records_df, "record_type", "payload_bytes") == [
        ("resource", 2),
        ("revisit", None),
        ("warcinfo", 7),
    ]


def test_verifies_third_party_digests(spark, tmp_path):
    payload = b"made up " * 100
    expected_by_digest = {
        f"sha1:{b32encode(sha1(payload).digest()).decode()}": True,
        f"sha1:{b32encode(sha1(b'other').digest()).decode()}": False,
        f"SHA1:{sha1(payload).hexdigest().upper()}": True,
        f"md5:{b32encode(md5(payload).digest()).decode()}": True,
        f"sha256:{b32encode(sha256(payload).digest()).decode()}": True,
        f"sha256:{sha256(b'other').hexdigest()}": False,
        f"blake3:{sha256(payload).hexdigest()}": None,
        "": None,
    }
    raw_records = (
        make_warc_record(payload, str(i)).replace(
            b"\r\n", f"\r\nWARC-Payload-Digest: {digest}\r\n".encode(), 1
        )
        for i, digest in enumerate(expected_by_digest)
    )
    (tmp_path / "foreign.warc").write_bytes(b"".join(raw_records))
    records_df = warc.list_records(
        warc.read_chunks(spark, str(tmp_path), chunk_bytes=64)
    )
    assert [
        row.is_intact for row in records_df.orderBy("record_type").collect()
    ] == list(expected_by_digest.values())


def test_invalid_utf8_is_preserved_in_payload_and_replaced_in_url(spark, tmp_path):
    warc.write_archives(
        spark.sql("SELECT 1 page_id, string(X'61FF') url, string(X'FFFE') html"),
        str(tmp_path),
    )
    (record,) = warc.list_records(warc.read_chunks(spark, str(tmp_path))).collect()
    assert (record.url, record.payload_digest) == (
        "a\N{REPLACEMENT CHARACTER}",
        sha256(b"\xff\xfe").hexdigest(),
    )


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_warc_record(bytes(100_000_000)), 1)
    )
    tracemalloc.start()
    sizes = [
        size
        for batch in read_warc_file(tmp_path / "huge.warc.gz")
        for size in batch["bytes_so_far"].to_pylist()
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == 100_000_000 and peak_bytes < 40_000_000


@pytest.mark.parametrize(
    "content",
    [
        make_warc_record(b"abc")[:-5],
        make_warc_record(b"abc").replace(b": 3", b": 2"),
        b"<html>\n\n",
    ],
)
def test_corrupt_file_error_includes_file_name(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match="bad.warc is damaged"):
        list(read_warc_file(tmp_path / "bad.warc"))


def test_empty_input_returns_no_records(spark, no_docs, tmp_path):
    warc.write_archives(to_pages_df(no_docs), str(tmp_path))
    assert warc.list_records(warc.read_chunks(spark, str(tmp_path))).collect() == []


def test_query_archives_every_page(spark, sample_dir):
    pages = [
        (row["page_id"], row["html"]) for row in read_raw_rows(sample_dir, "pages")
    ]
    assert collect_sorted_tuples(
        queries.archived_pages(spark, sample_dir), *RECORD_COLUMNS
    ) == sorted(expected_records(pages))


def test_query_revisit_records_match_reference_sql(spark, tmp_path):
    page_rows = [
        {"page_id": page_id, "html": html, "url": url}
        for page_id, (_, html, url) in enumerate(PAGES)
    ]
    pq.write_table(pa.Table.from_pylist(page_rows), tmp_path / "pages.parquet")
    assert_equals_sql(
        queries.archived_pages(spark, str(tmp_path)),
        queries_sql.ARCHIVED_PAGES,
        tmp_path,
        "pages",
    )
