"""Executor-side WARC I/O: stream chunk rows to and from files, one chunk at a time."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from itertools import chain, count

import pyarrow as pa
from pyarrow import fs

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "header": pa.string(),
        "labelled_digest": pa.string(),
    }
)
MAX_HEADER_BYTES = 16 * 1024 * 1024
EXTRA_DIGEST_ALGORITHMS = ("md5", "sha1", "sha512")

_BATCH_BYTES = 4 * 1024 * 1024
_BUFFER_BYTES = 1024 * 1024
_RECORD_END = b"\r\n\r\n"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def write_chunks(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's records as one gzip member each, and yield a manifest row after closing each file.

    File names are unique per attempt, so a retried or speculative task never overwrites another attempt's files.
    """
    file_system, root = _resolve_filesystem(folder)
    columns = ("chunk_no", "is_last", "header", "data")
    chunks = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*(batch[name] for name in columns))
    )
    for first_chunk in chunks:
        name, n_records, n_bytes = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        file_system.create_dir(root)
        with file_system.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for chunk_no, is_last, header, data in chain([first_chunk], chunks):
                if chunk_no == 0:
                    compressor = zlib.compressobj(level, wbits=31)
                    n_bytes += file.write(compressor.compress(header.encode()))
                n_bytes += file.write(compressor.compress(data))
                if is_last:
                    n_bytes += file.write(
                        compressor.compress(_RECORD_END) + compressor.flush()
                    )
                    n_records += 1
                    if n_bytes >= archive_bytes:
                        break
        yield pa.record_batch(
            {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def read_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the files at a task's paths into size-bounded batches with ``CHUNK_SCHEMA``."""
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        file_system, path = _resolve_filesystem(uri)
        rows, buffered_bytes = [], 0
        with file_system.open_input_stream(path, compression=None) as file:
            stream = io.BufferedReader(file, _BUFFER_BYTES)
            try:
                for row in _iter_chunk_rows(
                    gzip.open(stream) if path.endswith(".gz") else stream, chunk_bytes
                ):
                    rows.append(row)
                    buffered_bytes += len(row["data"]) + len(row["header"] or "")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{uri} is damaged: {error}") from error
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _read_header(stream: io.BufferedIOBase, max_bytes: int) -> bytes:
    """Read lines up to and including the next empty line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header) >= MAX_HEADER_BYTES:
        raise ValueError("a header does not end")
    return bytes(header)


def _get_header_field(header: str, name: str) -> str:
    match = re.search(rf"(?i)\n{name}:(.*)", header)
    return match[1].strip() if match else ""


def _format_digest(algorithm: str, digest: bytes, declared_digest: str) -> str:
    """Format as lowercase ``algorithm:digest``, using base32 if ``declared_digest`` has that length, otherwise hex."""
    is_base32 = len(declared_digest.rstrip("=")) == -(-8 * len(digest) // 5)
    return f"{algorithm}:{b32encode(digest).decode().rstrip('=').lower() if is_base32 else digest.hex()}"


def _iter_chunk_rows(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[dict]:
    while header := _read_header(stream, MAX_HEADER_BYTES).decode(errors="replace"):
        record_id = _get_header_field(header, "WARC-Record-ID")
        length = int(_get_header_field(header, "Content-Length") or -1)
        if not header.startswith("WARC/") or length < 0:
            raise ValueError("a record lacks its version or length")
        algorithm, _, declared_digest = (
            _get_header_field(header, "WARC-Payload-Digest").lower().partition(":")
        )
        if _get_header_field(header, "Content-Type").startswith("application/http"):
            http_header = _read_header(stream, min(length, MAX_HEADER_BYTES))
            header = header + http_header.decode(errors="replace")
            length = length - len(http_header)
        sha256, bytes_read = hashlib.sha256(), 0
        checksum = (
            hashlib.new(algorithm, usedforsecurity=False)
            if algorithm in EXTRA_DIGEST_ALGORITHMS
            else sha256
        )
        for chunk_no in count():
            data = stream.read(read_size := min(chunk_bytes, length - bytes_read))
            for hasher in {sha256, checksum}:
                hasher.update(data)
            bytes_read += read_size
            is_last = bytes_read == length
            if (
                len(data) < read_size
                or is_last
                and stream.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise ValueError(f"record {record_id} does not have its stated length")
            values = record_id, chunk_no, is_last, data, bytes_read, sha256.hexdigest()
            labelled = (
                _format_digest(checksum.name, checksum.digest(), declared_digest)
                if is_last
                else None
            )
            yield dict(
                zip(
                    CHUNK_SCHEMA.names,
                    (*values, header if chunk_no == 0 or is_last else None, labelled),
                )
            )
            if is_last:
                break
