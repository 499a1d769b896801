"""Reader and writer for WARC 1.1 web archives, with one gzip member per record.

The writer finds duplicate payloads by aggregating on their digests and stores them as revisit records. The reader
scans each archive sequentially in a single task: it decompresses each member incrementally, frames the record by
its Content-Length and verifies its digests. I/O uses Spark's built-in data sources, so any Hadoop file system is
supported and failed tasks leave no partial output.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, sha2

from pawledger.llm.frames import clean_text
from pawledger.llm.workers import Columns, map_batches
from pawledger.operators.joins import look_up
from pawledger.storage import materialize
from pawledger.storage.files import escape_glob, glob_paths, qualify_path, rename

RECORD_COLUMNS = {
    "archive": "string",
    "offset": "bigint",
    "length": "bigint",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "url": "string",
    "page_id": "bigint",
    "refers_to": "bigint",
    "payload": "binary",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "error": "string",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 2**13
_BATCH_BYTES = 2**22

# Maps the Hadoop URI schemes that Arrow supports to their Arrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    level: int = 5,
) -> None:
    """Write a record for each ``page_id``, ``url`` and ``html`` to a new directory, one ``.warc.gz`` file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id is written as a
    response, and the others as revisits that refer to it. Page ids are stored in extension fields.

    A null html becomes an empty payload, a null url or id is omitted from the record, and whitespace in a url is
    percent-encoded. Rows that tie for the smallest id are all responses, and a null id ranks last. Payloads are
    never truncated. Empty input gives an archive with no records. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = clean_text("html").cast("binary")
    captures_df = pages.select(
        col("page_id").cast("bigint"),
        clean_text("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals_df = (
        captures_df.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("captures"))
    )
    duplicate_digests_df = materialize(
        originals_df.filter("captures > 1").drop("captures")
    )

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            members = (
                gzip.compress(_serialize_record(**capture, date=date), level, mtime=0)
                for capture in batch.to_pylist()
            )
            yield {"line": [_strip_trailing_zero(member) for member in members]}

    # The text data source writes each value's bytes unchanged, followed by the line separator.
    lines_df = map_batches(
        look_up(captures_df, duplicate_digests_df, ["digest"]),
        compress_records,
        "line binary",
    )
    lines_df.select(col("line").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    for part_path in glob_paths(spark, path, "part-*.txt"):
        rename(spark, part_path, part_path.removesuffix(".txt") + ".warc.gz")


def read_warc(
    spark: SparkSession,
    path: str,
    opener: Callable[[str], BinaryIO] | None = None,
    max_loaded_bytes: int = 2**28,
) -> DataFrame:
    """Recursively read the ``.warc.gz`` files at ``path``, returning one row of ``RECORD_COLUMNS`` per record.

    ``offset`` and ``length`` locate the record's gzip member. ``payload`` is the HTTP body, or the whole block for
    non-HTTP records. A revisit has no payload, but reports the original's ``payload_bytes`` and ``payload_digest``
    (lowercase hex). ``error`` is null if the framing and digests are valid. Corrupt data also yields a row with an
    error, and reading resumes at the next member. Empty files yield no rows.

    Spark loads an archive of up to ``max_loaded_bytes`` into memory as a single value. Larger ones are streamed record
    by record using Arrow's file systems and their credentials. For storage that Arrow does not support, pass an
    ``opener`` that maps a URI to a seekable stream. All archives are then streamed; without one they are all loaded.
    """
    files_df = spark.read.load(
        escape_glob(path),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else (opener or _open_archive)(archive)
                ) as stream:
                    yield from (
                        {"archive": archive, **record}
                        for record in read_records(stream)
                    )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    is_streamed = lit(opener is not None)
    if qualify_path(spark, path).partition(":")[0] in _ARROW_SCHEMES:
        is_streamed |= col("length") > max_loaded_bytes
    # Filters on length are pushed down to the binaryFile source, which applies them before opening a file.
    loaded_df = files_df.filter(~is_streamed).select("path", "content")
    streamed_df = files_df.filter(is_streamed).select("path")
    archives_df = loaded_df.unionByName(streamed_df, allowMissingColumns=True)
    return map_batches(
        archives_df, lambda batches: _batch_records(iter_records(batches)), schema
    )


def _open_archive(archive: str) -> BinaryIO:
    scheme, _, rest = archive.partition(":")
    file_system, path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"
    )
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def read_records(stream: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield the records of one archive in order, each as a dict of the ``RECORD_COLUMNS`` available for it."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        try:
            member, buffer = _decompress_member(buffer, stream)
            record = _parse_record(member) if member else None
        except (zlib.error, EOFError) as exc:
            buffer = _seek_next_member(stream, offset + 1)
            record = {"error": f"damaged gzip member: {exc}"}
        end = stream.tell() - len(buffer)
        if record:
            yield {"offset": offset, "length": end - offset, **record}
        offset = end


def _decompress_member(buffer: bytes, stream: BinaryIO) -> tuple[bytes, bytes]:
    """Decompress the gzip member that starts in ``buffer``, returning its content and any bytes read past its end."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunks = [decompressor.decompress(buffer)]
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise EOFError("the archive ends within it")
        chunks.append(decompressor.decompress(compressed))
    return b"".join(chunks), decompressor.unused_data


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip header and return the buffered bytes from there, or empty bytes if none."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_index:]
    return b""


def _parse_record(member: bytes) -> dict[str, object]:
    header, _, rest = member.partition(_BLANK_LINE)
    fields = _parse_headers(header)
    length = _parse_int64(fields.get("content-length"))
    if not header.startswith(b"WARC/") or length is None or length < 0:
        return {"error": "not a WARC record"}
    block = payload = rest[:length]
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    is_revisit = fields.get("warc-type") == "revisit"
    block_digest, payload_digest = (
        _digest(fields.get(f"warc-{part}-digest", "")) for part in ("block", "payload")
    )
    error_checks = {
        "the record does not end at its Content-Length": rest[length:] != _BLANK_LINE,
        "wrong block digest": not _digest_matches(block_digest, block),
        "wrong payload digest": not is_revisit
        and not _digest_matches(payload_digest, payload),
    }
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "refers_to": _parse_int64(fields.get("warc-refers-to-page-id")),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_int64(_parse_headers(http_header).get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": payload_digest and payload_digest[1].hex(),
        "error": next(
            (message for message, failed in error_checks.items() if failed), None
        ),
    }


def _parse_headers(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line into a dict keyed by lowercase name, joining folded lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _digest(field: str) -> tuple[str, bytes] | None:
    """Parse a hex or base32 digest into its algorithm and value. Return None if absent or the algorithm is unknown."""
    name, _, value = field.partition(":")
    algorithm = name.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    is_hex = len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size
    try:
        return algorithm, (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8), True)
        )
    except ValueError:
        return algorithm, b""


def _digest_matches(digest: tuple[str, bytes] | None, data: bytes) -> bool:
    return digest is None or hashlib.new(digest[0], data).digest() == digest[1]


def _batch_records(records: Iterable[dict[str, object]]) -> Iterator[Columns]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += record["length"] + len(record.get("payload") or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield {name: [row.get(name) for row in batch] for name in RECORD_COLUMNS}
            batch, batch_bytes = [], 0
    yield {name: [row.get(name) for row in batch] for name in RECORD_COLUMNS}


def _serialize_record(
    digest: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {record_page_id} {digest}').urn}>"

    is_revisit = original is not None and original != page_id
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        or None,
        "WARC-Page-ID": page_id,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields |= {
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Page-ID": original,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the last byte of a gzip member, which the NUL line separator restores on write.

    That byte is the most significant byte of the uncompressed size, so it is zero for records under 16 MiB. Larger
    records are padded with an empty member, which readers skip.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
