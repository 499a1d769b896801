"""Tests for writing and reading WARC files. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from urllib.parse import urlparse

import pytest

from pawledger.llm.warc import read_records, read_warc, write_warc
from pawledger.session import default_setting
from tests.support import make_df, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(
    body: bytes,
    length: int | None = None,
    digest_of: bytes | None = None,
    field: str = "Payload",
) -> bytes:
    """Build a gzipped record as third-party tools write it, with a Base32 SHA-1 digest and a folded header line."""
    digest = base64.b32encode(
        hashlib.sha1(body if digest_of is None else digest_of).digest()
    ).decode()
    lines = [
        "WARC/1.0",
        "warc-type:",
        "\tresource",
        f"WARC-{field}-Digest: sha1:{digest}",
    ]
    header = "\r\n".join(
        [*lines, f"Content-Length: {len(body) if length is None else length}"]
    )
    return gzip.compress(header.encode() + b"\r\n\r\n" + body + b"\r\n\r\n")


def test_payloads_round_trip_and_duplicates_refer_to_smallest_page_id(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    html_by_id = {
        9: large,
        4: large,
        None: large,
        1: small,
        2: small,
        3: None,
        5: warc_like,
        6: "y" * 2**24,
    }
    pages = [
        *((page_id, None, html) for page_id, html in html_by_id.items()),
        (4, "http://a/b c\r\nX: 1", large),
    ]
    write_warc(
        make_df(spark, PAGES_SCHEMA, pages).repartition(2), str(tmp_path / "out")
    )
    records = read_warc(spark, str(tmp_path / "out")).toArrow()
    assert to_sorted_tuples(
        records,
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload",
        "error",
    ) == [
        (None, None, "revisit", 4, 100, None, None),
        (1, None, "response", None, 99, small.encode(), None),
        (2, None, "response", None, 99, small.encode(), None),
        (3, None, "response", None, 0, b"", None),
        (4, None, "response", None, 100, large.encode(), None),
        (4, "http://a/b%20c%0D%0AX:%201", "response", None, 100, large.encode(), None),
        (5, None, "response", None, len(warc_like), warc_like.encode(), None),
        (6, None, "response", None, 2**24, b"y" * 2**24, None),
        (9, None, "revisit", 4, 100, None, None),
    ]
    for archive, offset, length, record_id in to_sorted_tuples(
        records, "archive", "offset", "length", "record_id"
    ):
        data = (tmp_path / urlparse(archive).path).read_bytes()
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
        assert f"WARC-Record-ID: {record_id}\r\n".encode() in gzip.decompress(
            data[offset : offset + length]
        )


def test_streams_third_party_archives(spark, tmp_path):
    random_bytes = random.Random(1).randbytes(100_000)
    (tmp_path / "a.warc.gz").write_bytes(
        make_warc_record(random_bytes) + make_warc_record(b"")
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(
        spark, str(tmp_path), opener=lambda uri: open(urlparse(uri).path, "rb")
    )
    expected = [
        (body, "resource", hashlib.sha1(body).hexdigest(), None)
        for body in (b"", random_bytes)
    ]
    assert (
        to_sorted_tuples(
            records_df, "payload", "record_type", "payload_digest", "error"
        )
        == expected
    )


def test_streams_large_archives_and_loads_small_ones_in_memory(spark, tmp_path):
    random_bytes = random.Random(1).randbytes(100_000)
    (tmp_path / "large #1 100%.warc.gz").write_bytes(
        make_warc_record(random_bytes) + b"stray bytes" + make_warc_record(b"last")
    )
    (tmp_path / "small.warc.gz").write_bytes(make_warc_record(b"only"))
    mixed, in_memory = (
        read_warc(spark, str(tmp_path), max_loaded_bytes=limit).toArrow()
        for limit in (1000, 2**20)
    )
    assert mixed.num_rows == 4 and to_sorted_tuples(mixed) == to_sorted_tuples(
        in_memory
    )
    with default_setting(spark, "spark.sql.sources.binaryFile.maxLength", 1000):
        assert to_sorted_tuples(
            read_warc(spark, str(tmp_path), max_loaded_bytes=1000).toArrow()
        ) == to_sorted_tuples(in_memory)


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_warc_record(b"body", digest_of=b"other"), "wrong payload digest"),
        (
            make_warc_record(b"body", digest_of=b"other", field="Block"),
            "wrong block digest",
        ),
        (
            make_warc_record(b"body", length=3),
            "the record does not end at its Content-Length",
        ),
        (
            make_warc_record(b"body", length=99),
            "the record does not end at its Content-Length",
        ),
        (gzip.compress(b"no record"), "not a WARC record"),
        (make_warc_record(b"body")[:-6] + b"\xff" * 6, "damaged gzip member"),
        (make_warc_record(b"body")[:40], "damaged gzip member"),
        (b"stray bytes" * 2000, "damaged gzip member"),
    ],
    ids=range(8),
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    before, corrupt, after = read_records(
        io.BytesIO(make_warc_record(b"before") + damaged + make_warc_record(b"after"))
    )
    assert corrupt["error"].startswith(error)
    assert (corrupt["offset"], corrupt["length"]) == (before["length"], len(damaged))
    assert [(record["payload"], record["error"]) for record in (before, after)] == [
        (b"before", None),
        (b"after", None),
    ]


def test_reports_truncated_archive():
    errors = [
        record["error"]
        for record in read_records(
            io.BytesIO(make_warc_record(b"whole") + make_warc_record(b"cut")[:-3])
        )
    ]
    assert errors == [None, "damaged gzip member: the archive ends within it"]
