"""Test ZIP directory parsing against the standard library, and WARC package round trips.

The pages and corrupt files are synthetic test data.
"""

import base64
import gzip
import hashlib
import io
import json
import shutil
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countermill.llm import plans, wacz_writer, zip_directory
from countermill.llm.wacz_reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from tests.llm.support import LONG_TEXT, create_documents_df
from tests.support import assert_same_rows, collect_sorted_rows


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.mark.parametrize("zip64_limit", [1, 2**31 - 1])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {"a/ünï.txt": b"plain", "empty": b"", "big": bytes(3_000_000)}
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, content in contents.items():
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "big" else None
            )
        archive.comment = b"a false end record: PK\x05\x06" + bytes(30)
    assert (b"PK\x06\x06" in zip_buffer.getvalue()) == (zip64_limit == 1)
    file = pa.BufferReader(zip_buffer.getvalue())
    members = zip_directory.read_directory(file)
    assert {
        m.name: b"".join(zip_directory.stream_member(file, m)) for m in members
    } == contents
    assert file.read_at(5, zip_directory.data_offset(file, members[0])) == b"plain"


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_round_trip_preserves_pages(spark, tmp_path, min_revisit_bytes):
    header_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [(n, header_like_text) for n in (3, 2, 2, None)] + [
        (4, None),
        (5, ""),
        (-6, LONG_TEXT),
    ]
    url = F.when(F.col("page_id") != 4, "http://example.org/a b\r\nWARC-Type: ü")
    pages = create_documents_df(spark, rows, "page_id").withColumns(
        {"html": F.col("text"), "url": url}
    )
    output_dir = tmp_path / "50% of a crawl"
    wacz_writer.write_packages(pages, str(output_dir), min_revisit_bytes)
    package = next(output_dir.glob("*.wacz"))
    with zipfile.ZipFile(package) as archive:
        assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
    shutil.copy(package, output_dir / "left-by-a-lost-executor.wacz")

    records = read_records(
        read_index(list_packages(spark, str(output_dir))), split_bytes=500
    )
    columns = ("page_id", "record_type", "refers_to", "payload", "payload_digest")
    revisit_targets = {3: 2, None: 2} | ({} if min_revisit_bytes else {5: 4})
    expected = [
        (
            n,
            "revisit" if n in revisit_targets else "response",
            revisit_targets.get(n),
            html.encode(),
            digest(html),
        )
        for n, html in {(n, html or "") for n, html in rows}
    ]
    assert_same_rows(collect_sorted_rows(resolve_revisits(records), *columns), expected)


def test_handles_third_party_and_corrupt_packages(spark, tmp_path):
    http_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n1;x\r\n!\r\n0\r\n\r\n"
    warc_header = (
        "WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
    )
    record = (
        f"{warc_header}Content-Length: {len(http_response)}\r\n\r\n".encode()
        + http_response
        + b"\r\n\r\n"
    )
    byte_ranges = {"good": (4, len(record)), "cut": (4, 90), "outside": (4, 9999)}
    lines = [
        f"key 2024 {json.dumps({'url': url, 'offset': str(offset), 'length': length, 'filename': 'x.warc'})}"
        for url, (offset, length) in byte_ranges.items()
    ]
    index = b"".join(
        gzip.compress(f"{line}\n".encode()) for line in ["!meta", *lines, "junk"]
    )
    with zipfile.ZipFile(tmp_path / "theirs.wacz", "w") as archive:
        archive.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        archive.writestr("archive/x.warc", b"skip" + record)
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "theirs.wacz").read_bytes()[:-9])

    records = read_records(read_index(list_packages(spark, str(tmp_path))))
    assert collect_sorted_rows(
        records.selectExpr("url", "payload", "error IS NULL")
    ) == [
        ("cut", None, False),
        ("good", b"hi!", True),
        ("outside", None, False),
        *[(None, None, False)] * 2,
    ]


def test_round_trip_with_sample_pages_and_empty_input(spark, data_root, tmp_path):
    pages = plans.read_table(spark, str(data_root / "sf0.001"), "pages")
    expected = [
        (n, len(html.encode()), digest(html))
        for n, _, html in collect_sorted_rows(pages)
    ]
    result = collect_sorted_rows(
        plans.warc_round_trip(spark, str(data_root / "sf0.001"))
    )
    assert [row[:3] for row in result] == expected
    pages.limit(0).write.parquet(str(tmp_path / "pages.parquet"))
    assert plans.warc_round_trip(spark, str(tmp_path)).count() == 0
