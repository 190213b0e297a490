"""Write web pages as WARC records in ZIP packages (WACZ), deduplicating payloads.

Each task attempt writes uniquely named packages, and Spark commits the list of packages from
successful attempts as the folder's manifest. Readers that use the manifest therefore see no missing
or duplicate pages after an executor failure.
"""

import base64
import hashlib
import json
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.llm.tasks import resolve_file_system, map_rows, sanitize_text
from countermill.llm.wacz_reader import MANIFEST, list_packages
from countermill.llm.warc_records import format_record, target_uri
from countermill.storage import SharedPath, unique_name, write_parquet

_ARCHIVE_NAME = "data.warc.gz"
_MAX_PACKAGE_BYTES = 1 << 30
_MAX_INDEX_BYTES = 32 << 20
_URL_PATTERN = re.compile(r"(?:[a-z]+://)?(?:www\.)?([^/?#]*)([^#]*)")


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the new package paths.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest
    id becomes the response and the rest become revisits; null ids sort last, and URL breaks ties.
    A null ``html`` is written as empty and a null ``url`` as ``about:blank``. Rows are deduplicated
    on these three columns, and other columns are ignored. Empty input produces no packages. Fails
    if the folder already has a manifest.
    """
    spark = pages_df.sparkSession
    output_dir = SharedPath(spark, folder).make_folder().qualified()
    folder, capture_time = output_dir.uri, (
        captured_at or datetime.now(UTC)
    ).astimezone(UTC)

    def write_partition(captures: Iterator[dict]) -> Iterator[dict]:
        for first_capture in captures:
            package = f"{folder}/{unique_name()}.wacz"
            _write_package(package, chain([first_capture], captures), capture_time)
            yield {"package": package}

    manifest_df = map_rows(
        _build_captures(pages_df, min_revisit_bytes), write_partition, "package string"
    )
    write_parquet(manifest_df, output_dir / MANIFEST)
    return list_packages(spark, folder)


def _build_captures(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build response rows with payloads and revisit rows without them.

    Duplicate payloads are identified by SHA-256 and combined map-side, so a payload shared by many
    pages is shuffled only once per task.
    """
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    keyed_df = pages_df.select(
        F.col("page_id").cast("long"), url, sanitize_text("html")
    ).selectExpr(
        "page_id",
        "url",
        "binary(html) AS payload",
        "sha2(html, 256) AS sha256",
        "unhex(sha1(to_json(struct(page_id, url, sha256)))) AS record_key",
        f"if(octet_length(html) < {min_revisit_bytes}, record_key, unhex(sha256)) AS payload_key",
        "struct(page_id IS NULL, page_id, url) AS seniority",
    )

    def deduplicate_by_payload(*columns: str) -> DataFrame:
        first_row = F.min_by(F.struct(*columns), "seniority").alias("first")
        return (
            keyed_df.groupBy("payload_key")
            .agg(first_row)
            .select("payload_key", "first.*")
        )

    keyed_df = keyed_df.withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "payload_bytes": F.octet_length("payload")}
    )
    metadata_columns = ("page_id", "url", "record_key", "sha1", "payload_bytes")
    targets_df = deduplicate_by_payload("record_key").withColumnRenamed(
        "record_key", "refers_to"
    )
    revisits_df = keyed_df.select("payload_key", *metadata_columns).join(
        targets_df, "payload_key"
    )
    return deduplicate_by_payload(*metadata_columns, "payload").unionByName(
        revisits_df.filter("record_key != refers_to").distinct(),
        allowMissingColumns=True,
    )


def _write_package(
    package: str, captures: Iterator[dict], capture_time: datetime
) -> None:
    """Write captures until the iterator is exhausted or the package reaches a size limit."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines: list[bytes] = []
    page_lines = [
        _json_line({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def iter_records() -> Iterator[bytes]:
        offset = n_index_bytes = 0
        for capture in captures:
            record = format_record(capture, date)
            url = target_uri(capture["url"])
            index_fields = {
                "url": url,
                "mime": "warc/revisit" if capture["refers_to"] else "text/html",
                "status": "200",
                "digest": f"sha1:{base64.b32encode(capture['sha1']).decode()}",
                "length": len(record),
                "offset": offset,
                "filename": _ARCHIVE_NAME,
            }
            index_lines.append(
                f"{_surt_key(url)} {timestamp} ".encode() + _json_line(index_fields)
            )
            page_lines.append(_json_line({"url": url, "ts": date}))
            yield record
            offset = offset + len(record)
            n_index_bytes = n_index_bytes + len(index_lines[-1])
            if offset >= _MAX_PACKAGE_BYTES or n_index_bytes >= _MAX_INDEX_BYTES:
                return

    fs, path = resolve_file_system(package)
    with (
        fs.open_output_stream(path, buffer_size=1 << 20) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as archive,
    ):
        resources = [
            _add_member(archive, f"archive/{_ARCHIVE_NAME}", iter_records()),
            _add_member(archive, "indexes/index.cdxj", sorted(index_lines)),
            _add_member(archive, "pages/pages.jsonl", page_lines),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(archive, "datapackage.json", [_json_line(descriptor)])


def _add_member(archive: zipfile.ZipFile, path: str, blocks: Iterable[bytes]) -> dict:
    """Stream blocks into a new ZIP member and return its ``datapackage.json`` resource entry."""
    digest = hashlib.sha256()
    with archive.open(path, "w", force_zip64=True) as member:
        for block in blocks:
            member.write(block)
            digest.update(block)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": archive.getinfo(path).file_size,
    }


def _surt_key(url: str) -> str:
    """Return the SURT index key: the lowercased URL with its host reversed and scheme removed."""
    host, path_and_query = _URL_PATTERN.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"


def _json_line(fields: dict) -> bytes:
    return f"{json.dumps(fields)}\n".encode()
