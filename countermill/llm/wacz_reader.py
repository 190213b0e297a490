"""Read WARC records directly from ZIP packages (WACZ) using byte-range reads.

A package contains WARC files stored without ZIP compression, and CDXJ indexes with the offset of
every record. Reading takes two steps, with a filterable DataFrame in between: ``read_index``
converts the indexes to byte ranges within the packages, and ``read_records`` fetches those ranges.
This lets many tasks read one large package in parallel and skip records that were filtered out.
Packages are opened through ``pyarrow.fs`` and can be on any file system it supports.
"""

import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countermill.llm import zip_directory
from countermill.llm.tasks import resolve_file_system, map_rows, repartition_by_keys
from countermill.llm.warc_records import GZIP_WBITS, parse_record
from countermill.storage import SharedPath

MANIFEST = "manifest"

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")
_MAX_GAP_BYTES = 64 * 1024
_MAX_RANGE_BYTES = 8 * 1024 * 1024


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``package`` paths from the folder's manifest, falling back to all ``*.wacz`` files."""
    manifest = SharedPath(spark, folder) / MANIFEST
    if manifest.exists():
        return spark.read.schema("package string").parquet(manifest.uri)
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.selectExpr("path AS package")


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record, with its ``url``, ``timestamp`` and byte range.

    ``start`` and ``length`` give the range within the ``package`` file. Null and duplicate packages
    are ignored. A corrupt package, index or index line produces a row with ``error`` set.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open(row["package"]) as file:
                try:
                    yield from (row | entry for entry in _iter_index_entries(file))
                except (ValueError, zlib.error) as error:
                    yield row | {"error": str(error)}

    return map_rows(
        repartition_by_keys(
            packages_df.select("package").dropna(), "package"
        ).distinct(),
        read_partition,
        "package string, url string, timestamp string, start long, length long, error string",
    )


def read_records(index_df: DataFrame, split_bytes: int = 16 * 1024 * 1024) -> DataFrame:
    """Read the record headers and ``payload`` for each row of ``index_df``.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. All three are null
    for a revisit; see ``resolve_revisits``. A corrupt record has only its ``url`` and an ``error``.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (package, error), entries in groupby(rows, itemgetter("package", "error")):
            if error is not None:
                yield from entries
                continue
            with _open(package) as file:
                for range_entries in _coalesce_read_ranges(entries):
                    yield from _read_range(file, range_entries)

    ranges_df = index_df.select("package", "url", "error", "start", "length")
    splits_df = repartition_by_keys(
        ranges_df, "package", F.expr(f"start DIV {split_bytes}")
    )
    return map_rows(
        splits_df.sortWithinPartitions("package", "error", "start"),
        read_partition,
        "package string, start long, record_id string, record_type string, url string, date string,"
        " page_id long, refers_to_record string, payload binary, payload_bytes long,"
        " payload_digest string, error string",
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit to its response to get the payload columns and page id (``refers_to``).

    These stay null if the response is missing. ``records_df`` is scanned several times, so
    materialise it first, and drop ``payload`` unless it is needed.
    """
    payload_columns = [name for name in _PAYLOAD_COLUMNS if name in records_df.columns]
    originals_df = records_df.filter(F.isnull("refers_to_record"))
    targets_df = originals_df.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
    ).dropDuplicates(["refers_to_record"])
    revisits_df = records_df.filter(F.isnotnull("refers_to_record")).drop(
        *payload_columns
    )
    resolved_df = revisits_df.join(targets_df, "refers_to_record", "left")
    return originals_df.unionByName(resolved_df, allowMissingColumns=True)


def _open(package: str) -> pa.NativeFile:
    fs, path = resolve_file_system(package)
    return fs.open_input_file(path)


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = zip_directory.read_directory(file)
    archive_ranges = {
        posixpath.basename(member.name): (
            zip_directory.data_offset(file, member),
            member.size,
        )
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
        and member.method == zip_directory.STORED
    }
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise ValueError("the package has no index")
    for index in indexes:
        blocks = zip_directory.stream_member(file, index)
        if index.name.endswith(".gz"):
            blocks = zip_directory.inflate(blocks, GZIP_WBITS)
        for line in _iter_lines(blocks):
            if line.strip() and not line.startswith(b"!"):
                yield _parse_index_entry(line, archive_ranges)


def _parse_index_entry(line: bytes, archive_ranges: dict[str, tuple[int, int]]) -> dict:
    try:
        _, timestamp, json_block = line.decode().split(" ", 2)
        fields = json.loads(json_block)
        name = fields["filename"]
        offset = int(fields["offset"])
        length = int(fields["length"])
        start, size = archive_ranges.get(posixpath.basename(name), (0, 0))
    except (ValueError, KeyError, TypeError):
        return {"error": f"unreadable index line: {line!r}"}
    entry = {"url": fields.get("url"), "timestamp": timestamp}
    if not 0 <= offset < offset + length <= size:
        return entry | {
            "error": f"no stored member {name} holds {length} bytes at {offset}"
        }
    return entry | {"start": start + offset, "length": length}


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _coalesce_read_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby entries, already sorted by offset, so each group needs one range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["start"] - group[-1]["start"] - group[-1]["length"] > _MAX_GAP_BYTES
            or entry["start"] - group[0]["start"] > _MAX_RANGE_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    yield group


def _read_range(file: pa.NativeFile, entries: list[dict]) -> Iterator[dict]:
    start = entries[0]["start"]
    data = file.read_at(
        max(entry["start"] + entry["length"] for entry in entries) - start, start
    )
    for entry in entries:
        offset = entry["start"] - start
        try:
            record = parse_record(data[offset : offset + entry["length"]])
            yield entry | record | {"url": record["url"] or entry["url"]}
        except ValueError as error:
            yield entry | {"error": str(error)}
