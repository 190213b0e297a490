"""Locate the members of a ZIP file using a few range reads, without extracting the archive."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and layouts. Unused fields are skipped as padding.
_END = (b"PK\x05\x06", struct.Struct("<10xHIIH"))
_ZIP64_LOCATOR = (b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_END = (b"PK\x06\x06", struct.Struct("<32xQQQ"))
_CENTRAL_HEADER = (b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", struct.Struct("<26xHH"))
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_IS_ENCRYPTED, _HAS_UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ZipMember:
    """Central directory metadata for one ZIP member."""

    name: str
    method: int
    crc: int
    size: int
    packed_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the members of an open ZIP or ZIP64 file. Raise ``ValueError`` on a corrupt directory."""
    n_members, n_bytes, offset = _find_directory(file)
    directory = file.read_at(n_bytes, offset)
    members, pos = [], 0
    for _ in range(n_members):
        (
            flags,
            method,
            crc,
            compressed_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack_record(_CENTRAL_HEADER, directory, pos)
        pos += _CENTRAL_HEADER[1].size
        encoding = "utf-8" if flags & _HAS_UTF8_NAME else "cp437"
        name = directory[pos : pos + name_len].decode(encoding)
        if flags & _IS_ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[pos + name_len : pos + name_len + extra_len]
        members.append(
            ZipMember(
                name,
                method,
                crc,
                *_resolve_zip64_fields(extra, size, compressed_size, header_offset),
            )
        )
        pos += name_len + extra_len + comment_len
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Its local and central headers may differ in length."""
    header_size = _LOCAL_HEADER[1].size
    name_len, extra_len = _unpack_record(
        _LOCAL_HEADER, file.read_at(header_size, member.header_offset)
    )
    return member.header_offset + header_size + name_len + extra_len


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in blocks, verifying its CRC at the end."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} is packed by method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.packed_size
    blocks = (
        file.read_at(min(_BLOCK_BYTES, end - pos), pos)
        for pos in range(start, end, _BLOCK_BYTES)
    )
    crc = 0
    for block in (
        inflate(blocks, -zlib.MAX_WBITS) if member.method == DEFLATED else blocks
    ):
        crc = zlib.crc32(block, crc)
        yield block
    if crc != member.crc:
        raise ValueError(f"the member {member.name} fails its checksum")


def inflate(blocks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into blocks of bounded size."""
    inflater = zlib.decompressobj(wbits)
    for block in blocks:
        while block:
            if inflater.eof:
                inflater = zlib.decompressobj(wbits)
            yield inflater.decompress(block, _BLOCK_BYTES)
            block = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
    yield inflater.flush()


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's member count, size and offset."""
    (signature, eocd), (locator_signature, locator) = _END, _ZIP64_LOCATOR
    tail_len = min(file.size(), locator.size + eocd.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_len, file.size() - tail_len)
    pos = max(tail_len - eocd.size + len(signature), 0)
    # The archive comment may also contain the signature. The real EOCD record's comment ends at EOF.
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        n_members, n_bytes, offset, comment_len = eocd.unpack_from(tail, pos)
        if pos + eocd.size + comment_len != tail_len:
            continue
        if pos < locator.size or not tail.startswith(
            locator_signature, pos - locator.size
        ):
            return n_members, n_bytes, offset
        (offset,) = locator.unpack_from(tail, pos - locator.size)
        return _unpack_record(_ZIP64_END, file.read_at(_ZIP64_END[1].size, offset))
    raise ValueError("no end of a ZIP directory was found")


def _resolve_zip64_fields(extra: bytes, *fields: int) -> list[int]:
    """Replace overflowed size and offset fields with their values from the ZIP64 extra field."""
    n_overflowed = fields.count(_ZIP64_SENTINEL)
    pos = 0
    while n_overflowed and pos + 4 + 8 * n_overflowed <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, pos + 4))
            return [
                next(zip64_values) if field == _ZIP64_SENTINEL else field
                for field in fields
            ]
        pos += 4 + length
    return list(fields)


def _unpack_record(
    record_spec: tuple[bytes, struct.Struct], data: bytes, pos: int = 0
) -> tuple:
    signature, layout = record_spec
    if not data.startswith(signature, pos) or len(data) < pos + layout.size:
        raise ValueError(f"expected a ZIP record that begins with {signature!r}")
    return layout.unpack_from(data, pos)
