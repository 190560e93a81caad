"""Detect and validate JPEG, PNG and PPM files without decoding their pixels."""

import re
import struct
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName, as_column
from tastesync.functions.images import is_ppm, ppm_height, ppm_width

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"

# JPEG markers: start of frame (SOF), start of scan (SOS) and end of image (EOI).
_SOF_MARKERS = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_SCAN, _END = 0xDA, 0xD9
# Matches the next marker, skipping stuffed bytes, restart markers and padding.
_NEXT_MARKER = re.compile(rb"\xff([^\x00\x01\xd0-\xd7\xff])")

_HEADER_TYPE = pa.struct(
    {"format": pa.string(), "width": pa.int32(), "height": pa.int32()}
)

Header = tuple[str, int, int]


def parse_photo_header(content: ColumnOrName) -> Column:
    """Return the ``format``, ``width`` and ``height`` of a valid photo, or null otherwise."""
    ppm_header = F.struct(
        F.lit("ppm").alias("format"),
        ppm_width(content).alias("width"),
        ppm_height(content).alias("height"),
    )
    parse_udf = F.arrow_udf(_headers, "format string, width int, height int")
    compressed_header = parse_udf(F.when(~is_ppm(content), as_column(content)))
    return F.when(is_ppm(content), ppm_header).otherwise(compressed_header)


def is_whole_photo(content: ColumnOrName) -> Column:
    """Return true for a JPEG, PNG or PPM file that is neither truncated nor corrupt. Never null."""
    return parse_photo_header(content).isNotNull()


def _headers(contents: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_header(content.as_py() or b"") for content in contents], _HEADER_TYPE
    )


def _parse_header(content: bytes) -> Header | None:
    try:
        if content.startswith(PNG_SIGNATURE):
            return _parse_png_header(content)
        return (
            _parse_jpeg_header(content) if content.startswith(JPEG_SIGNATURE) else None
        )
    except struct.error:
        return None


def _parse_png_header(content: bytes) -> Header | None:
    """Return the header if the chunks run from IHDR through IDAT to IEND, all with valid CRCs."""
    offset, chunk_types = len(PNG_SIGNATURE), []
    while chunk_types[-1:] != [b"IEND"]:
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        (checksum,) = struct.unpack_from(">I", content, offset + 8 + size)
        if zlib.crc32(content[offset + 4 : offset + 8 + size]) != checksum:
            return None
        chunk_types.append(chunk_type)
        offset += 12 + size
    width, height = struct.unpack_from(">ii", content, len(PNG_SIGNATURE) + 8)
    is_valid = (
        chunk_types[0] == b"IHDR" and b"IDAT" in chunk_types and min(width, height) > 0
    )
    return ("png", width, height) if is_valid else None


def _parse_jpeg_header(content: bytes) -> Header | None:
    """Return the header if the segments include a frame and a scan and reach the EOI marker."""
    offset, width, height, has_scan = 2, 0, 0, False
    while match := _NEXT_MARKER.search(content, offset):
        marker = match[1][0]
        if marker == _END:
            return ("jpeg", width, height) if has_scan and width and height else None
        if marker in _SOF_MARKERS and not width:
            height, width = struct.unpack_from(">HH", content, match.end() + 3)
        has_scan |= marker == _SCAN
        offset = match.end() + struct.unpack_from(">H", content, match.end())[0]
    return None
