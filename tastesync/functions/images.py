"""Detect image formats and dimensions from raw bytes, without decoding the images."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName, as_column

# Header of a binary PPM with 8-bit channels. The groups capture the width and the height.
PPM_HEADER_PATTERN = r"\AP6\n0*([1-9][0-9]{0,8}) 0*([1-9][0-9]{0,8})\n255\n"

# File signatures (magic bytes) of JPEG, PNG, GIF and WebP.
WEB_IMAGE_SIGNATURE_PATTERN = (
    r"(?s)\A(\xff\xd8\xff|\x89PNG\r\n\x1a\n|GIF8[79]a|RIFF.{4}WEBP)"
)

_SIGNATURE_BYTES = 12


def ppm_width(content: ColumnOrName) -> Column:
    return F.regexp_extract(_extract_header(content), PPM_HEADER_PATTERN, 1).try_cast(
        "int"
    )


def ppm_height(content: ColumnOrName) -> Column:
    return F.regexp_extract(_extract_header(content), PPM_HEADER_PATTERN, 2).try_cast(
        "int"
    )


def is_ppm(content: ColumnOrName) -> Column:
    """Return true for a PPM header followed by exactly three bytes per pixel. Never null."""
    header_bytes = F.length(
        F.regexp_extract(_extract_header(content), PPM_HEADER_PATTERN, 0)
    )
    pixel_bytes = ppm_width(content).cast("long") * ppm_height(content) * 3
    return F.coalesce(F.length(content) == header_bytes + pixel_bytes, F.lit(False))


def is_web_image(content: ColumnOrName) -> Column:
    """Return true for a PPM or for content with a JPEG, PNG, GIF or WebP signature. Never null."""
    signature = F.decode(F.substring(content, 1, _SIGNATURE_BYTES), "ISO-8859-1")
    return is_ppm(content) | F.coalesce(
        signature.rlike(WEB_IMAGE_SIGNATURE_PATTERN), F.lit(False)
    )


def _extract_header(content: ColumnOrName) -> Column:
    """Return the first three lines of the content as a string."""
    return F.concat(
        F.substring_index(as_column(content).cast("string"), "\n", 3), F.lit("\n")
    )
