"""Character decoding for the lines of delivered files."""

from pyspark.sql import Column
from pyspark.sql.functions import decode, is_valid_utf8, lit, substr, translate, when

UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"

# Windows-1252 differs from Latin-1 only in these 32 bytes. Translating them avoids the need for a legacy
# charset setting in the session, and maps the five undefined bytes to U+FFFD.
_DIFFERING_BYTES = bytes(range(0x80, 0xA0))
_AS_LATIN_1 = _DIFFERING_BYTES.decode("latin-1")
_AS_WINDOWS_1252 = _DIFFERING_BYTES.decode(WINDOWS_1252, errors="replace")

BYTE_ORDER_MARK = chr(0xFEFF)


def is_utf8(line: Column) -> Column:
    return is_valid_utf8(line.cast("string"))


def decode_utf8(line: Column, is_first_line: Column) -> Column:
    """Decode a line as UTF-8, stripping any byte-order mark at the start of the file."""
    text = line.cast("string")
    return when(
        is_first_line & text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)


def decode_windows_1252(line: Column) -> Column:
    return translate(
        decode(line.cast("binary"), "ISO-8859-1"), _AS_LATIN_1, _AS_WINDOWS_1252
    )
