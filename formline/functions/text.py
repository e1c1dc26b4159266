"""Page text normalization and Windows-1252 decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

NAME_CODE_LENGTH = 3

# Unicode whitespace, plus the four separator control characters that Python's str.strip also removes.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Windows-1252 differs from Latin-1 only in bytes 0x80-0x9F, five of which it leaves undefined.
_CP1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
_CP1252_UNDEFINED = "".join(
    latin1_char for latin1_char, cp1252_char in _CP1252.items() if not cp1252_char
)


def plain_spaces(text: Column) -> Column:
    """Replace non-breaking spaces with regular spaces, without trimming."""
    return replace(text, lit("\N{NO-BREAK SPACE}"), lit(" "))


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def without_name_code(text: Column) -> Column:
    """Remove the three-letter code that pages append to a name cell."""
    return left(text, length(text) - NAME_CODE_LENGTH)


def decode_latin1(content: Column) -> Column:
    """Map each byte to one character, so string functions can split a file before its actual decoding."""
    return decode(content, "ISO-8859-1")


def has_undefined_byte(latin1_text: Column) -> Column:
    """Check whether text from ``decode_latin1`` contains a byte that is undefined in Windows-1252."""
    return latin1_text.rlike(f"[{_CP1252_UNDEFINED}]")


def decode_windows_1252(latin1_text: Column) -> Column:
    """Decode text from ``decode_latin1`` as Windows-1252, which Spark supports only in legacy mode."""
    defined_chars = "".join(
        latin1_char for latin1_char, cp1252_char in _CP1252.items() if cp1252_char
    )
    translated = translate(latin1_text, defined_chars, "".join(_CP1252.values()))
    return when(latin1_text.rlike(r"[\x80-\x9f]"), translated).otherwise(latin1_text)
