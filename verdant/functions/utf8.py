"""Message payload bytes as UTF-8 text.

A relayed payload is read as UTF-8 text and written back as UTF-8 bytes.
Valid bytes pass unchanged; each maximal invalid subpart becomes one
U+FFFD, as the Unicode standard recommends (``61 FF`` -> ``"a\\uFFFD"``).
A bare cast of binary to string would keep the invalid bytes, so the text
goes through ``make_valid_utf8``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT = "\ufffd"
# U+FFFD encoded as UTF-8 (EF BF BD), spelled byte-per-character in Latin-1.
_REPLACEMENT_LATIN1 = "\u00ef\u00bf\u00bd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """Payload bytes as valid UTF-8 text."""
    return F.make_valid_utf8(_col(value).cast("string"))


def payload_bytes(value: Column | str) -> Column:
    """Payload bytes with invalid UTF-8 repaired, re-encoded as bytes."""
    return payload_text(value).cast("binary")


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are a well-formed UTF-8 sequence."""
    return F.is_valid_utf8(_col(value).cast("string"))


def replacement_count(value: Column | str) -> Column:
    """How many U+FFFD characters repairing the bytes inserts.

    U+FFFD characters already present as valid bytes (EF BF BD) are not
    counted: they are subtracted by counting that byte pattern in the raw
    payload, read one character per byte.
    """
    col = _col(value)
    repaired = payload_text(col)
    in_repaired = F.length(repaired) - F.length(F.replace(repaired, F.lit(REPLACEMENT), F.lit("")))
    latin = F.decode(col, "ISO-8859-1")
    already = (F.length(latin) - F.length(F.replace(latin, F.lit(_REPLACEMENT_LATIN1), F.lit("")))) / 3
    return (in_repaired - already).cast("int")
