"""Case-insensitive equality, character by character, as JVM string jobs use it.

Two strings are equal ignoring case when they have the same length and each
pair of characters is equal, has equal upper-case forms, or has equal
lower-case forms of those upper-case forms. So ``"PHYSICS"`` and
``"physics"`` match, the dotless ``ı`` matches ``i`` (both upper-case to
``I``), but nothing is trimmed: ``" Physics"`` does not match.

``lower(a) = lower(b)`` is not the same rule (it fails on ``ı``), so the
comparison is compiled once, on the driver, into an anchored regular
expression with one character class per character of the constant. The
regex then runs in the executors' JVM like any built-in predicate.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Simple (one-to-one) case mappings that differ from Python's full mappings:
# capital I with dot above lower-cases to a plain i.
_SIMPLE_LOWER = {"\u0130": "i"}


def _upper(ch: str) -> str:
    up = ch.upper()
    return up if len(up) == 1 else ch


def _lower(ch: str) -> str:
    if ch in _SIMPLE_LOWER:
        return _SIMPLE_LOWER[ch]
    low = ch.lower()
    return low if len(low) == 1 else ch


def _chars_matching(target: str) -> list[str]:
    up = _upper(target)
    low_up = _lower(up)
    return [chr(code) for code in range(0x10000)
            if not 0xD800 <= code <= 0xDFFF
            and (chr(code) == target or _upper(chr(code)) == up
                 or _lower(_upper(chr(code))) == low_up)]


@functools.lru_cache(maxsize=256)
def _char_class(target: str) -> str:
    return "[" + "".join(f"\\u{ord(c):04x}" for c in _chars_matching(target)) + "]"


def ignore_case_pattern(value: str) -> str:
    """Anchored Java regex matching exactly the strings equal to ``value`` ignoring case."""
    if any(ord(c) > 0xFFFF for c in value):
        raise ValueError("only characters of the basic multilingual plane are supported")
    return r"\A" + "".join(_char_class(c) for c in value) + r"\z"


def equals_ignore_case(col: Column | str, value: str) -> Column:
    """Predicate: ``col`` equals the constant ``value`` ignoring case, as above."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(ignore_case_pattern(value))
