"""Text helpers that behave the same on every executor."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space: every character Python's str.isspace() accepts, plus the byte-order mark.
WS_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace()) + "\ufeff"
# The same set as a Java regex class (\s alone is ASCII-only in Java).
WS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WS_CHARS) + "]"


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space (tabs, no-break spaces, ...) from both ends."""
    return F.btrim(col, F.lit(WS_CHARS))


def collapse_ws(col: Column) -> Column:
    """Trim and turn every inner run of white space into one blank."""
    return F.regexp_replace(strip_ws(col), rf"{WS}+", " ")


def casefold(col: Column) -> Column:
    """Caseless form of a text: upper then lower case, so that e.g. 'ß' and 'SS' agree."""
    return F.lower(F.upper(col))


def norm_code(col: Column) -> Column:
    """Identifier as compared across sources: trimmed and upper-cased."""
    return F.upper(strip_ws(col))


def split_words(col: Column) -> Column:
    """Array of maximal runs of non-white-space characters; empty for blank text."""
    trimmed = strip_ws(col)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, rf"{WS}+"))
