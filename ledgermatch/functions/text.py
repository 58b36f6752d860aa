"""Scalar text functions, all built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.profile import DEFAULT_NULL_TEXT, NA_TOKENS, WS_CHARS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer whitespace (Python's 29 whitespace characters); null stays null.

    A character-set trim, not a regex: it stays cheap even where the optimizer repeats
    an expression (for instance when a filter is pushed below the projection).
    """
    return F.btrim(_col(c), F.lit(WS_CHARS))


def normalize_key(c: Column | str) -> Column:
    """Server key: stripped and lowercased; inner spaces, hyphens and suffixes stay."""
    return F.lower(strip(c))


def normalize_header(c: Column | str) -> Column:
    """Passport header form: lowercase, no ASCII hyphens, no whitespace anywhere."""
    return F.translate(F.lower(_col(c)), "-" + WS_CHARS, "")


def comparison_text(c: Column | str, null_text: str = DEFAULT_NULL_TEXT) -> Column:
    """Text a value is compared as: stripped, case kept; a missing value reads as null_text."""
    return strip(F.coalesce(_col(c), F.lit(null_text)))


def null_na_tokens(c: Column | str, tokens=NA_TOKENS) -> Column:
    """Blank cells and NA tokens (exact match) become null."""
    c = _col(c)
    return F.when(~c.isin("", *tokens), c)


def is_blank(c: Column | str) -> Column:
    """True when a value is null or only whitespace."""
    c = _col(c)
    return c.isNull() | (strip(c) == "")


def squeeze_lower(c: Column | str) -> Column:
    """Lowercase with every whitespace character removed, for cosmetic comparisons."""
    return F.translate(F.lower(_col(c)), WS_CHARS, "")
