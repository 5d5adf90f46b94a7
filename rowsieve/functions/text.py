"""Whitespace trimming and normalization of manually entered codes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, carriage return, line feed and no-break space.
WHITESPACE_CHARS = " \t\r\n\u00a0"

# Common placeholders for a missing value, in uppercase.
NULL_PLACEHOLDERS = ("", "NULL", "N/A")


def trim_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def normalize_code(code: Column | str) -> Column:
    """Trim whitespace, uppercase ASCII letters and convert placeholders to null."""
    normalized = F.translate(
        trim_whitespace(code), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.when(~normalized.isin(*NULL_PLACEHOLDERS), normalized)
