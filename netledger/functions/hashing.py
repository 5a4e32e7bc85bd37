"""Stable identifiers and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_hash(*parts: Column) -> Column:
    """First 32 hex characters of SHA-256 over the parts, each followed by a newline.

    Null if any part is null, so a missing input never hashes silently.
    """
    pieces = []
    for part in parts:
        pieces.extend([part, F.lit("\n")])
    return F.substring(F.sha2(F.concat(*pieces), 256), 1, 32)


def rfc3339(ts: Column) -> Column:
    """Whole-second UTC text, e.g. 2024-01-04T00:00:00Z (the session runs in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


# Control characters whose \\u escapes Spark's JSON writer prints in upper-case hex.
_UPPER_HEX_ESCAPES = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def python_json_escapes(json_text: Column) -> Column:
    r"""Lower-case the hex of \u escapes, as Python's json module writes them."""
    out = json_text
    for code in _UPPER_HEX_ESCAPES:
        out = F.regexp_replace(out, r"(?<!\\)((?:\\\\)*)\\u" + code, "$1\\\\u" + code.lower())
    return out


def sorted_map(m: Column) -> Column:
    """The same map with its entries in key order, for canonical JSON."""
    return F.map_from_entries(F.array_sort(F.map_entries(m)))
