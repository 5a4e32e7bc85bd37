"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the separators U+001C..U+001F, as a str.strip() would remove.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def ustrip(c: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_empty(c: Column) -> Column:
    """True for null or the empty string."""
    return c.isNull() | (c == "")
