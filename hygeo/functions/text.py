"""Text expressions: lenient number parsing, display names and prefix patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Signed whole number, and plain decimal number, after trimming surrounding white space.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def lenient_int(col: Column, dtype: T.DataType = T.LongType()) -> Column:
    """Text to an integer type: a signed run of ASCII digits that fits, else null."""
    s = strip_ws(col)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(dtype))


def lenient_decimal(col: Column) -> Column:
    """Text to double when it is a plain decimal number such as ``-0.1`` or ``51.5``, else null."""
    s = strip_ws(col)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(T.DoubleType()))


def is_bad_int(col: Column, dtype: T.DataType) -> Column:
    """True when a non-null text fails the lenient integer test."""
    return col.isNotNull() & lenient_int(col, dtype).isNull()


def is_bad_decimal(col: Column) -> Column:
    return col.isNotNull() & lenient_decimal(col).isNull()


def title_case(col: Column) -> Column:
    """Lower-case a name, then capitalise its first character and each one after a space."""
    return F.initcap(col)


def like_prefix_pattern(prefix: str) -> str:
    """A LIKE pattern matching strings that start with ``prefix``.

    ``%`` and ``_`` in the prefix keep their wildcard meaning; a backslash, which Spark treats
    as the escape character, is escaped so that it matches itself.
    """
    return prefix.replace("\\", "\\\\") + "%"


def name_starts_with(col: Column, prefix: str) -> Column:
    """Case-insensitive prefix match; null names never match."""
    return F.coalesce(col.ilike(like_prefix_pattern(prefix)), F.lit(False))
