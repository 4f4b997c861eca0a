"""Text decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Binary to text as UTF-8, each ill-formed sequence replaced by U+FFFD.

    ``make_valid_utf8`` substitutes maximal subparts, as the Unicode standard
    recommends, and never fails a row.  Null stays null; empty stays empty.
    """
    return F.make_valid_utf8(value.cast("string"))
