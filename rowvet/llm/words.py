"""Words of a text as column expressions.

A word is a longest run of characters other than the space and the ASCII controls
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def without_spaces(text: Column) -> Column:
    """The text with every separator deleted; null counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for space in SPACES:  # plain byte searches, several times faster than one pattern
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return bare


def trimmed(text: Column) -> Column:
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))


def words(text: Column) -> Column:
    """The array of words, in order; empty for null and for texts without words."""
    inner = trimmed(text)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def word_count(text: Column) -> Column:
    inner = trimmed(text)
    return F.when(inner == "", F.lit(0)).otherwise(F.size(F.split(inner, SPACE_RUN))).cast("long")
