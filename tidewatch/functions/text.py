"""Tokenising text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Split on the single space character only.

    Empty tokens at the start or between two spaces are kept as ""; empty
    tokens at the end are dropped; an empty line is one "" token and a line of
    spaces only has none.  Case, tabs, punctuation and Unicode are untouched.
    """
    stripped = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
