"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(col) -> Column:
    """Trimmed text, or null when nothing is left."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c == "", None).otherwise(c)


def strip_control(col) -> Column:
    """Replace every control character (code points below 32, and 127) by a space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[\\x00-\\x1F\\x7F]", " ")


def initcap_word(col) -> Column:
    """Upper-case first letter, rest lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))
