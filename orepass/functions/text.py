"""Text rules of the enrichment, as Spark column expressions.

Names from the feed and from master data differ in case and trailing spaces,
so every text equality compares folded values: Unicode lower case with
trailing spaces removed. Leading spaces are significant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric shot: optional spaces, optional sign, digits with an optional
# fraction (or a bare fraction), an optional exponent, optional spaces.
NUMERIC_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# An integer text: optional spaces, optional sign, digits, optional spaces.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Lower case with trailing spaces removed: the key of every text match."""
    return F.rtrim(F.lower(_col(c)))


def is_numeric_text(c: Column | str) -> Column:
    return _col(c).rlike(NUMERIC_PATTERN)


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def integer_text_value(c: Column | str) -> Column:
    """The integer an integer text spells, else NULL; never fails the job.

    Values beyond the bigint range read as NULL, which equals no feed id.
    """
    c = _col(c)
    return F.when(is_integer_text(c), F.trim(c).try_cast("bigint"))


def token(c: Column | str, delimiter: str, n: int) -> Column:
    """The n-th (1-based) delimiter-separated token; empty tokens count; NULL when missing."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.get(F.split(_col(c), pattern, -1), n - 1)


def code_of(c: Column | str, delimiter: str, n: int, length: int) -> Column:
    """The material code of a block name: the first `length` characters of token n."""
    return F.substring(token(c, delimiter, n), 1, length)


def _regex_quote(c: Column) -> Column:
    return F.concat(F.lit("\\Q"), F.replace(c, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def replace_ignore_case(s: Column, search: Column, replacement: Column) -> Column:
    """Replace every case-insensitive occurrence of `search`, left to right, without overlap.

    An empty search leaves the text unchanged.
    """
    literal_replacement = F.regexp_replace(replacement, r"([\\$])", r"\\$1")
    pattern = F.concat(F.lit("(?iu)"), _regex_quote(search))
    return F.when(F.length(search) > 0, F.regexp_replace(s, pattern, literal_replacement)).otherwise(s)
