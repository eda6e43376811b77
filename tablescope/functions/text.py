"""Text helpers: list entries, names and number recognition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent. Tokens such as '1d', '5f', 'inf' and '' do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integers only: no decimal point, no exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def first_entry(c: Column, sep: str = ",") -> Column:
    """The first entry of a separated list, trimmed; NULL stays NULL."""
    return F.trim(F.substring_index(c, sep, 1))


def last_word(c: Column) -> Column:
    """Text after the last space, or the whole text when it has none."""
    return F.substring_index(c, " ", -1)


def is_number_text(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.trim(c).rlike(NUMBER_PATTERN)


def leading_int(c: Column, suffix_regex: str) -> Column:
    """The integer right before ``suffix_regex`` in the text, else NULL."""
    digits = F.regexp_extract(c, r"^\s*([0-9]+)" + suffix_regex, 1)
    return F.when(digits != "", digits.cast("int"))
