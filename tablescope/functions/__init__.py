"""Column expressions shared by the operators."""

from tablescope.functions.columns import (
    NUMERIC_ROLE, CATEGORICAL_ROLE, OTHER_ROLE, role_of, columns_of_role,
    numeric_columns, string_columns, integer_columns, is_floating, missing, clean_double,
    non_finite, quoted, col,
)
from tablescope.functions.numbers import round_half_up, percent, safe_divide
from tablescope.functions.text import (
    first_entry, last_word, NUMBER_PATTERN, INTEGER_PATTERN, is_number_text, leading_int,
)

__all__ = [
    "NUMERIC_ROLE", "CATEGORICAL_ROLE", "OTHER_ROLE", "role_of", "columns_of_role",
    "numeric_columns", "string_columns", "integer_columns", "is_floating", "missing",
    "clean_double", "non_finite", "quoted", "col", "round_half_up", "percent",
    "safe_divide", "first_entry", "last_word", "NUMBER_PATTERN", "INTEGER_PATTERN",
    "is_number_text", "leading_int",
]
