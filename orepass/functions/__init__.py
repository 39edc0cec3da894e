"""Column expressions shared by the operators (all JVM-side built-ins)."""

from orepass.functions.shifts import shift_date, shift_number
from orepass.functions.text import (
    INTEGER_PATTERN,
    NUMERIC_PATTERN,
    code_of,
    fold,
    integer_text_value,
    is_integer_text,
    is_numeric_text,
    replace_ignore_case,
    token,
)

__all__ = [
    "INTEGER_PATTERN", "NUMERIC_PATTERN", "code_of", "fold", "integer_text_value",
    "is_integer_text", "is_numeric_text", "replace_ignore_case", "shift_date",
    "shift_number", "token",
]
