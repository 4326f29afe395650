"""Column expressions: parsing, missing-value tests and value bands."""
from tablesmith.functions.parse import (
    NUMBER_PATTERN,
    coerce_numeric,
    is_missing,
    present_value,
    value_text,
)

__all__ = [
    "NUMBER_PATTERN",
    "coerce_numeric",
    "is_missing",
    "present_value",
    "value_text",
]
