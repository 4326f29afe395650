"""Parsing text to numbers and telling present values from missing ones.

Missing means SQL NULL, and also NaN in floating-point columns: Spark treats NaN as a number
that sorts above all others and turns averages into NaN, while the analysis wants it skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction or a fraction
# alone, then an optional exponent.  Anything else (blanks, NA tokens, NaN, infinity,
# thousands separators, letters, type suffixes such as 1d) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def coerce_numeric(col: Column | str) -> Column:
    """Parse text as a double after trimming spaces; unparseable text becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(col: Column | str, dtype: T.DataType) -> Column:
    """True where the value is null, or NaN in a floating-point column."""
    c = F.col(col) if isinstance(col, str) else col
    if _is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(col: Column | str, dtype: T.DataType) -> Column:
    """The value where present, else null (NaN becomes null)."""
    c = F.col(col) if isinstance(col, str) else col
    if _is_float(dtype):
        return F.when(~F.isnan(c), c)
    return c


def value_text(col: Column | str, dtype: T.DataType) -> Column:
    """A value as text for grouping and reports.

    Integers in decimal, booleans as true/false, text unchanged; a float column first has
    NaN nulled and -0.0 folded into 0.0 so that equal numbers give equal text.
    Nested values are rendered as JSON.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.StringType):
        return c
    if _is_float(dtype):
        return F.when(~F.isnan(c), (c + F.lit(0.0)).cast("string"))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")
