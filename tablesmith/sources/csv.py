"""Header CSV files with missing-value tokens, read into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.parse import INTEGER_PATTERN, NUMBER_PATTERN

# Text that a spreadsheet-style CSV reader takes for a missing value: the empty field and
# these tokens, compared exactly.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    na_tokens=NA_TOKENS,
    infer_types: bool = True,
    text_columns: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read a header CSV: every field as text, NA tokens as null, then types by content.

    With ``schema`` the columns are cast to it (unparseable values become null).  Without
    it, a text column whose present values all are whole numbers that fit becomes bigint, all
    numbers double, and all true or false boolean; anything else stays text, such as codes
    of 20 digits and the columns named in ``text_columns``.  Quoted fields may hold line
    breaks; without any, ``multi_line=False`` lets Spark split large files among tasks.
    Type inference is one aggregate over all columns, so its cost does not grow with the
    number of passes.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    tokens = list(na_tokens)
    cleaned = raw.select(
        *[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )
    if schema is not None:
        return cleaned.select(*[_cast_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])
    if not infer_types:
        return cleaned
    checks = []
    inferred = [c for c in cleaned.columns if c not in set(text_columns)]
    if not inferred:
        return cleaned
    for c in inferred:
        col = F.col(f"`{c}`")
        # A whole number too long for bigint is a code, whose digits only text keeps.
        code = col.rlike(INTEGER_PATTERN) & col.try_cast("bigint").isNull()
        checks += [
            F.count_if(~col.rlike(INTEGER_PATTERN) | code).alias(f"{c}\u0000int"),
            F.count_if(~col.rlike(NUMBER_PATTERN) | code).alias(f"{c}\u0000num"),
            F.count_if(~F.lower(col).isin("true", "false")).alias(f"{c}\u0000bool"),
            F.count(col).alias(f"{c}\u0000n"),
        ]
    row = cleaned.agg(*checks).first().asDict()
    out = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        if c not in inferred or row[f"{c}\u0000n"] == 0:
            out.append(col.alias(c))
        elif row[f"{c}\u0000int"] == 0:
            out.append(_cast_text(col, T.LongType()).alias(c))
        elif row[f"{c}\u0000num"] == 0:
            out.append(_cast_text(col, T.DoubleType()).alias(c))
        elif row[f"{c}\u0000bool"] == 0:
            out.append(_cast_text(col, T.BooleanType()).alias(c))
        else:
            out.append(col.alias(c))
    return cleaned.select(*out)


def _cast_text(col, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.BooleanType):
        return F.when(F.lower(col) == "true", F.lit(True)).when(F.lower(col) == "false", F.lit(False))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(F.trim(col).rlike(INTEGER_PATTERN), F.trim(col).try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.trim(col).rlike(NUMBER_PATTERN), F.trim(col).cast(dtype))
    return col.try_cast(dtype)
