import math

from pyspark.sql import functions as F

from tablesmith.functions import coerce_numeric, value_text


def test_coerce_numeric_accepts_plain_decimals_only(spark):
    texts = [" 1.5 ", "1e3", " ", "", "1d", "1_000", "NaN", "-.5", "+2.", "1,234.00", "inf", "Infinity", "NA", None, "1E-2", "  7"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(coerce_numeric("s").alias("v")).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, None, -0.5, 2.0, None, None, None, None, None, 0.01, 7.0]
    assert not any(v is not None and math.isnan(v) for v in got)


def test_value_text_normalises_numbers_and_booleans(spark):
    df = spark.createDataFrame([(1, True, -0.0, float("nan"))], "i bigint, b boolean, d double, n double")
    r = df.select(
        value_text(F.col("i"), df.schema["i"].dataType).alias("i"),
        value_text(F.col("b"), df.schema["b"].dataType).alias("b"),
        value_text(F.col("d"), df.schema["d"].dataType).alias("d"),
        value_text(F.col("n"), df.schema["n"].dataType).alias("n"),
    ).first()
    assert (r.i, r.b, r.d, r.n) == ("1", "true", "0.0", None)


def test_numbers_before_a_line_break_are_text(spark):
    df = spark.createDataFrame([("12\n",), ("12 ",)], "s string")
    assert [r.v for r in df.select(coerce_numeric("s").alias("v")).collect()] == [None, 12.0]
