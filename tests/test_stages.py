import pytest
from pyspark.sql import functions as F

from tablesmith.operators.encode import BinaryEncoder, LabelEncoder, OneHotEncoder, RareEncoder, encode_labels


def test_label_codes_sort_numbers_as_numbers(spark):
    df = spark.createDataFrame([(10,), (2,), (1,), (None,)], "c bigint")
    got = [r.code for r in LabelEncoder(["c"], ["code"]).fit(df).transform(df).collect()]
    assert got == [2, 1, 0, None]


def test_one_hot_drops_first_level_and_zeroes_nulls(spark):
    df = spark.createDataFrame([(10,), (2,), (1,), (None,)], "c bigint")
    model = OneHotEncoder(input_cols=["c"]).fit(df)
    out = model.transform(df)
    assert out.columns == ["c_2", "c_10"]
    assert [tuple(r) for r in out.collect()] == [(0, 1), (1, 0), (0, 0), (0, 0)]


def test_binary_encoder_finds_two_valued_columns(spark):
    df = spark.createDataFrame([("Yes", True, 1, "a"), ("No", False, 0, "b"), (None, True, 1, "c")], "t string, b boolean, n bigint, s string")
    out = BinaryEncoder().fit(df).transform(df)
    assert [tuple(r) for r in out.collect()] == [(1, 1, 1, "a"), (0, 0, 0, "b"), (None, 1, 1, "c")]


def test_rare_values_merge_strictly_below_the_share(spark):
    rows = [("a",)] * 196 + [("b",)] * 2 + [("c",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    out = RareEncoder(0.01).fit(df).transform(df)
    counts = {r.v: r["count"] for r in out.groupBy("v").count().collect()}
    assert counts == {"a": 196, "b": 2, "Rare": 1, None: 1}
    unseen = spark.createDataFrame([("zz",), ("a",)], "v string")
    assert [r.v for r in RareEncoder(0.01).fit(df).transform(unseen).collect()] == ["Rare", "a"]


def test_a_million_levels_and_a_common_one_get_sorted_codes(spark):
    number = F.when(F.col("id") < 1_000_000, F.col("id")).when(F.col("id") < 1_400_000, 77)
    df = spark.range(1_400_003).select(F.lpad(number.cast("string"), 7, "0").alias("v"), number.alias("want"))
    got = encode_labels(df, "v", "code")
    assert got.columns == ["v", "want", "code"]
    assert got.agg(F.count("*"), F.count("code"), F.count_if(~F.col("code").eqNullSafe(F.col("want")))).first()[:] == (1_400_003, 1_400_000, 0)


def test_labels_of_odd_columns(spark):
    df = spark.createDataFrame([(10.0,), (2.0,), (float("nan"),), (None,), (2.0,)], "c double")
    assert sorted((r.code is None, r.code) for r in encode_labels(df, "c", "code").collect() if r.code is not None) == [(False, 0), (False, 0), (False, 1)]
    assert encode_labels(df, "c", "code").count() == 5 and encode_labels(df.limit(0), "c", "code").count() == 0
