import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.operators import missing as miss
from tablesmith.operators import profile as prof
from tablesmith.operators.quantiles import approx_quantiles, exact_quantiles, long_values


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert prof.null_counts(df).first().n_missing == 2
    assert prof.describe_table(df).first()["mean"] == 1.0


def test_quantiles_interpolate_and_std_is_sample(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "x double")
    r = prof.describe_table(df).first()
    assert r.p50 == 2.5
    assert r.std == pytest.approx(1.290994, abs=1e-6)
    one = prof.describe_table(spark.createDataFrame([(5.0,)], "x double")).first()
    assert one["count"] == 1 and one.std is None and one.p50 == 5.0


def test_empty_column_describes_as_nulls(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    r = prof.describe_table(df).first()
    assert r["count"] == 0 and r["mean"] is None and r.p50 is None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy_with_ties_and_hot_value(spark, seed):
    rnd = random.Random(seed)
    vals = [rnd.choice([rnd.gauss(0, 5), 7.0, 7.0, float(rnd.randint(0, 20))]) for _ in range(3000)]
    vals += [3.0] * 1500  # a third of the rows share one value
    probs = [0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(7)
    q = exact_quantiles(long_values(df, ["x"]), probs, accuracy=50).orderBy("qi").collect()
    expected = np.quantile(np.array(vals), probs)
    assert [r.quantile for r in q] == pytest.approx(list(expected), abs=1e-9)


def test_approx_quantiles_stay_within_rank_error(spark):
    vals = [float(i) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    q = approx_quantiles(long_values(df, ["x"]), [0.01, 0.5, 0.99]).orderBy("qi").collect()
    for p, r in zip([0.01, 0.5, 0.99], q):
        assert abs(r.quantile - p * len(vals)) <= 0.001 * len(vals)


def test_roles_at_the_thresholds(spark):
    rows = [(i % 9, i % 10, f"t{i % 20}", f"u{i % 21}") for i in range(210)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c string, d string")
    roles = {r.column_name: r.role for r in prof.classify_columns(df).collect()}
    assert roles == {"a": "numeric_categorical", "b": "numeric", "c": "categorical", "d": "high_cardinality"}
    cr = prof.column_roles(df)
    assert sorted(cr.categorical + cr.numeric + cr.high_cardinality) == ["a", "b", "c", "d"]


def test_category_shares_leave_out_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    got = {(r.value, r["count"], r.ratio) for r in prof.category_summary(df, ["c"]).collect()}
    assert got == {("a", 2, 50.0), ("b", 1, 25.0)}


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in range(11)], "x double")
    counts = [r["count"] for r in prof.histogram(df, ["x"]).orderBy("bin").collect()]
    assert counts == [1] * 9 + [2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h = prof.histogram(const, ["x"]).orderBy("bin").collect()
    assert h[0].lower == 2.5 and h[-1].upper == pytest.approx(3.5) and sum(r["count"] for r in h) == 2


def test_missing_ratio_rounds_half_to_even(spark):
    df = spark.createDataFrame([(None if i == 0 else 1.0,) for i in range(800)], "x double")
    assert miss.missing_report(df).first().ratio == 0.12


def test_correlation_skips_null_pairs_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (4.0, None, 5.0)], "a double, b double, k double")
    got = {(r.col_a, r.col_b): r.corr for r in prof.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert got[("a", "b")] == pytest.approx(1.0)
    assert got[("a", "k")] is None and got[("k", "k")] is None and got[("a", "a")] == 1.0


def test_distinct_counts_ignore_nan_and_null_and_keep_case(spark):
    df = spark.createDataFrame([("Male", 1.0), ("male", float("nan")), (None, 1.0), ("Male", None)], "g string, x double")
    got = {r.column_name: r.n_distinct for r in prof.distinct_counts(df).collect()}
    assert got == {"g": 2, "x": 1}


def test_reports_are_unchanged_by_repartitioning(spark):
    rows = [(i % 7, float(i % 13) if i % 11 else None, "abc"[i % 3]) for i in range(500)]
    df = spark.createDataFrame(rows, "a bigint, x double, s string")
    one = sorted(prof.describe_table(df).collect())
    many = sorted(prof.describe_table(df.repartition(5)).collect())
    for a, b in zip(one, many):
        assert a.column_name == b.column_name and a["count"] == b["count"]
        assert list(a)[2:] == pytest.approx(list(b)[2:], rel=1e-12)


def test_head_and_tail_order_nulls_first(spark):
    df = spark.createDataFrame([("b", 1), ("a", None), ("a", 2), ("c", 0), (None, 5)], "k string, v bigint")
    head = [(r.rank, r.k, r.v) for r in prof.head_rows(df, ["k", "v"], 2).collect()]
    assert head == [(1, None, 5), (2, "a", None)]
    tail = [(r.rank, r.k, r.v) for r in prof.tail_rows(df, ["k", "v"], 2).collect()]
    assert tail == [(1, "b", 1), (2, "c", 0)]


def test_empty_table_reports(spark):
    df = spark.createDataFrame([], "x double, s string")
    assert prof.table_shape(df).first().n_rows == 0
    assert {r.n_missing for r in prof.null_counts(df).collect()} == {0}
    assert prof.describe_table(df).first()["count"] == 0


def test_column_names_with_spaces_and_dots(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b")], "`my col.x` double, `s t` string")
    assert prof.describe_table(df).first().column_name == "my col.x"
    assert {r.column_name for r in prof.distinct_counts(df).collect()} == {"my col.x", "s t"}
    assert df.select(F.col("`my col.x`")).count() == 2
