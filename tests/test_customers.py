import math
import random

import pytest
from pyspark.sql import functions as F

from tablesmith.operators.association import category_association
from tablesmith.operators.drift import drift_report
from tablesmith.operators.latest import latest_rows
from tablesmith.operators.lift import lift_table
from tablesmith.operators.survival import retention_curve
from tablesmith.plans import accounts as acc
from tablesmith.plans import churn

NAN = float("nan")


def test_latest_row_is_whole_and_highest(spark):
    rows = [("a", 3, "No", 1.0), ("a", 5, None, NAN), ("a", 5, "No", 2.0), ("a", 5, "No", NAN), ("b", None, "Yes", None), ("b", None, "Yes", -1.0), ("c", None, None, None), ("hot", 1, "No", 1.0)]
    df = spark.createDataFrame(rows + [rows[-1]] * 500, "k string, t long, left string, x double").repartition(5)
    got = latest_rows(df, "k", ["t", "left"])
    assert got.columns == df.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, latest_rows(got.union(df), "k", ["t", "left"]).collect()))
    assert {r.k: (r.t, r.left, str(r.x)) for r in got.collect()} == {"a": (5, "No", "nan"), "b": (None, "Yes", "-1.0"), "c": (None, None, "None"), "hot": (1, "No", "1.0")}


def test_retention_equals_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["m", "y", None]), rng.choice([None, -1, *range(12)]), rng.random() < 0.4) for _ in range(400)] + [("one", 7, True)]
    want = {}
    for group in ("m", "y", "one"):
        members, kept = [(t, left) for g, t, left in rows if g == group and t is not None and t >= 0], 1.0
        for time in sorted({t for t, _ in members}):
            at_risk, n_left = sum(t >= time for t, _ in members), sum(left for t, left in members if t == time)
            kept *= 1 - n_left / at_risk
            want[group, time] = (at_risk, n_left, pytest.approx(kept))
    got = retention_curve(spark.createDataFrame(rows, "g string, t long, gone boolean"), "g", "t", F.col("gone")).collect()
    assert {(r.g, r.t): (r.at_risk, r.n_left, r.retention) for r in got} == want and len(got) == len(want)


def test_drift_is_symmetric_and_spans_zero_to_one(spark):
    a = spark.createDataFrame([(1.0, "x", None, -0.0), (2.0, "x", None, 1.0), (NAN, "y", None, 0.0), (4.0, None, None, 2.0)], "n double, c string, gone string, same double")
    b = spark.createDataFrame([(3.0, "z", "k", 0.0), (5.0, "z", "k", 0.0), (5.0, "z", None, 1.0), (6.0, "z", "k", 2.0)], a.schema)
    there = {r.column_name: tuple(r)[1:] for r in drift_report(a, b, ["n", "same"], ["c", "gone"]).collect()}
    assert there == {"n": (0.25, 0.0, pytest.approx(0.75)), "same": (0.0, 0.0, 0.0), "c": (0.25, 0.0, 1.0), "gone": (1.0, 0.25, None)}
    back = {r.column_name: tuple(r)[1:] for r in drift_report(b, a, ["n", "same"], ["c", "gone"]).collect()}
    assert back == {c: (y, x, d) for c, (x, y, d) in there.items()}


@pytest.mark.parametrize("n", [0, 3, 10, 237])
def test_lift_groups_differ_by_one_at_most(spark, n):
    rng = random.Random(n)
    scores = [rng.choice([0.5, rng.random()]) for _ in range(n)]
    df = spark.createDataFrame([(s, float(rng.random() < s)) for s in scores], "p double, y double").repartition(3)
    rows = lift_table(df, "p", "y").orderBy("decile").collect()
    assert [r.n for r in rows] == [n // 10 + (i < n % 10) for i in range(10) if n // 10 + (i < n % 10)]
    if n == 237:
        assert rows[0].lift > 1 > rows[-1].lift and rows[-1].captured == 1
        assert rows[0].churn_rate == rows[0].n_left / rows[0].n


def test_association_of_known_columns(spark):
    rows = [(str(i % 4), "abcd"[i % 4], i % 2 == 0, "same", None) for i in range(40)] + [(None, "a", True, "same", None)]
    got = {(r.col_a, r.col_b): (r.n, r.cramers_v) for r in category_association(spark.createDataFrame(rows, "p string, q string, r boolean, s string, t string"), list("pqrst")).collect()}
    assert len(got) == 25 and all(got[a, b] == got[b, a] for a, b in got)
    assert got["p", "q"] == (40, pytest.approx(1)) and got["q", "r"] == (41, pytest.approx(1)) and got["q", "s"] == (41, None) and got["p", "t"] == (0, None)
    independent = spark.range(36).select((F.col("id") % 4).alias("a"), F.floor(F.col("id") / 4).alias("b"))
    assert math.isclose(category_association(independent, ["a", "b"]).where("col_a < col_b").first().cramers_v, 0, abs_tol=1e-6)


def test_call_list_ranks_every_candidate_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    model = churn.train_churn_model(spark, base, trees=5, depth=4)
    current = spark.read.parquet(f"{base}/open_accounts.parquet")
    ranked, aside = (part.collect() for part in churn.call_list(current.union(current.limit(20)), acc.latest_accounts(spark, base), model.path, 90.0))
    assert sorted(r.position for r in ranked) == list(range(1, len(ranked) + 1))
    ranked.sort(key=lambda r: r.position)
    assert ranked == sorted(ranked, key=lambda r: (-r.expected_loss, r.customerID))
    assert all(0 < r.MonthlyCharges <= 90 for r in ranked) and {r.reason for r in aside} >= {"charge implausibly high"}
    left = {r.customerID for r in acc.latest_accounts(spark, base).where("Churn = 'Yes'").collect()}
    everyone = {r.customerID for r in current.select("customerID").distinct().collect()}
    assert {r.customerID for r in ranked} | {r.customerID for r in aside} == everyone - left


def test_backtest_and_tuning(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    months = churn.backtest(acc.extract_ingest(spark, base), churn.BACKTEST_FROM, trees=5, depth=4).orderBy("month").collect()
    assert [str(r.month) for r in months] == ["2024-04-01", "2024-05-01", "2024-06-01"]
    assert all(0 <= r.mean_probability <= 1 and r.n_left <= r.n for r in months)
    table, path = churn.tune_depth(spark, acc.accounts(spark, base), depths=(1, 4), trees=5)
    rows = table.collect()
    assert [r.max_depth for r in rows] == [1, 4] and sum(r.chosen for r in rows) == 1
    assert {r.n for r in rows} == {acc.accounts(spark, base).where("Churn is not null").count()}
    _, model = churn.load_churn_model(path)
    assert model.getMaxDepth() == next(r.max_depth for r in rows if r.chosen)
