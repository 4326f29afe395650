import random

from pyspark.sql import functions as F

from tablesmith.operators.ranks import number_rows, number_within


def test_numbers_follow_the_order(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 1.5, float("nan"), *range(50)]) for _ in range(3_000)]
    df = spark.createDataFrame([(i, v if v is None else float(v)) for i, v in enumerate(values)], "id long, v double").repartition(7)
    rows = number_rows(df, [F.col("v").desc(), "id"], "n").orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, 3_001))
    assert [r.id for r in rows] == [r.id for r in df.orderBy(F.col("v").desc(), "id").collect()]


def test_numbers_within_a_key_that_holds_most_rows(spark):
    df = spark.range(4_000).select("id", F.when(F.col("id") % 4 == 0, F.col("id") % 40).otherwise(-1).alias("k"))
    rows = number_within(df, ["k"], [F.col("id").desc()]).collect()
    places = {}
    for r in sorted(rows, key=lambda r: -r.id):
        places[r.k] = places.get(r.k, 0) + 1
        assert r.row_number == places[r.k]
    assert len(rows) == 4_000


def test_no_rows(spark):
    assert number_rows(spark.range(0), ["id"]).count() == 0
