from pyspark.sql import functions as F

from tablesmith.plans import accounts as acc
from tablesmith.plans import churn
from tablesmith.session import deal


def test_training_beats_majority_and_models_reload(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    m = churn.train_churn_model(spark, base, trees=30, depth=8)
    n_lab = spark.read.parquet(f"{base}/telco_accounts.parquet").where("Churn IS NOT NULL").count()
    n_test = m.test.count()
    assert n_test == -(-3 * n_lab // 10) and m.train.count() + n_test == n_lab
    names = m.feature_names()
    assert "customerID" not in names and "label" not in names
    first = churn.score_with(m.features, m.forest, m.test)
    again = churn.score_accounts(spark, m.test, m.path)
    a = {r.customerID: r.churn_probability for r in first.collect()}
    b = {r.customerID: r.churn_probability for r in again.collect()}
    assert a == b
    scored = first.join(m.test.select("customerID", "label"), "customerID")
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    rate = m.test.agg(F.avg("label")).first()[0]
    assert acc > max(rate, 1 - rate)


def test_feature_importances_sum_to_one(spark, data_dir):
    imp = churn.forest_feature_importance(spark, f"{data_dir}/sf0.01").collect()
    assert [r.rank for r in imp] == [1, 2, 3, 4, 5]
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in imp)


def test_open_accounts_score_near_the_churn_share(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    scored = churn.churn_scoring(spark, base)
    assert scored.count() == spark.read.parquet(f"{base}/open_accounts.parquet").count()
    mean_p = scored.agg(F.avg("churn_probability")).first()[0]
    share = spark.read.parquet(f"{base}/telco_accounts.parquet").where("Churn IS NOT NULL").agg(
        F.avg((F.col("Churn") == "Yes").cast("double"))
    ).first()[0]
    assert abs(mean_p - share) < 0.05


def test_feature_table_holds_every_prepared_feature(spark, data_dir):
    rows = churn.feature_build(spark, f"{data_dir}/sf0.001")
    features = [c for c in rows.columns if c not in ("customerID", "label")]
    assert {"gender", "tenure", "TotalCharges", "Contract_One year", "PaperlessBilling"} <= {c if not c.startswith("gender") else "gender" for c in features}
    assert all(t in ("bigint", "double") for c, t in rows.dtypes if c != "customerID")
    ends = rows.selectExpr("count(*) n", "min(tenure) low", "max(tenure) high", "min(TotalCharges) a", "max(TotalCharges) b").first()
    labelled = spark.read.parquet(f"{data_dir}/sf0.001/telco_accounts.parquet").where("Churn is not null").count()
    assert tuple(ends) == (labelled, 0.0, 1.0, 0.0, 1.0)
    assert rows.count() == rows.dropna().count()


def test_training_rows_lie_the_same_however_they_arrive(spark, data_dir):
    rows = churn.labelled_rows(acc.accounts(spark, f"{data_dir}/sf0.001"))
    dealt = [deal(rows.repartition(n), rows_per_task=40).withColumn("part", F.spark_partition_id()) for n in (1, 2, 13)]
    found = [list(map(str, d.collect())) for d in dealt]
    assert found[0] == found[1] == found[2] and dealt[0].rdd.getNumPartitions() == -(-len(found[0]) // 40)
