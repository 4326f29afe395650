"""Churn model: feature preparation, training, evaluation, saving and scoring.

The feature stages and the forest are fitted on training rows only and saved under the
session's work directory; scoring loads them back and never refits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.encode import BinaryEncoder, OneHotEncoder, RareEncoder
from tablesmith.operators.forest import ForestModel
from tablesmith.operators.impute import GroupImputer, MissingFiller
from tablesmith.operators.latest import latest_rows
from tablesmith.operators.lift import lift_table
from tablesmith.operators.model import FeatureAssembler, feature_importance, forest, score
from tablesmith.operators.scale import Scaler
from tablesmith.operators.outliers import fit_fences
from tablesmith.operators.ranks import number_rows
from tablesmith.operators.split import split_sides
from tablesmith.operators.transforms import BandAdder, NumberParser
from tablesmith.plans.accounts import KEY, OPEN_ACCOUNTS, POSITIVE, TARGET, accounts, extract_ingest, latest_accounts
from tablesmith.session import cut_lineage, deal, new_path
from tablesmith.sources.tables import read_table

TEST_SHARE = 0.3
SPLIT_SEED = 20
FOREST_SEED = 46
RARE_SHARE = 0.01


def labelled_rows(df: DataFrame) -> DataFrame:
    """Rows with a label: ``label`` 1.0 for Yes, else 0.0; the raw target dropped."""
    y = F.when(F.col(TARGET) == POSITIVE, 1.0).otherwise(0.0)
    return df.where(F.col(TARGET).isNotNull()).withColumn("label", y).drop(TARGET)


def feature_pipeline(key: str = KEY) -> Pipeline:
    """Parse totals, impute them by gender, add bands, encode two-valued columns, merge
    rare text values (and encode columns that merging leaves with two values), one-hot
    encode 3-to-10-level columns, min-max scale numeric-role columns, fill and flag what is
    still missing, then assemble ``features``.  Each fit finds its columns on its own input."""
    keep = [key, "label", "split"]
    return Pipeline(
        stages=[
            NumberParser(["TotalCharges"]),
            GroupImputer("TotalCharges", "gender", "mean"),
            BandAdder([["TotalCharges", "total_charge"], ["tenure", "tenure_year"], ["MonthlyCharges", "plan_tier"]]),
            BinaryEncoder(exclude=keep),
            RareEncoder(RARE_SHARE, exclude=keep),
            BinaryEncoder(exclude=keep),
            OneHotEncoder(exclude=keep),
            Scaler("minmax", exclude=keep),
            MissingFiller(exclude=keep),
            FeatureAssembler(exclude=keep),
        ]
    )


@dataclass
class TrainedChurnModel:
    features: PipelineModel
    forest: ForestModel
    train: DataFrame
    test: DataFrame
    path: str

    def feature_names(self) -> list[str]:
        return self.features.stages[-1].feature_names()


def split_labelled(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled rows split 70/30 with the fixed seed, saved so both sides stay stable."""
    sides = deal(split_sides(labelled_rows(df), TEST_SHARE, SPLIT_SEED))
    train = sides.where(F.col("split") == "train").drop("split")
    test = sides.where(F.col("split") == "test").drop("split")
    return train, test


def train_churn_model(spark: SparkSession, base: str, trees: int | None = None, depth: int | None = None) -> TrainedChurnModel:
    """Fit feature stages and forest on the training side and save both."""
    train, test = split_labelled(spark, accounts(spark, base))
    features = feature_pipeline().fit(train)
    prepared = features.transform(train)
    kw = {}
    if trees:
        kw["trees"] = trees
    if depth:
        kw["depth"] = depth
    path = new_path(spark, "churn_model")
    features.write().overwrite().save(f"{path}/features")
    model = forest(seed=FOREST_SEED, **kw).fit(prepared, f"{path}/forest")
    return TrainedChurnModel(features, model, train, test, path)


def load_churn_model(path: str) -> tuple[PipelineModel, ForestModel]:
    return PipelineModel.load(f"{path}/features"), ForestModel.load(SparkSession.active(), f"{path}/forest")


def churn_training(spark: SparkSession, base: str) -> DataFrame:
    """Train, save, and report ``n_train, n_test, majority_rate, accuracy`` on the test side.
    Feature importances are written beside the saved model."""
    m = train_churn_model(spark, base)
    imp = feature_importance(spark, m.forest, m.feature_names())
    imp.write.mode("overwrite").parquet(f"{m.path}/importance")
    n_train = m.train.count()
    scored = score(m.forest, m.features.transform(m.test), ["label"])
    return scored.agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_rate"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def churn_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class for every held-out labelled row: ``customerID, label, prediction``."""
    m = train_churn_model(spark, base)
    features, model = load_churn_model(m.path)
    scored = score(model, features.transform(m.test), [KEY, "label"])
    return scored.select(KEY, F.col("label").cast("bigint").alias("label"), "prediction")


def score_with(features: PipelineModel, model: ForestModel, df: DataFrame) -> DataFrame:
    """Score rows with fitted feature stages and forest: ``customerID, churn_probability,
    prediction``.  Unseen values become Rare or all-zero indicators, as in training."""
    rows = df.drop(TARGET) if TARGET in df.columns else df
    scored = score(model, features.transform(rows.withColumn("label", F.lit(None).cast("double"))), [KEY])
    return scored.select(KEY, F.col("probability").alias("churn_probability"), "prediction")


def score_accounts(spark: SparkSession, df: DataFrame, model_path: str) -> DataFrame:
    """Score rows with the feature stages and forest saved under ``model_path``."""
    features, model = load_churn_model(model_path)
    return score_with(features, model, df)


def churn_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Score every open account with a freshly trained and saved model, write the scored
    table, and return it as written."""
    m = train_churn_model(spark, base)
    scored = score_accounts(spark, read_table(spark, base, OPEN_ACCOUNTS), m.path)
    out = f"{m.path}/scored"
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def churn_lift_table(spark: SparkSession, base: str) -> DataFrame:
    """Leavers found in each tenth of the held-out accounts, ranked by the churn model."""
    m = train_churn_model(spark, base)
    return lift_table(score(m.forest, m.features.transform(m.test), ["label"]), "probability", "label")


def call_list(open_rows: DataFrame, labelled: DataFrame, model_path: str, most: float | None) -> tuple[DataFrame, DataFrame]:
    """Open customers ranked by the monthly revenue expected to be lost, and those set aside.

    ``labelled`` has one row per customer; who left there is no candidate.  Candidates whose
    monthly charge is missing, not positive or above ``most`` are set aside with the ``reason``.
    """
    gone = labelled.where(F.col(TARGET) == POSITIVE).select(KEY)
    candidates = latest_rows(open_rows, KEY, ["tenure"]).join(gone, KEY, "left_anti")
    fee = F.col("MonthlyCharges")
    reason = F.when(fee.isNull() | F.isnan(fee), "no monthly charge").when(fee <= 0, "charge not positive").when(fee > F.lit(most), "charge implausibly high")
    judged = cut_lineage(candidates.withColumn("reason", reason))
    ranked = judged.where("reason is null").drop("reason")
    features, forest_model = load_churn_model(model_path)
    scored = score(forest_model, features.transform(ranked.withColumns({"label": F.lit(None).cast("double"), "_fee": fee})), [KEY, "_fee"])
    losses = scored.select(KEY, F.col("probability").alias("churn_probability"), F.col("_fee").alias("MonthlyCharges"), (F.col("probability") * F.col("_fee")).alias("expected_loss"))
    numbered = number_rows(losses, [F.col("expected_loss").desc(), KEY], "position")
    return numbered.select(KEY, "position", "churn_probability", "MonthlyCharges", "expected_loss"), judged.where("reason is not null").select(KEY, "MonthlyCharges", "reason")


def retention_call_list(spark: SparkSession, base: str) -> DataFrame:
    """The open customers in the order in which a retention campaign should call them.

    Trains and saves the churn model, loads it back, and writes the list and the customers set
    aside next to it; returns the list as written."""
    model = train_churn_model(spark, base)
    _, most = fit_fences(accounts(spark, base), ["MonthlyCharges"])["MonthlyCharges"]
    ranked, aside = call_list(read_table(spark, base, OPEN_ACCOUNTS), latest_accounts(spark, base), model.path, most)
    ranked.write.parquet(f"{model.path}/call_list")
    aside.write.parquet(f"{model.path}/set_aside")
    return spark.read.parquet(f"{model.path}/call_list")


BACKTEST_FROM = "2024-04-01"


def backtest(rows: DataFrame, first_tested: str, **forest_options: int) -> DataFrame:
    """Train on rows dated before ``first_tested`` and test on each later month.

    ``rows`` are ingested extract rows; the eight digits in ``file_name`` are a row's date, and
    rows without a valid one play no part.  Returns ``month``, ``n``, ``n_left``,
    ``mean_probability`` and ``accuracy``.
    """
    date = F.try_to_timestamp(F.regexp_extract("file_name", "[0-9]{8}", 0), F.lit("yyyyMMdd")).cast("date")
    dated = labelled_rows(rows).withColumn("split", date).where("split is not null").drop("file_name", "line_no")
    dated = deal(dated)
    is_past = F.col("split") < F.lit(first_tested).cast("date")
    past = dated.where(is_past).drop("split")
    features = feature_pipeline().fit(past)
    model = forest(seed=FOREST_SEED, **forest_options).fit(features.transform(past))
    later = dated.where(~is_past).withColumnRenamed("split", "_date")
    scored = score(model, features.transform(later), ["_date", "label"])
    return scored.groupBy(F.trunc("_date", "month").alias("month")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("label") == 1).alias("n_left"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def churn_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How a churn model trained on the first quarter's extracts does in each later month."""
    return backtest(extract_ingest(spark, base), BACKTEST_FROM)


DEPTHS = (5, 10, 30)
FOLDS = 3


def tune_depth(spark: SparkSession, rows: DataFrame, depths: tuple[int, ...] = DEPTHS, **forest_options: int) -> tuple[DataFrame, str]:
    """Cross-validated accuracy of each tree depth, and where the best model is saved.

    A hash of the customer picks the fold, so a customer's rows stay together and the folds are
    the same for every depth.  Features are fitted on each fold's training rows, once for all
    depths.  The model trained on all rows with the best depth (of equals, the lowest) is saved.
    """
    dealt = deal(labelled_rows(rows).withColumn("split", F.pmod(F.xxhash64(KEY, F.lit("fold")), F.lit(FOLDS))))
    right = {depth: 0 for depth in depths}
    for fold in range(FOLDS):
        train, test = (dealt.where(side).drop("split") for side in (F.col("split") != fold, F.col("split") == fold))
        if test.isEmpty() or train.isEmpty():
            continue
        features = feature_pipeline().fit(train)
        prepared, held_out = cut_lineage(features.transform(train)), cut_lineage(features.transform(test))
        grown = forest(seed=FOREST_SEED, **forest_options).fit_depths(prepared, {depth: new_path(spark, "forest") for depth in depths})
        for depth, model in grown.items():
            right[depth] += score(model, held_out, ["label"]).where("label = prediction").count()
    best = max(depths, key=lambda depth: (right[depth], -depth))

    everyone = dealt.drop("split")
    features = feature_pipeline().fit(everyone)
    path = new_path(spark, "tuned_churn_model")
    features.write().save(f"{path}/features")
    forest(seed=FOREST_SEED, depth=best, **forest_options).fit(features.transform(everyone), f"{path}/forest")

    n, share = everyone.agg(F.count("*"), F.avg("label")).first()
    results = [(depth, n, max(share, 1 - share), right[depth] / n, depth == best) for depth in depths]
    return spark.createDataFrame(results, "max_depth int, n long, majority_rate double, accuracy double, chosen boolean"), path


def churn_model_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the churn forest at each tree depth; the best one's model is saved."""
    return tune_depth(spark, accounts(spark, base))[0]


# ---- a five-feature forest on contract, tenure, charges and age ---------------------

CONTRACT_FEATURES = ["tenure", "MonthlyCharges", "SeniorCitizen", "Contract_One year", "Contract_Two year"]


def contract_rows(df: DataFrame) -> DataFrame:
    """Labelled rows with tenure, MonthlyCharges and SeniorCitizen present, the five
    features, ``label`` and the key."""
    m = F.col("MonthlyCharges")
    ok = (
        F.col(TARGET).isNotNull()
        & F.col("tenure").isNotNull()
        & m.isNotNull()
        & ~F.isnan(m)
        & F.col("SeniorCitizen").isNotNull()
    )
    return df.where(ok).select(
        KEY,
        F.col("tenure").cast("double").alias("tenure"),
        m.alias("MonthlyCharges"),
        F.col("SeniorCitizen").cast("double").alias("SeniorCitizen"),
        (F.col("Contract") == "One year").cast("double").alias("Contract_One year"),
        (F.col("Contract") == "Two year").cast("double").alias("Contract_Two year"),
        F.when(F.col(TARGET) == POSITIVE, 1.0).otherwise(0.0).alias("label"),
    )


@dataclass
class ContractForest:
    forest: ForestModel
    assembler: object
    train: DataFrame
    test: DataFrame
    path: str


def train_contract_forest(spark: SparkSession, base: str) -> ContractForest:
    rows = contract_rows(accounts(spark, base))
    sides = deal(split_sides(rows, TEST_SHARE, SPLIT_SEED))
    assembler = FeatureAssembler(exclude=[KEY, "label", "split"]).fit(sides)
    train = assembler.transform(sides.where(F.col("split") == "train"))
    test = assembler.transform(sides.where(F.col("split") == "test"))
    path = new_path(spark, "contract_forest")
    model = forest(seed=FOREST_SEED).fit(train, f"{path}/forest")
    return ContractForest(model, assembler, train, test, path)


def forest_fit(spark: SparkSession, base: str) -> DataFrame:
    """Train and save the five-feature forest; report its size and training accuracy."""
    cf = train_contract_forest(spark, base)
    model = ForestModel.load(spark, f"{cf.path}/forest")
    scored = score(model, cf.train, ["label"])
    return scored.agg(
        F.lit(model.trees).cast("int").alias("n_trees"),
        F.lit(len(model.cuts)).cast("int").alias("n_features"),
        F.count(F.lit(1)).alias("n_train"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("train_accuracy"),
    )


def forest_predict(spark: SparkSession, base: str) -> DataFrame:
    """Class-1 probability and predicted class of every held-out row."""
    cf = train_contract_forest(spark, base)
    scored = score(cf.forest, cf.test, [KEY, "label"])
    return scored.select(KEY, F.col("label").cast("bigint").alias("label"), "probability", "prediction")


def forest_feature_importance(spark: SparkSession, base: str, num: int | None = None) -> DataFrame:
    """The five features ranked by the forest's normalised impurity importance."""
    cf = train_contract_forest(spark, base)
    return feature_importance(spark, cf.forest, CONTRACT_FEATURES, num)


def feature_build(spark: SparkSession, base: str) -> DataFrame:
    """The model-ready feature table of all labelled accounts: key, label and every
    prepared feature column (stages fitted on these rows)."""
    rows = cut_lineage(labelled_rows(accounts(spark, base)))
    *stages, _assembler = feature_pipeline().getStages()
    return Pipeline(stages=stages).fit(rows).transform(rows)
