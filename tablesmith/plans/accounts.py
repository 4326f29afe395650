"""Profiling, cleaning and outlier reports over the labelled customer accounts.

Every function takes ``(spark, base)``, reads ``telco_accounts`` (and other tables) from
the folder ``base`` and returns a DataFrame.  Column names of the attrition extract appear
only here; the operators they call work on any flat table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.functions.bands import PLAN_TIERS, TENURE_YEARS, TOTAL_CHARGE_BANDS, apply_bands
from tablesmith.functions.parse import coerce_numeric, is_missing
from tablesmith.operators import missing as miss
from tablesmith.operators import outliers as out
from tablesmith.operators import profile as prof
from tablesmith.operators import target as tgt
from tablesmith.operators.association import category_association as associate
from tablesmith.operators.drift import drift_report
from tablesmith.operators.latest import latest_rows
from tablesmith.operators.survival import retention_curve as survival_curve
from tablesmith.session import cut_lineage
from tablesmith.sources.tables import read_table

ACCOUNTS = "telco_accounts"
OPEN_ACCOUNTS = "open_accounts"
KEY = "customerID"
TARGET = "Churn"
POSITIVE = "Yes"
NEGATIVE = "No"
# Columns with many values: months as a customer and the two charges.
NUMERIC_ROLE = ["tenure", "MonthlyCharges", "TotalCharges"]
# Columns with few values, text and number alike, the target left out.
CATEGORICAL = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "TechSupport", "StreamingTV", "Contract",
    "PaperlessBilling", "PaymentMethod",
]
# Columns whose gaps are tracked together.
MISSING_TRACKED = ["gender", "tenure", "MonthlyCharges", "TotalCharges", "Churn"]


def accounts(spark: SparkSession, base: str) -> DataFrame:
    """The labelled account extract as delivered."""
    return read_table(spark, base, ACCOUNTS)


def parse_totals(df: DataFrame) -> DataFrame:
    """TotalCharges parsed from text to a double in place; unparseable text becomes null."""
    return df.withColumn("TotalCharges", coerce_numeric("TotalCharges"))


def parsed_accounts(spark: SparkSession, base: str) -> DataFrame:
    return parse_totals(accounts(spark, base))


def churn_flag() -> Column:
    """1 for Yes, 0 for No, null for a missing label."""
    return tgt.target_flag(TARGET, POSITIVE, NEGATIVE)


# ---- columns and rows ---------------------------------------------------------------

def column_types(spark: SparkSession, base: str) -> DataFrame:
    return prof.column_types(accounts(spark, base))


def select_by_type(spark: SparkSession, base: str) -> DataFrame:
    return prof.select_by_type(accounts(spark, base))


def select_by_name(spark: SparkSession, base: str, text: str = "Service") -> DataFrame:
    """Columns whose name contains ``text``, matched with case."""
    df = accounts(spark, base)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if text in c])


def drop_null_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the numeric projection with no missing value (NaN counts as missing)."""
    df = prof.select_by_type(accounts(spark, base))
    types = prof._types(df)
    keep = None
    for c in df.columns:
        ok = ~is_missing(F.col(f"`{c}`"), types[c])
        keep = ok if keep is None else keep & ok
    return df.where(keep)


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    return prof.table_shape(accounts(spark, base))


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    return prof.null_counts(accounts(spark, base))


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return prof.distinct_counts(accounts(spark, base)).orderBy("position").drop("position")


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return prof.approx_distinct_counts(accounts(spark, base))


def head_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    df = accounts(spark, base)
    return prof.head_rows(df, df.columns, n)


def tail_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    df = accounts(spark, base)
    return prof.tail_rows(df, df.columns, n)


def rows_by_key(spark: SparkSession, base: str, threshold: float = 1000.0) -> DataFrame:
    """Every row of the customers that have a row with MonthlyCharges above ``threshold``
    (a charge far above any price list, usually a unit error)."""
    df = accounts(spark, base)
    m = F.col("MonthlyCharges")
    flagged = df.where(~F.isnan(m) & (m > threshold)).select(KEY)
    return df.join(flagged, KEY, "left_semi")


# ---- descriptions -------------------------------------------------------------------

def describe_table(spark: SparkSession, base: str) -> DataFrame:
    return prof.describe_table(accounts(spark, base))


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    return prof.numeric_summary(parsed_accounts(spark, base), NUMERIC_ROLE)


def approx_describe_table(spark: SparkSession, base: str) -> DataFrame:
    return prof.describe_table(
        parsed_accounts(spark, base), NUMERIC_ROLE, percentiles=(0.05, 0.5, 0.95, 0.99), method="approx"
    )


def table_overview(spark: SparkSession, base: str) -> DataFrame:
    return prof.table_overview(accounts(spark, base))


def classify_columns(spark: SparkSession, base: str) -> DataFrame:
    return prof.classify_columns(parsed_accounts(spark, base))


def choose_encodings(spark: SparkSession, base: str) -> DataFrame:
    return prof.choose_encodings(parsed_accounts(spark, base))


def category_summary(spark: SparkSession, base: str) -> DataFrame:
    return prof.category_summary(accounts(spark, base), CATEGORICAL + [TARGET])


def histogram(spark: SparkSession, base: str) -> DataFrame:
    return prof.histogram(parsed_accounts(spark, base), NUMERIC_ROLE)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return prof.correlation_matrix(parsed_accounts(spark, base), NUMERIC_ROLE)


# ---- single-column transforms -------------------------------------------------------

def coerce_numeric_totals(spark: SparkSession, base: str) -> DataFrame:
    df = accounts(spark, base)
    return df.select(KEY, "TotalCharges", coerce_numeric("TotalCharges").alias("value"))


def bool_to_int(spark: SparkSession, base: str) -> DataFrame:
    return accounts(spark, base).select(KEY, F.col("PaperlessBilling").cast("bigint").alias("PaperlessBilling"))


def total_charge_band(spark: SparkSession, base: str) -> DataFrame:
    df = parsed_accounts(spark, base)
    return df.select(KEY, "TotalCharges", apply_bands("TotalCharges", TOTAL_CHARGE_BANDS).alias(TOTAL_CHARGE_BANDS.output))


def tenure_year(spark: SparkSession, base: str) -> DataFrame:
    df = accounts(spark, base)
    return df.select(KEY, "tenure", apply_bands("tenure", TENURE_YEARS).alias(TENURE_YEARS.output))


def plan_tier(spark: SparkSession, base: str) -> DataFrame:
    df = accounts(spark, base)
    return df.select(KEY, "MonthlyCharges", apply_bands("MonthlyCharges", PLAN_TIERS).alias(PLAN_TIERS.output))


# ---- target breakdowns --------------------------------------------------------------

def target_mean_by_category(spark: SparkSession, base: str) -> DataFrame:
    return tgt.target_mean_by_category(accounts(spark, base), CATEGORICAL, churn_flag())


def churn_rate_by_contract(spark: SparkSession, base: str) -> DataFrame:
    """Share of labelled customers who left, per contract type (any label but Yes stays)."""
    y = tgt.target_flag(TARGET, POSITIVE, negative=None)
    return tgt.target_rate_by_group(accounts(spark, base), "Contract", y)


def churn_rate_by_band(spark: SparkSession, base: str) -> DataFrame:
    df = parsed_accounts(spark, base)
    banded = df.select(
        churn_flag().alias("_y"),
        apply_bands("tenure", TENURE_YEARS).alias("tenure_year"),
        apply_bands("MonthlyCharges", PLAN_TIERS).alias("plan_tier"),
        apply_bands("TotalCharges", TOTAL_CHARGE_BANDS).alias("total_charge_band"),
    )
    return tgt.target_rate_by_columns(
        banded, ["tenure_year", "plan_tier", "total_charge_band"], F.col("_y"), name="band"
    )


def numeric_mean_by_target(spark: SparkSession, base: str) -> DataFrame:
    return tgt.numeric_mean_by_target(parsed_accounts(spark, base), NUMERIC_ROLE, churn_flag())


def rare_report(spark: SparkSession, base: str) -> DataFrame:
    return tgt.rare_report(accounts(spark, base), CATEGORICAL, churn_flag())


def rule_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the rule 'month-to-month customers leave' on the labelled rows."""
    df = accounts(spark, base).where(F.col(TARGET).isNotNull())
    label = F.when(F.col(TARGET) == POSITIVE, 1).otherwise(0)
    pred = F.when(F.col("Contract") == "Month-to-month", 1).otherwise(0)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((label == pred).cast("double")).alias("accuracy"),
    )


# ---- missing values -----------------------------------------------------------------

def missing_report(spark: SparkSession, base: str) -> DataFrame:
    return miss.missing_report(parsed_accounts(spark, base))


def missing_vs_target(spark: SparkSession, base: str) -> DataFrame:
    df = parsed_accounts(spark, base)
    cols = [c for c in df.columns if c != TARGET]
    return miss.missing_vs_target(df, churn_flag(), cols)


def missing_flags(spark: SparkSession, base: str) -> DataFrame:
    df = parsed_accounts(spark, base)
    return miss.missing_flags(df, NUMERIC_ROLE, keep=[KEY])


def missing_pattern_counts(spark: SparkSession, base: str) -> DataFrame:
    return miss.missing_pattern_counts(parsed_accounts(spark, base), MISSING_TRACKED)


def missing_flag_correlation(spark: SparkSession, base: str) -> DataFrame:
    return miss.missing_flag_correlation(parsed_accounts(spark, base), MISSING_TRACKED)


# ---- outliers -----------------------------------------------------------------------

def outlier_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return out.fences(parsed_accounts(spark, base), NUMERIC_ROLE).select("column_name", "low", "up")


def approx_outlier_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return out.fences(parsed_accounts(spark, base), NUMERIC_ROLE, method="approx")


def has_outliers(spark: SparkSession, base: str) -> DataFrame:
    return out.has_outliers(parsed_accounts(spark, base), NUMERIC_ROLE)


def outlier_rows(spark: SparkSession, base: str) -> DataFrame:
    return out.outlier_rows(parsed_accounts(spark, base), NUMERIC_ROLE, [KEY])


def outlier_capping(spark: SparkSession, base: str) -> DataFrame:
    return out.cap_outliers(parsed_accounts(spark, base), NUMERIC_ROLE, keep=[KEY])


def outlier_removal(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the raw table kept where no parsed value lies outside its fences."""
    raw = accounts(spark, base)
    parsed_value = coerce_numeric("TotalCharges")
    bounds = out.fit_fences(parse_totals(raw), NUMERIC_ROLE)
    checked = raw.withColumn("_total", parsed_value)
    kept = out.remove_outliers(
        checked.withColumnRenamed("TotalCharges", "_text").withColumnRenamed("_total", "TotalCharges"),
        NUMERIC_ROLE,
        bounds=bounds,
    )
    return kept.drop("TotalCharges").withColumnRenamed("_text", "TotalCharges").select(*raw.columns)


def outlier_screening(spark: SparkSession, base: str) -> DataFrame:
    return out.screen_outliers(parsed_accounts(spark, base), NUMERIC_ROLE, [KEY])


def boxplot_stats(spark: SparkSession, base: str) -> DataFrame:
    return out.boxplot_stats(parsed_accounts(spark, base), NUMERIC_ROLE)


def zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    return out.zscore_outliers(parsed_accounts(spark, base), NUMERIC_ROLE, [KEY])


# ---- neighbours and local outliers --------------------------------------------------

def _lof(spark: SparkSession, base: str, error: float = 0.0) -> DataFrame:
    from tablesmith.operators import lof

    return lof.lof_scores(parsed_accounts(spark, base), NUMERIC_ROLE, [KEY], error=error)


def lof_scores(spark: SparkSession, base: str) -> DataFrame:
    """Negated local outlier factor of every complete account on tenure and both charges."""
    return _lof(spark, base)


def approx_lof_scores(spark: SparkSession, base: str, error: float = 0.5) -> DataFrame:
    """As ``lof_scores`` with neighbours whose k-th distance is at most ``1 + error`` times the true one."""
    return _lof(spark, base, error=error)


def lof_labels(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.operators import lof

    return lof.lof_labels(_lof(spark, base)).select(KEY, "score", "label")


def lof_score_curve(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.operators import lof

    return lof.lowest_scores(_lof(spark, base), 51)


def lof_outliers(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.operators import lof

    return lof.strongest_outliers(_lof(spark, base), 5)


def lof_outlier_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Full rows of the strongest local outliers, fetched back by their values: each
    flagged point is the row it came from, so its copies come back once per copy."""
    from tablesmith.operators import lof

    raw = accounts(spark, base)
    # Only the three values are scored; whole rows meet the few flagged points.
    flagged = lof.strongest_outliers(lof.lof_scores(parse_totals(raw), NUMERIC_ROLE, []), 5).distinct()
    rows = raw.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in raw.columns]))
    rows = lof.complete_points(parse_totals(rows), NUMERIC_ROLE, ["_row"])
    return rows.join(F.broadcast(flagged), NUMERIC_ROLE).select("_row.*", "score")


def nearest_neighbours(spark: SparkSession, base: str, n_neighbors: int = 20) -> DataFrame:
    """The k nearest other complete accounts of every complete account, exactly."""
    from tablesmith.operators import lof
    from tablesmith.operators import neighbours as nb

    rows = lof.complete_points(parsed_accounts(spark, base), NUMERIC_ROLE, [KEY])
    points = nb.distinct_points(rows, NUMERIC_ROLE)
    n = points.agg(F.sum("w")).first()[0] or 0
    k = min(n_neighbors, n - 1)
    if k <= 0:
        return rows.select(
            KEY, *NUMERIC_ROLE, F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("neighbour_id"), F.lit(None).cast("double").alias("distance"),
        ).where(F.lit(False))
    nn = nb.self_knn(points, NUMERIC_ROLE, k)
    return nb.named_neighbours(rows, points, nn, NUMERIC_ROLE, KEY, k).select(
        KEY, *NUMERIC_ROLE, "rank", F.col("neighbour").alias("neighbour_id"), F.col("dist").alias("distance")
    )


def knn_impute(spark: SparkSession, base: str, n_neighbors: int = 5) -> DataFrame:
    """Missing TotalCharges filled with the mean over the 5 nearest complete accounts by
    tenure and MonthlyCharges (ties by customer code, then total)."""
    from tablesmith.operators import neighbours as nb

    dims = ["tenure", "MonthlyCharges"]
    df = parsed_accounts(spark, base).select(
        KEY, F.col("tenure").cast("double").alias("tenure"),
        F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges")).alias("MonthlyCharges"), "TotalCharges",
    )
    coords_ok = F.col("tenure").isNotNull() & F.col("MonthlyCharges").isNotNull()
    donors = df.where(coords_ok & F.col("TotalCharges").isNotNull())
    # Of the donors at one place, only the first in tie order can count.
    place = Window.partitionBy(*dims).orderBy(KEY, "TotalCharges")
    donors = cut_lineage(donors.withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= n_neighbors))
    places = donors.where(F.col("_place") == 1).drop("_place")
    refs = cut_lineage(places.withColumns({"rid": F.monotonically_increasing_id(), "w": F.lit(1).cast("long")}))
    wanted = df.where(coords_ok & F.col("TotalCharges").isNull())
    queries = nb.distinct_points(wanted, dims).select(
        F.col("pid").alias("qid"), F.lit(None).cast("long").alias("self_rid"), *dims
    )
    nn = nb.knn(refs, queries, dims, n_neighbors, tie=[KEY, "TotalCharges"])
    listed = nn.join(refs.select("rid", *dims), "rid").join(donors, dims).drop(*dims)
    nearest = F.row_number().over(Window.partitionBy("qid").orderBy("dist", KEY, "TotalCharges"))
    means = (
        listed.withColumn("_rank", nearest)
        .where(F.col("_rank") <= n_neighbors)
        .groupBy("qid")
        .agg(F.avg("TotalCharges").alias("_fill"))
        .join(queries.select("qid", *dims), "qid")
        .select(*dims, "_fill")
    )
    filled = df.join(means, dims, "left")
    return filled.select(KEY, F.coalesce("TotalCharges", F.when(F.col("TotalCharges").isNull(), F.col("_fill"))).alias("TotalCharges"))


# ---- imputation and scaling ---------------------------------------------------------

def group_mean_impute(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.operators.impute import impute_by_group

    df = parsed_accounts(spark, base).select(KEY, "gender", "TotalCharges")
    return impute_by_group(df, "TotalCharges", "gender", "mean")


def group_median_impute(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.operators.impute import impute_by_group

    df = parsed_accounts(spark, base).select(KEY, "gender", "TotalCharges")
    return impute_by_group(df, "TotalCharges", "gender", "median")


def group_mode_impute(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.operators.impute import impute_by_group

    df = accounts(spark, base).select(KEY, "Contract", "PaymentMethod")
    return impute_by_group(df, "PaymentMethod", "Contract", "mode")


def _scaled(spark: SparkSession, base: str, method: str) -> DataFrame:
    from tablesmith.operators.scale import scale

    df = parsed_accounts(spark, base).select(KEY, *NUMERIC_ROLE)
    return scale(df, NUMERIC_ROLE, method)


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    return _scaled(spark, base, "minmax")


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    return _scaled(spark, base, "standard")


def robust_scale(spark: SparkSession, base: str) -> DataFrame:
    return _scaled(spark, base, "robust")


# ---- encoding -----------------------------------------------------------------------

def label_encode(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.operators.encode import encode_labels

    return encode_labels(accounts(spark, base).select(KEY, TARGET), TARGET, "churn_code")


def binary_encode(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.operators.encode import BinaryEncoder

    df = parsed_accounts(spark, base)
    return BinaryEncoder().fit(df).transform(df)


def rare_encode(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    from tablesmith.operators.encode import RareEncoder

    df = parsed_accounts(spark, base)
    return RareEncoder(threshold, exclude=[KEY]).fit(df).transform(df)


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """The accounts with 0/1 indicators in place of every column of 3 to 10 values, after
    rare values are merged."""
    from tablesmith.operators.encode import OneHotEncoder

    merged = cut_lineage(rare_encode(spark, base))
    return OneHotEncoder(exclude=[KEY]).fit(merged).transform(merged)


def feature_label_split(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.operators.model import feature_label_split as split

    return split(accounts(spark, base), TARGET, [KEY], POSITIVE, NEGATIVE)


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Every row with ``split`` = test or train; exactly ceil(0.3 N) test rows, seed 20."""
    from tablesmith.operators.split import split_sides

    return split_sides(accounts(spark, base), 0.3, 20)


# ---- extract ingestion --------------------------------------------------------------

def extract_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the delivered extract lines into a fresh typed table (and quarantine), and
    return the loaded rows."""
    from tablesmith.session import new_path
    from tablesmith.sources.extract import ingest_lines, read_loaded

    out = new_path(spark, "extract_ingest")
    ingest_lines(read_table(spark, base, "extract_lines"), f"{out}/accounts", f"{out}/quarantine")
    return read_loaded(spark, f"{out}/accounts")


def outlier_screening_to(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write the rows outside any fence to ``target`` and return them as written."""
    out.screen_outliers(parsed_accounts(spark, base), NUMERIC_ROLE, [KEY]).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def outlier_screening_written(spark: SparkSession, base: str) -> DataFrame:
    from tablesmith.session import new_path

    return outlier_screening_to(spark, base, new_path(spark, "outlier_screening"))


def extract_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per delivered extract file: when it first arrived, how many hours after the
    start of its file date, how often it was delivered, and how many distinct lines it has.
    Late and repeated deliveries are what the idempotent load has to absorb."""
    lines = read_table(spark, base, "extract_lines").select("file_name", "line_no", "received_at")
    day = F.try_to_date(F.regexp_extract("file_name", r"(\d{8})", 1), "yyyyMMdd")
    per_file = lines.groupBy("file_name").agg(
        F.min("received_at").alias("first_received"),
        F.countDistinct("received_at").alias("n_deliveries"),
        F.countDistinct("line_no").alias("n_lines"),
    )
    epoch_day = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long")
    hours = (F.unix_micros("first_received") / 1e6 - epoch_day * 86400) / 3600.0
    return per_file.select(
        "file_name",
        day.alias("file_date"),
        "first_received",
        hours.alias("delay_hours"),
        F.col("n_deliveries").cast("bigint").alias("n_deliveries"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
    )


def extract_quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot be loaded, by reason: how many distinct lines and files."""
    from tablesmith.sources.extract import bad_lines, one_copy, parse_lines

    bad = bad_lines(one_copy(parse_lines(read_table(spark, base, "extract_lines"))))
    return bad.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("file_name").alias("n_files"),
    )


# ---- one row per customer, retention, drift and association -------------------------

def latest_accounts(spark: SparkSession, base: str) -> DataFrame:
    """One current row per customer of the labelled extracts: the one of highest tenure, then
    of highest Churn, so that a customer re-sent after leaving counts as having left."""
    return latest_rows(accounts(spark, base), KEY, ["tenure", TARGET])


def retention_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of customers still staying after each month of tenure, per contract type."""
    customers = latest_accounts(spark, base).where(F.col(TARGET).isNotNull())
    return survival_curve(customers, "Contract", "tenure", F.col(TARGET) == POSITIVE)


def feature_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """How far the open accounts have moved from the labelled ones, per column."""
    labelled, current = parsed_accounts(spark, base), parse_totals(read_table(spark, base, OPEN_ACCOUNTS))
    report = drift_report(labelled, current, NUMERIC_ROLE, CATEGORICAL)
    return report.withColumnsRenamed({"a_missing": "labelled_missing", "b_missing": "open_missing"})


def churn_rate_by_payment(spark: SparkSession, base: str) -> DataFrame:
    """Share of labelled customers who left per payment method, with rare methods merged."""
    from tablesmith.operators.encode import RareEncoder

    rows = accounts(spark, base).select("PaymentMethod", TARGET)
    merged = RareEncoder(0.01, exclude=[TARGET]).fit(rows).transform(rows)
    return tgt.target_rate_by_group(merged, "PaymentMethod", tgt.target_flag(TARGET, POSITIVE, None))


def category_association(spark: SparkSession, base: str) -> DataFrame:
    """Cramér's V of every pair of categorical columns, the churn label included."""
    return associate(accounts(spark, base), [*CATEGORICAL, TARGET])
