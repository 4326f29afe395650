from pyspark.sql import functions as F

from tablesmith.sources.csv import csv_scan
from tablesmith.sources.tables import ACCOUNT_SCHEMA, read_table


def test_csv_round_trip_with_missing_tokens(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write("id,n,x,flag,t\n")
        fh.write('a,1,1.5,True,"x, y"\n')
        fh.write("b,NA,N/A,False,NULL\n")
        fh.write("c,3,#N/A,,plain\n")
        fh.write("d,-4,1e3,True, \n")
    df = csv_scan(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "string"), ("n", "bigint"), ("x", "double"), ("flag", "boolean"), ("t", "string")
    ]
    rows = [tuple(r) for r in df.orderBy("id").collect()]
    assert rows == [
        ("a", 1, 1.5, True, "x, y"),
        ("b", None, None, False, None),
        ("c", 3, None, None, "plain"),
        ("d", -4, 1000.0, True, " "),
    ]


def test_account_table_written_as_csv_reads_back_alike(spark, data_dir, scratch):
    src = read_table(spark, f"{data_dir}/sf0.001", "telco_accounts")
    out = f"{scratch}/accounts_csv"
    src.write.option("header", True).option("nullValue", "").option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(out)
    back = csv_scan(spark, out, schema=ACCOUNT_SCHEMA)
    key = ["customerID", "tenure", "MonthlyCharges"]
    left = src.withColumn("TotalCharges", F.when(F.col("TotalCharges") != "", F.col("TotalCharges")))
    # blank text and NaN do not survive a CSV round trip as themselves; compare the rest
    keep = ~F.col("MonthlyCharges").isNull() & ~F.isnan("MonthlyCharges")
    a = left.where(keep).drop("TotalCharges").orderBy(*key).collect()
    b = back.where(keep).drop("TotalCharges").orderBy(*key).collect()
    assert len(a) == len(b) and a == b


def test_long_codes_and_quoted_line_breaks_stay_text(spark, scratch):
    with open(f"{scratch}/in.csv", "w") as fh:
        fh.write('code,note,n,own\n12345678901234567890,"two\nlines, ""quoted""",1,7\n1,x,2,8\n')
    df = csv_scan(spark, f"{scratch}/in.csv", text_columns=["own"])
    assert [t for _, t in df.dtypes] == ["string", "string", "bigint", "string"]
    assert sorted(map(tuple, df.collect())) == [("1", "x", 2, "8"), ("12345678901234567890", 'two\nlines, "quoted"', 1, "7")]
