"""Each recipe against its DuckDB check SQL, over the sf0.01 tables."""

import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest

from tablesmith.plans import accounts as acc

SQL_DIR = Path(acc.__file__).resolve().parent
RENAMED = {
    "coerce_numeric": acc.coerce_numeric_totals,
    "accuracy": acc.rule_accuracy,
    "outlier_screening": acc.outlier_screening_written,
}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(base):
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{base}/{f}'")
    return con


@pytest.fixture(scope="module")
def duck(data_dir):
    return _duck(f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    return _duck(_odd_dir(data_dir))


def _odd_dir(data_dir):
    inside = f"{data_dir}/odd"
    return inside if os.path.isdir(inside) else f"{os.path.dirname(data_dir.rstrip('/'))}/odd"


@pytest.mark.parametrize("name", NAMES)
def test_recipe_matches_check_sql(spark, data_dir, duck, name):
    _compare(spark, f"{data_dir}/sf0.01", duck, name)


@pytest.mark.parametrize("name", NAMES)
def test_recipe_matches_check_sql_on_dirty_rows(spark, data_dir, odd_duck, name):
    """The small copy of the tables with extra nulls, repeated rows and repeated keys."""
    base = _odd_dir(data_dir)
    if not os.path.isdir(base):
        pytest.skip("no dirty-row tables next to the scale folders")
    _compare(spark, base, odd_duck, name)


def _compare(spark, base, duck, name):
    fn = RENAMED.get(name) or getattr(acc, name)
    df = fn(spark, base)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = duck.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert df.columns == cols
    assert got == expected
