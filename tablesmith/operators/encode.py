"""Encoders: label codes, two-valued columns to 0/1, rare values merged, one-hot indicators.

Each is an Estimator whose fit collects a small vocabulary (one partial aggregation over
the unpivoted columns) and a Model that applies it with literal lookups.  Levels sort in
their own type; null and values unseen at fit time give null codes and all-zero indicators.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.parse import present_value
from tablesmith.operators.profile import _types, _unpivot, distinct_counts, is_number_type
from tablesmith.operators.ranks import number_rows
from tablesmith.operators.stages import MAX_LEVELS, StageParams, check_levels, lookup, quoted
from tablesmith.session import saved

# A value is common when it has more than one in this many rows, so fewer values than this are.
COMMON_LEVELS = 1000


def _vocabularies(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Sorted distinct present values of each column, in the column's own type."""
    if not cols:
        return {}
    types = _types(df)
    vocab: dict[str, list] = {c: [] for c in cols}
    groups: dict[str, list[str]] = {}
    for c in cols:
        groups.setdefault(types[c].simpleString(), []).append(c)
    for _, names in groups.items():
        long = _unpivot(df, {c: present_value(quoted(c), types[c]) for c in names}).where(F.col("value").isNotNull())
        for r in long.select("column_name", "value").distinct().limit(len(names) * MAX_LEVELS + 1).collect():
            vocab[r.column_name].append(r.value)
            check_levels(len(vocab[r.column_name]), r.column_name)
    return {c: sorted(v) for c, v in vocab.items()}


class LabelEncoder(Estimator, StageParams):
    """Codes 0..k-1 for the k distinct present values of each input column, in sorted order.

    Options: ``input_cols``; ``output_cols`` (defaults to replacing the inputs).
    """

    def __init__(self, input_cols: Sequence[str] = (), output_cols: Sequence[str] | None = None) -> None:
        super().__init__(input_cols=list(input_cols), output_cols=list(output_cols) if output_cols else None)

    def _fit(self, df: DataFrame) -> "LabelEncoderModel":
        cols = self.opt("input_cols")
        model = LabelEncoderModel()
        self.copy_options_to(model)
        return model.set_state({"vocab": _vocabularies(df, cols)})


class LabelEncoderModel(Model, StageParams):
    def _transform(self, df: DataFrame) -> DataFrame:
        vocab = self.get_state()["vocab"]
        cols = self.opt("input_cols")
        outs = self.opt("output_cols") or cols
        exprs = {}
        for c, o in zip(cols, outs):
            exprs[o] = lookup([(v, i) for i, v in enumerate(vocab[c])], quoted(c)).cast("bigint")
        return _replace_or_add(df, exprs)


def encode_labels(df: DataFrame, col: str, output_col: str) -> DataFrame:
    """``df`` with the code 0..k-1 of ``col``'s value among its k distinct present values, sorted.

    For one-off use on a whole table: the vocabulary is a table, numbered in ranges and joined,
    so it may hold any number of levels.  Its most common values are looked up by broadcast, and
    their rows then spread over all tasks of the join that serves the others."""
    value = present_value(quoted(col), _types(df)[col])
    levels = df.select(value.alias("_value")).where(F.col("_value").isNotNull()).groupBy("_value").agg(F.count("*").alias("_n"))
    codes = saved(number_rows(levels, ["_value"], "_code").withColumn("_code", F.col("_code") - 1))
    rows = codes.agg(F.sum("_n")).first()[0] or 0
    is_common = F.col("_n") * COMMON_LEVELS > rows
    common = codes.where(is_common).select("_value", F.col("_code").alias("_common"))
    others = codes.where(~is_common).select("_value", "_code", F.lit(0).cast("long").alias("_spread"))
    placed = df.withColumn("_value", value).join(F.broadcast(common), "_value", "left")
    settled = F.col("_common").isNotNull() | F.col("_value").isNull()
    placed = placed.withColumn("_spread", F.when(settled, F.xxhash64(*[quoted(c) for c in df.columns])).otherwise(0))
    coded = placed.join(others, ["_value", "_spread"], "left")
    return _replace_or_add(coded, {output_col: F.coalesce("_common", "_code")}).drop("_value", "_spread", "_common", "_code")


def _replace_or_add(df: DataFrame, exprs: dict) -> DataFrame:
    """Columns of ``exprs`` replace same-named columns in place and are appended otherwise."""
    out = []
    for c in df.columns:
        out.append(exprs[c].alias(c) if c in exprs else quoted(c))
    out += [e.alias(n) for n, e in exprs.items() if n not in df.columns]
    return df.select(*out)


def two_valued_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Text and boolean columns with exactly two distinct present values, in table order."""
    types = _types(df)
    cand = [c for c in df.columns if c not in set(exclude) and not is_number_type(types[c])]
    if not cand:
        return []
    counts = {r.column_name: r.n_distinct for r in distinct_counts(df, cand).collect()}
    return [c for c in cand if counts.get(c) == 2]


class BinaryEncoder(Estimator, StageParams):
    """Replaces each two-valued text or boolean column by a bigint: 0 for the lower value,
    1 for the higher.  Columns are found at fit time unless ``input_cols`` names them."""

    def __init__(self, input_cols: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> None:
        super().__init__(input_cols=list(input_cols) if input_cols is not None else None, exclude=list(exclude))

    def _fit(self, df: DataFrame) -> "BinaryEncoderModel":
        cols = self.opt("input_cols")
        if cols is None:
            cols = two_valued_columns(df, self.opt("exclude", []))
        vocab = _vocabularies(df, cols)
        for c in cols:
            if len(vocab[c]) != 2:
                raise ValueError(f"column {c!r} has {len(vocab[c])} values, not 2")
        model = BinaryEncoderModel()
        self.copy_options_to(model)
        return model.set_state({"cols": cols, "vocab": vocab})


class BinaryEncoderModel(Model, StageParams):
    def encoded_columns(self) -> list[str]:
        return self.get_state()["cols"]

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.get_state()
        exprs = {}
        for c in st["cols"]:
            lo, hi = st["vocab"][c]
            exprs[c] = F.when(quoted(c) == F.lit(lo), F.lit(0)).when(quoted(c) == F.lit(hi), F.lit(1)).cast("bigint")
        return _replace_or_add(df, exprs)


RARE_LABEL = "Rare"


class RareEncoder(Estimator, StageParams):
    """In each text column, values held by fewer than ``threshold`` of all rows become
    ``Rare`` (strict test; nulls stay).  The fit keeps the frequent values, at most
    ``1 / threshold`` a column, so a value unseen at fit time also becomes ``Rare``."""

    def __init__(self, threshold: float = 0.01, input_cols: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> None:
        super().__init__(
            threshold=threshold, input_cols=list(input_cols) if input_cols is not None else None, exclude=list(exclude)
        )

    def _fit(self, df: DataFrame) -> "RareEncoderModel":
        types = _types(df)
        cols = self.opt("input_cols")
        if cols is None:
            ex = set(self.opt("exclude", []))
            cols = [c for c in df.columns if c not in ex and isinstance(types[c], T.StringType)]
        thr = float(self.opt("threshold"))
        frequent: dict[str, list] = {c: [] for c in cols}
        if cols:
            grouped = _unpivot(df, {c: quoted(c) for c in cols}).groupBy("column_name", "value").agg(
                F.count(F.lit(1)).alias("n")
            )
            totals = grouped.groupBy("column_name").agg(F.sum("n").alias("_total"))
            keep = (
                grouped.join(totals, "column_name")
                .where(F.col("value").isNotNull() & (F.col("n") >= F.lit(thr) * F.col("_total")))
                .select("column_name", "value")
            )
            for r in keep.collect():
                frequent[r.column_name].append(r.value)
        model = RareEncoderModel()
        self.copy_options_to(model)
        return model.set_state({"cols": cols, "frequent": {c: sorted(v) for c, v in frequent.items()}})


class RareEncoderModel(Model, StageParams):
    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.get_state()
        exprs = {}
        for c in st["cols"]:
            keep = st["frequent"][c]
            known = quoted(c).isin(keep) if keep else F.lit(False)
            exprs[c] = F.when(quoted(c).isNull(), F.lit(None).cast("string")).when(known, quoted(c)).otherwise(F.lit(RARE_LABEL))
        return _replace_or_add(df, exprs)


def indicator_name(col: str, value) -> str:
    if isinstance(value, bool):
        text = str(value)
    elif isinstance(value, float) and value.is_integer():
        text = str(int(value))
    else:
        text = str(value)
    return f"{col}_{text}"


class OneHotEncoder(Estimator, StageParams):
    """Replaces each column with 3 to ``max_levels`` distinct values (any type) by 0/1
    indicators ``<col>_<value>``, one per sorted level but the first (``drop_first``).
    Indicators follow the untouched columns; null gives all zeros."""

    def __init__(
        self,
        input_cols: Sequence[str] | None = None,
        exclude: Sequence[str] = (),
        min_levels: int = 3,
        max_levels: int = 10,
        drop_first: bool = True,
    ) -> None:
        super().__init__(
            input_cols=list(input_cols) if input_cols is not None else None,
            exclude=list(exclude),
            min_levels=min_levels,
            max_levels=max_levels,
            drop_first=drop_first,
        )

    def _fit(self, df: DataFrame) -> "OneHotEncoderModel":
        cols = self.opt("input_cols")
        if cols is None:
            ex = set(self.opt("exclude", []))
            cand = [c for c in df.columns if c not in ex]
            counts = {r.column_name: r.n_distinct for r in distinct_counts(df, cand).collect()}
            lo, hi = self.opt("min_levels"), self.opt("max_levels")
            cols = [c for c in cand if lo <= counts[c] <= hi]
        vocab = _vocabularies(df, cols)
        drop = 1 if self.opt("drop_first") else 0
        taken = {c.lower() for c in df.columns if c not in cols}
        indicators = []
        for c in cols:
            for v in vocab[c][drop:]:
                name = indicator_name(c, v)
                if name.lower() in taken:
                    raise ValueError(f"indicator name {name!r} collides with another column")
                taken.add(name.lower())
                indicators.append([c, v, name])
        model = OneHotEncoderModel()
        self.copy_options_to(model)
        return model.set_state({"cols": cols, "indicators": indicators})


class OneHotEncoderModel(Model, StageParams):
    def indicator_columns(self) -> list[str]:
        return [name for _, _, name in self.get_state()["indicators"]]

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.get_state()
        drop = set(st["cols"])
        keep = [quoted(c) for c in df.columns if c not in drop]
        ind = [quoted(c).eqNullSafe(F.lit(v)).cast("bigint").alias(name) for c, v, name in st["indicators"]]
        return df.select(*keep, *ind)


def safe_name(name: str) -> str:
    """A column name without spaces, dots or other punctuation, for vector assembly."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name)


__all__ = [
    "BinaryEncoder",
    "LabelEncoder",
    "OneHotEncoder",
    "RARE_LABEL",
    "RareEncoder",
    "indicator_name",
    "safe_name",
    "two_valued_columns",
]
