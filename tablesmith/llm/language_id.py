"""Language identification with a string kernel.

Two texts are as similar as the sets of byte n-grams (of one to three bytes) that occur in
them: the size of the common part over the geometric mean of both sizes.  Kernel ridge
regression, one language against the rest, learns from labelled texts; a Nyström
approximation expresses the kernel through a few landmark texts, which keeps the model as
small as the n-grams' hash table times the number of languages.  Texts are scored in blocks,
each by one matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.llm.bytepair import strings

UNDETERMINED = "und"
GRAMS = (1, 2, 3)
BUCKETS_LOG2 = 15
LANDMARKS = 60
ROWS_PER_LANGUAGE = 300
RIDGE = 1e-2
TEXTS_AT_ONCE = 64
LETTER = regex.compile(r"\p{L}")


def presence(texts: list[str]) -> np.ndarray:
    """Which hashed n-grams occur in each text, as a 0/1 matrix; case of A-Z is ignored."""
    grams = np.zeros((len(texts), 1 << BUCKETS_LOG2), np.float32)
    for row, text in zip(grams, texts):
        data = np.frombuffer(text.encode().lower(), np.uint8).astype(np.uint32)
        code = np.zeros(len(data), np.uint32)
        for n in range(1, max(GRAMS) + 1):
            code = (code[:-1] if n > 1 else code) * np.uint32(257) + data[n - 1 :] + np.uint32(1)
            if not len(code):
                break
            if n in GRAMS:
                row[code * np.uint32(2654435769) >> np.uint32(32 - BUCKETS_LOG2)] = 1
    return grams


class KernelClassifier:
    """One-versus-rest ridge regression in the landmarks' kernel space."""

    def __init__(self, texts: list[str], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE):
        """The first ``landmarks`` texts of each label are its landmarks."""
        self.labels = sorted(set(labels))
        rows = {label: [t for t, x in zip(texts, labels) if x == label] for label in self.labels}
        marks = presence([t for r in rows.values() for t in r[:landmarks]])
        marks /= np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1))
        # Nyström features: kernel to the landmarks times the inverse root of their own kernel.
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64)) if self.labels else (np.zeros(0), np.zeros((0, 0)))
        root = vectors / np.sqrt(np.maximum(values, 1e-6))
        gram, target = np.zeros((len(values), len(values))), np.zeros((len(values), len(self.labels)))
        for k, r in enumerate(rows.values()):
            weight = 1 / len(r)  # languages count alike, however many texts they have
            for i in range(0, len(r), TEXTS_AT_ONCE):
                x = self._kernel(presence(r[i : i + TEXTS_AT_ONCE]), marks.T) @ root
                gram += weight * x.T @ x
                target[:, k] += weight * x.sum(0)
        solved = np.linalg.solve(gram + ridge * np.eye(len(gram)), target)
        # Landmarks and coefficients in one matrix: n-grams by languages.
        self.weights = (marks.T @ (root @ solved)).astype(np.float32)

    @staticmethod
    def _kernel(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return x @ weights / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of every text; ties go to the first label."""
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.labels else []
        for k in range(0, len(known), TEXTS_AT_ONCE):
            part = known[k : k + TEXTS_AT_ONCE]
            values = self._kernel(presence([texts[i] for i in part]), self.weights)
            best = values.argmax(1)
            scores[part] = np.clip(values[np.arange(len(part)), best], 0, 1)
            for i, b in zip(part, best.tolist()):
                found[i] = self.labels[b]
        return found, scores


def train(docs: DataFrame, label_column: str = "lang", id_column: str = "doc_id", text_column: str = "text", rows_per_language: int = ROWS_PER_LANGUAGE) -> KernelClassifier:
    """Learn from at most ``rows_per_language`` labelled texts of each label.

    The rows are those with the smallest hash of their id, so the sample is the same on every
    run.  They are chosen on ids and labels alone and brought to Spark's driver, which the
    parameter bounds.  Rows without label, text or id are
    passed over, and an id that repeats counts once.
    """
    rows = docs.select(F.col(id_column).alias("_id"), F.col(label_column).alias("_label"), F.col(text_column).alias("_text")).dropna()
    draw = F.xxhash64("_id", F.lit("sample"))
    # A rank's limit applies in every task before the shuffle, so a common label isn't gathered in one.
    place = F.dense_rank().over(Window.partitionBy("_label").orderBy("_draw"))
    limits = rows.select("_label", draw.alias("_draw")).withColumn("_place", place).where(F.col("_place") <= rows_per_language).groupBy("_label").agg(F.max("_draw").alias("_last"))
    limits = {r["_label"]: r["_last"] for r in limits.collect()}
    within = F.lit(False)
    for label, last in limits.items():
        within = within | (F.col("_label") == label) & (draw <= last)
    found = rows.where(within).groupBy("_label", draw.alias("_draw")).agg(F.min("_text").alias("_text")).collect()
    found.sort(key=lambda r: (r["_label"], r["_draw"]))
    return KernelClassifier([r["_text"] for r in found], [r["_label"] for r in found])


def language(text: Column, model: KernelClassifier) -> Column:
    """Predicted ``lang`` and ``score`` of a text column, as a struct."""

    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [], [np.zeros(0)]
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            labels, values = model.predict(texts.slice(i, TEXTS_AT_ONCE).to_pylist())
            found += labels
            scores.append(values)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate(scores))], names=["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.arrow_udf(lambda texts: pa.array([bool(t and LETTER.search(t)) for t in strings(texts)], pa.bool_()), "boolean")(F.coalesce(text, F.lit("")))


def identify_languages(docs: DataFrame, model: KernelClassifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``lang`` and ``score`` of every row, from its whole text alone.

    A null text and one without any letter get ``und`` and score 0, as does every text where
    the model has learned nothing.  Null and repeated ids keep their rows; other columns of
    ``docs`` play no part.
    """
    found = docs.select(F.col(id_column), language(F.col(text_column), model).alias("_found"))
    return found.select(id_column, "_found.lang", "_found.score")
