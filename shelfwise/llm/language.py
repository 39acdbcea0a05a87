"""Identify the language of texts with string kernels.

A text is the set of its byte n-grams of one to three letters. The kernel of
two texts is the number of n-grams that both have, over the root of the
product of their set sizes. A bounded number of landmark texts gives every
text a Nystroem feature vector, and one kernel ridge regression for each
language separates it from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.annotate import add_columns

TEXTS_PER_LANGUAGE = 400
FIT_TEXTS = 2400
LANDMARKS = 300
RIDGE = 1e-2
UNKNOWN = "und"
ROWS_AT_ONCE = 64

# Letters are told apart without case; every other ASCII byte counts as a gap.
_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
_KINDS = 155


def grams(text: bytes) -> np.ndarray:
    """Numbers of all n-grams of a text, with repeats: each length has its own range."""
    c = _CLASS[np.frombuffer(text, np.uint8)]
    two = c[:-1] * _KINDS + c[1:]
    return np.concatenate((c, two + _KINDS, two[:-1] * _KINDS + c[2:] + _KINDS + _KINDS**2))


@dataclass(frozen=True)
class LanguageModel:
    """``column`` maps an n-gram to a row of ``weights`` (the last row for unseen ones); a column for each language."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """One row of regression values for each text: presence matrix times weights."""
        present = np.zeros((len(texts), len(self.weights)), np.float32)
        for row, text in zip(present, texts):
            row[self.column[grams(text)]] = 1
        present[:, -1] = 0
        return present @ self.weights / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1)) + self.bias


def fit(texts: DataFrame) -> LanguageModel | None:
    """Learn from ``text, lang``; rows where either is null or the text is empty are left out.

    At most ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by hash, and
    ``FIT_TEXTS`` in all take part. None if there is no such text.
    """
    usable = texts.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text", F.xxhash64("text").alias("at"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    picked = (usable.select("lang", "at").distinct().withColumn("rank", rank).where(F.col("rank") <= TEXTS_PER_LANGUAGE)
              .orderBy("rank", "lang", "at").limit(FIT_TEXTS))
    sample = add_columns(usable.join(F.broadcast(picked), ["lang", "at"]), "text", "grams array<int>", lambda: _distinct_grams, keep=["lang", "at", "rank"])
    rows = sorted(sample.dropDuplicates(["lang", "at"]).toLocalIterator(), key=lambda r: (r["rank"], r["lang"]))
    if not rows:
        return None
    return _solve([r["lang"] for r in rows], [np.asarray(r["grams"]) for r in rows])


def _distinct_grams(texts: list[bytes | None]) -> list[pa.Array]:
    return [pa.array([np.unique(grams(t or b"")) for t in texts], pa.list_(pa.int32()))]


def _solve(labels: list[str], sets: list[np.ndarray]) -> LanguageModel:
    languages, landmarks = sorted(set(labels)), sets[:LANDMARKS]
    known = np.unique(np.concatenate(landmarks))
    column = np.full(_KINDS + _KINDS**2 + _KINDS**3, len(known), np.int32)
    column[known] = np.arange(len(known))

    def presence(some: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(some), len(known) + 1), np.float32)
        for row, found in zip(out, some):
            row[column[found]] = 1
        out[:, -1] = 0
        return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))

    marks = presence(landmarks)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max(initial=1e-9)
    root = vectors[:, good] / np.sqrt(values[good])
    features = np.concatenate([presence(sets[at:at + 256]) @ marks.T for at in range(0, len(sets), 256)]) @ root
    target = np.where(np.asarray(labels)[:, None] == np.asarray(languages), 1.0, -1.0)
    weight = 1 / np.asarray([labels.count(lang) for lang in labels])[:, None]
    mean_x, mean_y = (weight * features).sum(axis=0) / weight.sum(), (weight * target).sum(axis=0) / weight.sum()
    x, y = (features - mean_x) * np.sqrt(weight), (target - mean_y) * np.sqrt(weight)
    solved = np.linalg.solve(x.T @ x + RIDGE * np.eye(x.shape[1]), x.T @ y)
    # The kernel is linear in the presence vector, so landmarks and regression fold into one matrix.
    return LanguageModel(languages, column, (marks.T @ (root @ solved)).astype(np.float32), mean_y - mean_x @ solved)


def with_language(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None,
                  readable: str | None = None) -> DataFrame:
    """Return ``keep`` (default: every column) of ``docs`` plus ``lang_pred`` and ``score``.

    ``score`` runs from 0 to 1. A text that is null or has no letter gets
    ``und`` and 0, as does every text without a model. ``readable`` names a
    further column that is true for texts with a letter, whatever the model
    and its labels are. Whole texts are read; columns with the names of the
    added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        fitted = shared.value

        def step(texts: list[bytes | None]) -> list[pa.Array]:
            found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            real = [at for at, t in enumerate(texts) if t and any(map(str.isalpha, t.decode("utf-8", "replace")))]
            for first in range(0, len(real) if fitted else 0, ROWS_AT_ONCE):
                rows = real[first:first + ROWS_AT_ONCE]
                values = fitted.scores([texts[at] for at in rows])
                for at, best, value in zip(rows, values.argmax(axis=1), values.max(axis=1)):
                    found[at], scores[at] = fitted.languages[best], min(1.0, max(0.0, (1 + value) / 2))
            added = [pa.array(found, pa.string()), pa.array(scores, pa.float64())]
            if readable:
                lettered = np.zeros(len(texts), bool)
                lettered[real] = True
                added.append(pa.array(lettered))
            return added

        return step

    added = "lang_pred string, score double" + (f", `{readable}` boolean" if readable else "")
    return add_columns(docs, "text", added, start, keep)
