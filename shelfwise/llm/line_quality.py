"""Score documents by the lines that a conditional random field finds good.

Every line has features of its own and of its neighbours. A linear-chain
model with the labels bad and good gives each line the probability of being
good; a document's score follows from the mean of these, weighted by line
length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.annotate import add_columns

DOCS_PER_LABEL = 800
MOST_LINES = 250
STEPS = 200
_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_DIGIT = bytes(b for b in range(256) if not 48 <= b <= 57)
_NOT_SIGN = bytes(b for b in range(256) if chr(b) not in string.punctuation or chr(b) in ".,;:'\"-()")
_LEVELS = (0.02, 0.1, 0.3, 0.6)
_OWN = 4 * len(_LEVELS) + 4
FEATURES = 3 * _OWN + 3


def line_features(lines: list[bytes]) -> np.ndarray:
    """A row for each line: steps of four shares and the length, then the same of the lines before and after."""
    shares = np.zeros((len(lines), 6), np.float32)
    for row, line in zip(shares, lines):
        words, size = line.split(), max(1, len(line))
        row[:] = (1 - (len(set(words)) + len(words) ** 0.5) / len(words) if words else 0, len(line.translate(None, _NOT_UPPER)) / size,
                  len(line.translate(None, _NOT_SIGN)) / size, len(line.translate(None, _NOT_DIGIT)) / size, len(words), size)
    own = np.concatenate([*((shares[:, :4] > level) for level in _LEVELS), shares[:, 4:5] < 3, shares[:, 4:5] > 12,
                          shares[:, 5:] > 12 * np.maximum(shares[:, 4:5], 1), np.ones((len(lines), 1))], axis=1).astype(np.float32)
    edge = np.zeros((1, _OWN), np.float32)
    same = np.asarray([[a == b] for a, b in zip(lines, lines[1:])], np.float32).reshape(-1, 1)
    ends = np.zeros((len(lines), 1), np.float32)
    ends[[0, -1]] = 1
    zero = np.zeros((1, 1), np.float32)
    return np.concatenate((own, np.concatenate((edge, own[:-1])), np.concatenate((own[1:], edge)),
                           np.concatenate((zero, same)), np.concatenate((same, zero)), ends), axis=1)


@dataclass
class LineModel:
    """``unary`` weighs the features for good against bad; ``pair[a, b]`` is the gain of label b after a."""

    unary: np.ndarray
    pair: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def chances(self, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For documents laid end to end: each line's chance of being good, and each step's joint label chances.

        Forward and backward sums run over all documents at once, from the
        first line to the last of the longest document.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        alive = [np.searchsorted(-lengths[order], -at, side="left") for at in range(int(lengths.max(initial=0)))]
        own = np.stack((np.zeros(len(features)), features @ self.unary), axis=1)
        forward, backward = own.copy(), np.zeros_like(own)
        for at in range(1, len(alive)):
            now = starts[:alive[at]] + at
            forward[now] += np.logaddexp(forward[now - 1, :1] + self.pair[0], forward[now - 1, 1:] + self.pair[1])
        for at in range(len(alive) - 1, 0, -1):
            now = starts[:alive[at]] + at
            ahead = own[now] + backward[now]
            backward[now - 1] = np.logaddexp(ahead[:, :1] + self.pair[:, 0], ahead[:, 1:] + self.pair[:, 1])
        both = forward + backward
        whole = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.ones(len(features), bool)
        inner[np.cumsum(lengths) - lengths] = False
        now = np.flatnonzero(inner)
        joint = np.exp(forward[now - 1][:, :, None] + self.pair + (own[now] + backward[now])[:, None, :] - whole[now][:, None, None])
        return np.exp(both[:, 1] - whole), joint

    def means(self, features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each document the chance of its lines being good, weighted by their size, as log odds."""
        good = self.chances(features, lengths)[0]
        starts = np.cumsum(lengths) - lengths
        mean = np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)
        return np.log((mean + 1e-3) / (1 - mean + 1e-3))

    def scores(self, features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.means(features, lengths, sizes) - self.offset))


def _lines(text: bytes | None) -> list[bytes]:
    return (text or b"").split(b"\n")


def _stack(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, lines for each document, and the size of every line."""
    return (np.concatenate([line_features(lines) for lines in texts]), np.asarray([len(lines) for lines in texts]),
            np.asarray([len(line) + 1.0 for lines in texts for line in lines]))


def fit(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    The ``DOCS_PER_LABEL`` documents of each label with the lowest hash take
    part, of those with ``MOST_LINES`` lines at most, which bounds what the
    driver holds; null and other labels and null ids are left out. Without both
    labels the model scores every document by their share.
    """
    rank = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
              .withColumn("rank", rank).where(F.col("rank") <= DOCS_PER_LABEL).drop("rank"))
    short = docs.select("doc_id", "text").where(F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n")) < MOST_LINES)
    sample = add_columns(short.join(F.broadcast(picked), "doc_id"), "text",
                         "features binary, sizes array<double>", lambda: _packed, keep=["doc_id", "quality"])
    rows = sorted(sample.toLocalIterator(), key=lambda r: r["doc_id"])
    quality = np.asarray([r["quality"] for r in rows], float)
    if len(set(quality)) < 2:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, float(np.log((quality.sum() + 1) / (len(quality) - quality.sum() + 1))))
    features = np.concatenate([np.frombuffer(r["features"], np.bool_).reshape(-1, FEATURES) for r in rows]).astype(np.float32)
    lengths, sizes = np.asarray([len(r["sizes"]) for r in rows]), np.concatenate([r["sizes"] for r in rows])
    return _fit(features, lengths, sizes, quality)


def _packed(texts: list[bytes | None]) -> list[pa.Array]:
    split = [_lines(t) for t in texts]
    return [pa.array([line_features(lines).astype(np.bool_).tobytes() for lines in split], pa.binary()),
            pa.array([[len(line) + 1.0 for line in lines] for lines in split], pa.list_(pa.float64()))]


def _fit(features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, quality: np.ndarray) -> LineModel:
    """Fit the chain twice, then the document score.

    At first every line has its document's label. The second time, lines of
    bad documents that look good by then count as good, but for the worst
    line of each.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    labels = quality[owner]
    for _ in range(2):
        model = _climb(features, lengths, labels)
        alone = 1 / (1 + np.exp(-features @ model.unary))
        worst = alone <= np.minimum.reduceat(alone, starts)[owner]
        labels = np.where(quality[owner] == 1, 1.0, (alone > 0.5) & ~worst)
    means = model.means(features, lengths, sizes)
    weight = np.where(quality == 1, 0.5 / quality.sum(), 0.5 / (len(quality) - quality.sum()))
    for _ in range(3000):
        wrong = weight * (quality - 1 / (1 + np.exp(-model.slope * means - model.offset)))
        model.slope += 0.5 * float((wrong * means).sum())
        model.offset += 0.5 * float(wrong.sum())
    return model


def _climb(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> LineModel:
    """Raise the log likelihood of the line labels by Adam steps, with a small penalty on large weights."""
    model = LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(lengths) - lengths] = False
    now = np.flatnonzero(inner)
    seen = np.bincount((2 * labels[now - 1] + labels[now]).astype(int), minlength=4).reshape(2, 2)
    first = second = np.zeros(FEATURES + 4)
    for step in range(1, STEPS + 1):
        good, joint = model.chances(features, lengths)
        slope = np.concatenate((features.T @ (labels - good), (seen - joint.sum(axis=0)).ravel())) / len(labels)
        slope -= 1e-4 * np.concatenate((model.unary, model.pair.ravel()))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model.unary, model.pair = model.unary + move[:-4], model.pair + move[-4:].reshape(2, 2)
    return model


def with_quality(docs: DataFrame, model: LineModel, keep: list[str] | None = None) -> DataFrame:
    """Return ``keep`` (default: every column) of ``docs`` plus ``score``, from 0 to 1: higher is better.

    Whole texts are scored; a null or empty text counts as one empty line. A
    column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array(shared.value.scores(*_stack([_lines(t) for t in texts])), pa.float64())]

    return add_columns(docs, "text", "score double", lambda: step, keep)
