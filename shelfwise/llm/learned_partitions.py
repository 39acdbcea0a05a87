"""Approximate search for the nearest vectors by cosine, with learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and the
graph is cut into parts of equal size with few links between them. A small
classifier learns from it in which parts the neighbours of a vector lie. It
gives every vector of the table its partition and sends each query to the
partitions it finds most probable, where all vectors are compared exactly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 8192
SAMPLE_VALUES = 1 << 22
PART_ROWS = 128
NEIGHBOURS = 10
HIDDEN = 128
QUERY_ROWS = 1024
SHARD_ROWS = 4096
NEAR_TIE = 1e-9


@dataclass(frozen=True)
class PartitionModel:
    """A classifier with one hidden layer; ``probes`` of its partitions are enough for a query."""

    inner: np.ndarray
    outer: np.ndarray
    probes: int

    @property
    def parts(self) -> int:
        return self.outer.shape[1]

    @property
    def length(self) -> int:
        return len(self.inner) - 1

    def scores(self, units: np.ndarray) -> np.ndarray:
        """Log odds of every partition for vectors of length one."""
        return _with_one(np.maximum(_with_one(units) @ self.inner, 0)) @ self.outer


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate((x, np.ones((len(x), 1), x.dtype)), axis=1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """The vectors as doubles of length one. Powers of two are taken out first, which keeps squares in range."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, v`` of the rows that can be compared: an id, and a vector with finite components that aren't all zero."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    return rows.where("id IS NOT NULL AND v IS NOT NULL AND exists(v, x -> x != 0) "
                      "AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")


def fit(vectors: DataFrame, recall: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> PartitionModel | None:
    """Learn partitions from the ``SAMPLE_ROWS`` vectors with the lowest hash, fewer if they are very long.

    One partition is made for every ``PART_ROWS`` of them. A tenth of the
    sample takes no part in the fit; ``probes`` is the smallest number of
    partitions in which its vectors find the share ``recall`` of their
    nearest neighbours. Vectors of another length than most are left out.
    None for an empty table.
    """
    rows = usable(vectors, key, vector)
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return None
    sample = (rows.where(F.size("v") == length["n"]).select(F.col("v").cast("array<double>").alias("v"))
              .orderBy(F.xxhash64("v")).limit(max(2, min(SAMPLE_ROWS, SAMPLE_VALUES // length["n"]))).toArrow())
    column = sample.column("v").combine_chunks()
    return _learn(_units(column.flatten().to_numpy().reshape(len(column), -1)), recall)


def _learn(units: np.ndarray, recall: float) -> PartitionModel:
    held, known = units[::10], units[np.arange(len(units)) % 10 != 0]
    known = known if len(known) else held
    parts = max(1, len(units) // PART_ROWS)
    near = _nearest(known, known, NEIGHBOURS + 1)[:, 1:]
    part = balanced_parts(near, parts)
    # What a vector should be sent to: the partitions of its neighbours and its own.
    wanted = np.zeros((len(known), parts))
    np.add.at(wanted, (np.arange(len(known))[:, None], np.concatenate((part[:, None], part[near]), axis=1)), 1 / (near.shape[1] + 1))
    model = _train(known, wanted)

    placed = model.scores(known).argmax(axis=1)
    place = np.argsort(np.argsort(-model.scores(held), axis=1, kind="stable"), axis=1)
    ranks = np.sort(np.take_along_axis(place, placed[_nearest(held, known, NEIGHBOURS)], axis=1).ravel())
    probes = 1 + int(ranks[min(len(ranks) - 1, int(np.ceil(recall * len(ranks))))])
    return PartitionModel(model.inner, model.outer, probes)


def _nearest(some: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` nearest of ``among`` for each vector, nearest first."""
    count = min(count, len(among))
    found = []
    for at in range(0, len(some), 1024):
        far = -(some[at:at + 1024] @ among.T)
        best = np.argpartition(far, count - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(best, np.argsort(np.take_along_axis(far, best, axis=1), axis=1), axis=1))
    return np.concatenate(found)


def balanced_parts(near: np.ndarray, parts: int, slack: float = 0.05, rounds: int = 40) -> np.ndarray:
    """Cut a graph, given as a row of neighbours for each node, into ``parts`` of nearly equal size with few cut links.

    Nodes start in the order of a walk from neighbour to neighbour, which is
    cut into equal pieces. Then they move, in turns of half the nodes, to the
    part that most of their neighbours are in, as long as it has room.
    """
    nodes, links = near.shape
    a, b = np.repeat(np.arange(nodes), links), near.ravel()
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    part = np.empty(nodes, np.int64)
    part[_walk(near)] = np.arange(nodes) * parts // nodes
    most, rng = int(np.ceil((1 + slack) * nodes / parts)), np.random.default_rng(0)
    for _ in range(rounds):
        linked = np.bincount(a * parts + part[b], minlength=nodes * parts).reshape(nodes, parts)
        best = linked.argmax(axis=1)
        gain = linked[np.arange(nodes), best] - linked[np.arange(nodes), part]
        movers = np.flatnonzero((gain > 0) & (rng.random(nodes) < 0.5))
        movers = movers[np.lexsort((-gain[movers], best[movers]))]
        into = best[movers]
        turn = np.arange(len(movers)) - np.searchsorted(into, into)
        movers = movers[turn < (most - np.bincount(part, minlength=parts))[into]]
        part[movers] = best[movers]
    return part


def _walk(near: np.ndarray) -> list[int]:
    """All nodes, those that are linked close together."""
    order, seen = [], np.zeros(len(near), bool)
    for start in range(len(near)):
        waiting = deque([] if seen[start] else [start])
        seen[start] = True
        while waiting:
            order.append(waiting.popleft())
            fresh = near[order[-1]][~seen[near[order[-1]]]]
            seen[fresh] = True
            waiting.extend(fresh.tolist())
    return order


def _train(units: np.ndarray, wanted: np.ndarray, rounds: int = 10, batch: int = 256) -> PartitionModel:
    """Fit the classifier to shares of partitions by Adam steps on the cross entropy."""
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, np.sqrt(2), (units.shape[1] + 1, HIDDEN)), rng.normal(0, 0.01, (HIDDEN + 1, wanted.shape[1]))]
    first, second = [[np.zeros_like(w) for w in weights] for _ in range(2)]
    step = 0
    for turn in range(rounds):
        order = rng.permutation(len(units))
        for at in range(0, len(order), batch):
            rows, step = order[at:at + batch], step + 1
            x = _with_one(units[rows])
            hidden = _with_one(np.maximum(x @ weights[0], 0))
            out = hidden @ weights[1]
            chance = np.exp(out - out.max(axis=1, keepdims=True))
            wrong = (chance / chance.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = (wrong @ weights[1].T)[:, :-1] * (hidden[:, :-1] > 0)
            for at_layer, slope in enumerate((x.T @ back, hidden.T @ wrong)):
                first[at_layer] += 0.1 * (slope - first[at_layer])
                second[at_layer] += 0.01 * (slope**2 - second[at_layer])
                weights[at_layer] -= 0.01 * (1 - turn / rounds) * (first[at_layer] / (1 - 0.9**step)) / (
                    np.sqrt(second[at_layer] / (1 - 0.99**step)) + 1e-8)
    return PartitionModel(weights[0], weights[1], wanted.shape[1])


def with_partitions(rows: DataFrame, model: PartitionModel, most: int = 1) -> DataFrame:
    """Add ``parts``, the ``most`` most probable partitions of each vector ``v``, best first.

    Vectors of another length than the model's have a partition for their
    length alone, so they too find all their neighbours.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema["v"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            vectors = batch.column("v")
            sizes = vectors.value_lengths().to_numpy()
            parts = [[-size] for size in sizes.tolist()]
            same = np.flatnonzero(sizes == fitted.length)
            if len(same):
                best = np.argsort(-fitted.scores(_units(_matrix(vectors.take(pa.array(same))))), axis=1, kind="stable")[:, :most]
                for at, own in zip(same.tolist(), best.tolist()):
                    parts[at] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.list_(pa.int32()))], names=[*batch.schema.names, "parts"])

    return rows.mapInArrow(run, f"id long, v {kind}, parts array<int>")


def nearest(vectors: DataFrame, is_query: Column, model: PartitionModel | None, k: int = 5,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` nearest other vectors found for each query.

    ``score`` is the cosine of the vectors in double precision; ties go to
    the smaller id. Every vector is in the index. Rows with a null id, or a
    vector that is null, zero or holds null or non-finite components, take no
    part, and vectors of different lengths don't match one another. An id
    never matches itself; where several rows share an id, its best pair of
    vectors counts. An empty table gives no rows.

    The vectors of a partition are dealt to tiles of bounded size, however
    many there are, and a query meets all tiles of its partitions.
    """
    if model is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = usable(vectors, key, vector)
    asking = usable(vectors.where(is_query), key, vector)
    index = with_partitions(rows, model).select("id", "v", F.col("parts")[0].alias("part"))
    asked = with_partitions(asking, model, model.probes).select("id", "v", F.explode("parts").alias("part"))
    # How many tiles the vectors and queries of each partition need. There are no more rows than partitions, so the
    # table is broadcast, and a large partition is spread over its tiles before anything is shuffled.
    tiles = F.broadcast(index.groupBy("part").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
             .join(asked.groupBy("part").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks")), "part"))
    spread = F.xxhash64("id", "v")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    one_side = index.join(tiles, "part").select("id", "v", "part", F.pmod(spread, "shards").alias("shard"), every("blocks").alias("block"))
    other = asked.join(tiles, "part").select("id", "v", "part", every("shards").alias("shard"), F.pmod(spread, "blocks").alias("block"))
    tile = ["part", "shard", "block"]
    found = other.groupBy(*tile).cogroup(one_side.groupBy(*tile)).applyInArrow(
        lambda a, b: _compare(a, b, k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _compare(queries: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest ids of one tile for each of its queries."""
    own, ids, hits = queries.column("id").to_numpy(), others.column("id").to_numpy(), []
    if len(own) and len(ids):
        a, b = _matrix(queries.column("v")), _matrix(others.column("v"))
        for query, vector, row in zip(own, a, _units(a) @ _units(b).T):
            row[ids == query] = -2
            # More than k rows may be needed: those about as near as the last, and other rows of the same id.
            count = min(len(row), 2 * k)
            while True:
                edge = np.partition(row, len(row) - count)[len(row) - count]
                close = np.flatnonzero((row >= edge - NEAR_TIE) & (row > -2))
                if count == len(row) or len(np.unique(ids[close])) >= k:
                    break
                count = min(len(row), 4 * count)
            score = _cosines(vector, b[close])
            order = np.lexsort((ids[close], -score))
            _, first = np.unique(ids[close][order], return_index=True)
            order = order[np.sort(first)][:k]
            hits.append((np.full(len(order), query), ids[close][order], score[order]))
    columns = [np.concatenate(c) for c in zip(*hits)] if hits else [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def _cosines(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Cosines summed in component order, so that equal vectors have equal scores wherever they are."""
    one, many = (np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1]) for x in (one[None, :], many))
    add = lambda x: np.cumsum(x, axis=1)[:, -1]
    return add(one * many) / (np.sqrt(add(one * one)) * np.sqrt(add(many * many)))
