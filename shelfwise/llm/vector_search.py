"""Exact search for the vectors with the highest integer inner product.

Components are fixed-point numbers. Queries and candidates are dealt to tiles
of bounded size; each tile is one matrix product with a partial selection, and
the lists of a query are merged in a tree of bounded fan-in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_ROWS = 1024
SHARD_ROWS = 2048
FAN_IN = 16
_LIMIT = 2**63 - 1


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` best other vectors for each query.

    Every component x counts as floor(``scale`` * x). Ties go to the smaller
    id. Rows with a null id, a null vector, or a null or non-finite component
    take no part; vectors of different lengths don't match one another.
    Where several rows share an id, the id's best pair of vectors counts, and
    an id never matches itself. A score beyond 64 bits is returned as the
    nearest 64-bit number. An empty table gives no rows.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = vectors.select(F.col(key).cast("long").alias("id"), numbers.alias("v"), is_query.alias("asked")).where(
        "id IS NOT NULL AND v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    points = usable.select("id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"),
                           F.size("v").alias("dim"), F.coalesce("asked", F.lit(False)).alias("asked")).distinct()
    rows, asked = points.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-asked // QUERY_ROWS) or 1

    spread = F.xxhash64("id", "v")
    # The aliases keep the columns of the two sides apart.
    own = [F.col(c).alias(c) for c in ("dim", "id", "v")]
    queries = points.where("asked").select(
        *own, F.pmod(spread, F.lit(blocks)).alias("block"), F.explode(_numbers(shards)).alias("shard"))
    others = points.select(
        *own, F.explode(_numbers(blocks)).alias("block"), F.pmod(spread, F.lit(shards)).alias("shard"))
    tile = ["dim", "block", "shard"]
    lists = queries.groupBy(*tile).cogroup(others.groupBy(*tile)).applyInArrow(
        lambda a, b: _tile(a, b, k), "query_id long, shard long, best array<struct<low: long, vec_id: long>>")
    while shards > 1:
        lists = _merge(lists.withColumn("shard", F.expr(f"shard div {FAN_IN}")), k)
        shards = -(-shards // FAN_IN)
    return _merge(lists.withColumn("shard", F.lit(0)), k).select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-1 - F.col("hit.low")).alias("score"))


def _numbers(count: int) -> Column:
    return F.expr(f"sequence(0L, {count - 1}L)")


def _merge(lists: DataFrame, k: int) -> DataFrame:
    """One list for each query and shard: the ``k`` best ids with their best scores."""
    ordered = lists.groupBy("query_id", "shard").agg(F.array_sort(F.flatten(F.collect_list("best"))).alias("best"))
    ids = ordered.withColumn("ids", F.expr("transform(best, x -> x.vec_id)"))
    return ids.select("query_id", "shard", F.expr(f"slice(filter(best, (x, i) -> array_position(ids, x.vec_id) = i + 1), 1, {k})").alias("best"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = pc.list_flatten(table.column("v")).to_numpy()
    return table.column("id").to_numpy(), values.reshape(table.num_rows, -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles while no partial sum can round, else in Python integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1]) < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [[[int(x) for x in row] for row in side] for side in (a, b)]
    return np.asarray([[max(-_LIMIT, min(_LIMIT, sum(x * y for x, y in zip(p, q)))) for q in whole[1]] for p in whole[0]], np.int64)


def _tile(queries: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """The ``k`` best ids of one shard for each query of one block, as (-1 - score, id) in ascending order."""
    names = ["query_id", "shard", "best"]
    kind = pa.list_(pa.struct([("low", pa.int64()), ("vec_id", pa.int64())]))
    if not queries.num_rows or not others.num_rows:
        return pa.Table.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], kind)], names=names)
    (own, a), (ids, b) = _matrix(queries), _matrix(others)
    scores = _scores(a, b)
    own, at = np.unique(own, return_index=True)
    scores = np.maximum.reduceat(scores, at, axis=0)
    ids, at = np.unique(ids, return_index=True)
    low = -1 - np.maximum.reduceat(scores, at, axis=1)
    best = []
    for query, row in zip(own, low):
        edge = np.partition(row, min(k, len(row) - 1))[min(k, len(row) - 1)]
        near = np.flatnonzero(row <= edge)
        near = near[ids[near] != query]
        near = near[np.lexsort((ids[near], row[near]))][:k]
        best.append([{"low": int(row[i]), "vec_id": int(ids[i])} for i in near])
    shard = queries.column("shard")[0].as_py()
    return pa.Table.from_arrays([pa.array(own), pa.array([shard] * len(own), pa.int64()), pa.array(best, kind)], names=names)
