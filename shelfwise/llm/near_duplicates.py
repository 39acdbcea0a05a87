"""Group documents whose sets of word shingles are similar.

Sets are kept in one global order: shingles that are common in the corpus
last, all others by hash. Two similar sets then walk through the order side
by side, so somewhere they take several steps in a row together; such short
paths are the keys on which candidates meet. Candidates are compared exactly
with a prefix tree.

Why no match is missed. Of two sets with similarity s, each with a mark before
its first element, d elements are in one set only. They cut what is shared
into d + 1 runs at most, so among the first k * (d + 1) elements of both sets
k shared ones follow one another. d can't exceed ``odd``, which follows from s
and the size of either set. So the first ``PATH * (odd + 1)`` elements hold a
common path of ``PATH`` steps. Where these reach into common shingles, shorter
paths through the others take their place, down to single shingles; only sets
that are nearly all common shingles meet on those. So texts that merely quote
one passage don't meet on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.annotate import portions, utf8
from shelfwise.llm.prefix_tree import linked_groups
from shelfwise.llm.shingles import mix, set_id, shingle_set
from shelfwise.operators.components import components
from shelfwise.session import stored

PATH = 3
COMMON_SHARE = 0.002
MOST_COMMON = 100_000
CELL_SETS = 400
SLOTS = 1 << 20


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id, text_hash, n_shingles, component_id, group_id`` for every row of ``docs``.

    Two rows link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` / 100 (70 at least). ``component_id`` is
    the smallest doc_id that links reach, the row's own included. Rows
    without words have an empty set and link with nothing; null texts count
    as empty; rows without a doc_id keep a null component_id and take no part.
    Repeated rows are each returned. ``text_hash`` (xxhash64 of the text)
    and ``group_id`` (one value per group, null for empty sets) tell apart
    rows that share a doc_id. Other columns are ignored.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.col("text").cast("string").alias("text"))
    scanned = stored(texts.mapInArrow(_scan(words), "doc_id long, text_hash long, n long, set_id long, shingle long"), "sets")
    sets = scanned.where("shingle IS NULL").drop("shingle")
    linkable = sets.where("n > 0 AND doc_id IS NOT NULL")
    owners = linkable.groupBy("set_id").agg(F.min("doc_id").alias("low"), F.min_by("text_hash", "doc_id").alias("text_hash"))

    candidates = components(_candidates(texts.where("doc_id IS NOT NULL"), words, percent, _common(scanned)))
    links = components(_links(texts, owners, candidates, words, percent))
    roots = stored(owners.join(links.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
                   .select("set_id", "low", F.coalesce("root", "set_id").alias("root")), "roots")
    lowest = roots.groupBy("root").agg(F.min("low").alias("component_id"))
    named = roots.join(lowest, "root").select("set_id", "component_id", F.col("root").alias("group_id"))
    return sets.join(named, "set_id", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNotNull(), F.col("group_id")).alias("group_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate with a smaller doc_id.

    Of repeated rows one stays. Rows without a doc_id stay as they are.
    """
    groups = near_duplicates(docs, words, percent).where("doc_id IS NOT NULL")
    kept = (groups.where("component_id = doc_id").groupBy("doc_id", F.coalesce("group_id", "text_hash").alias("kind"))
            .agg(F.min("text_hash").alias("text_hash")).select("doc_id", "text_hash"))
    # The caller's columns travel in one, so that none can have the name of another.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    one = rows.join(kept, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
    return one.select("row.*").union(docs.where("doc_id IS NULL"))


def _scan(words: int):
    """Rows with each text's set size and id; then, for each batch, the shingles that are frequent in it."""
    names = ["doc_id", "text_hash", "n", "set_id", "shingle"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [shingle_set(text, words) for text in utf8(batch.column("text"))]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), sizes, ids, pa.nulls(len(sets), pa.int64())], names=names)
            distinct = list({i: s for i, s in zip(ids.to_pylist(), sets) if i is not None}.values())
            if distinct:
                values = np.sort(np.concatenate(distinct))
                starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
                counts = np.diff(np.append(starts, len(values)))
                often = counts >= max(3, COMMON_SHARE * len(distinct))
                none = pa.nulls(int(often.sum()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, none, pa.array(counts[often]), none, pa.array(values[starts[often]].view(np.int64))], names=names)

    return run


def _common(scanned: DataFrame) -> np.ndarray:
    """The corpus's most frequent shingles, ``MOST_COMMON`` at most, ascending.

    They only move to the end of the global order, which keeps a passage that
    many texts quote from making candidates of all of them.
    """
    top = (scanned.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toArrow())
    return np.sort(top.column(0).to_numpy().view(np.uint64))


def path_keys(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the paths through the ordered set on which it meets every set that matches it.

    ``common`` holds the shingles that come last in the order, ascending.
    """
    odd = (100 - percent) * len(shingles) // percent
    if not odd:
        return shingles[:0]
    spot = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    late = common[spot] == shingles if len(common) else np.zeros(len(shingles), bool)
    end = np.asarray([1], np.uint64)
    rare = np.concatenate((end, shingles[~late]))
    found = []
    for steps in range(PATH, 0, -1):
        # The mark at the start is shared by all sets, so it can't be a path of its own.
        walk = rare[steps == 1:][:steps * (odd + 1)]
        found.append(_paths(walk, steps))
        if len(walk) == steps * (odd + 1):
            return np.concatenate(found)
    found.append(_paths(np.concatenate((rare, shingles[late], end))[:PATH * (odd + 1)], PATH))
    return np.concatenate(found)


def _paths(walk: np.ndarray, steps: int) -> np.ndarray:
    """A hash for every ``steps`` neighbours."""
    total = np.full(max(0, len(walk) - steps + 1), steps, np.uint64)
    for at in range(steps):
        total = mix(total + walk[at:at + len(total)])
    return total


def _candidates(texts: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Links between sets that share a path key, each to the first set of its key."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = {}
            for text in utf8(batch.column(0)):
                shingles = shingle_set(text, words)
                if len(shingles):
                    found.setdefault(set_id(shingles), shingles)
            if found:
                # In ascending order, so that sets link to the smallest of a key. Groups then need few rounds to join.
                found = dict(sorted(found.items()))
                made = [path_keys(s, shared.value, percent) for s in found.values()]
                ids = np.repeat(np.fromiter(found, np.int64, len(found)), [len(k) for k in made])
                # Small sets match only their equals and have no keys.
                if len(ids):
                    yield from _meet(np.concatenate(made).view(np.int64), ids, None)[0]

    def hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            done = batch.filter(pc.is_valid(batch.column("hub")))
            if done.num_rows:
                yield _pairs(done.column("set_id").to_numpy(), done.column("hub").to_numpy())
            fresh = batch.filter(pc.is_null(batch.column("hub")))
            if fresh.num_rows:
                out, last = _meet(fresh.column("key").to_numpy(), fresh.column("set_id").to_numpy(), last)
                for part in out:
                    linked = part.filter(pc.is_valid(part.column("hub")))
                    yield _pairs(linked.column("set_id").to_numpy(), linked.column("hub").to_numpy())

    schema = "key long, set_id long, hub long"
    keyed = texts.select("text").mapInArrow(keys, schema)
    return (keyed.repartition("key").sortWithinPartitions("key", "set_id")
            .mapInArrow(hubs, "a long, b long").distinct())


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _meet(keys: np.ndarray, ids: np.ndarray, last: tuple[int, int] | None):
    """Reduce rows to one per key, plus a link of every other set to that one.

    ``last`` is the key and the set with which the rows before these ended.
    """
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1]))
    hubs = ids[np.flatnonzero(first)][np.cumsum(first) - 1]
    if last and last[0] == keys[0]:
        hubs[keys == keys[0]] = last[1]
    links = np.unique(np.stack((ids, hubs), axis=1)[ids != hubs], axis=0)
    names = ["key", "set_id", "hub"]
    out = [pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(ids[first]), pa.nulls(int(first.sum()), pa.int64())], names=names)]
    if len(links):
        spread = mix(links[:, 0].astype(np.uint64)).view(np.int64)
        out.append(pa.RecordBatch.from_arrays([pa.array(spread), pa.array(links[:, 0]), pa.array(links[:, 1])], names=names))
    return out, (int(keys[-1]), int(hubs[-1]))


def _links(texts: DataFrame, owners: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links between the sets of each candidate group.

    A group is dealt to cells of about ``CELL_SETS`` sets, each with the
    group's first set beside them. Where a group has several cells, sets that
    their cell doesn't connect to that first set meet all other cells too.
    """
    roots = candidates.select(F.col("root").alias("set_id"), F.col("root").alias("grp")).distinct()
    grouped = candidates.select(F.col("node").alias("set_id"), F.col("root").alias("grp")).union(roots)
    sizes = grouped.groupBy("grp").agg(F.ceil(F.count("*") / CELL_SETS).cast("int").alias("cells"))
    members = stored(grouped.join(sizes, "grp").join(owners, "set_id").select(
        "set_id", "grp", "cells", F.expr("pmod(xxhash64(set_id), cells)").cast("int").alias("cell"), F.col("low").alias("doc_id"), "text_hash"), "members")
    heads = members.where("set_id = grp").withColumn("cell", F.explode(F.expr("sequence(0, cells - 1)")))
    first = stored(_compare(texts, members.unionByName(heads).dropDuplicates(["set_id", "cell"]).withColumn("block", F.lit(0)), words, percent), "compared")

    apart = members.join(first.where("NOT headed").select("set_id"), "set_id", "left_semi").where("cells > 1")
    if apart.isEmpty():
        return first.select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    blocks = apart.groupBy("grp").agg(F.ceil(F.count("*") / CELL_SETS).cast("int").alias("blocks"))
    theirs = (apart.join(blocks, "grp").withColumn("block", F.expr("pmod(xxhash64(set_id, 1), blocks)").cast("int"))
              .withColumn("cell", F.explode(F.expr("sequence(0, cells - 1)"))).drop("blocks"))
    others = members.join(blocks, "grp").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("blocks")
    again = _compare(texts, others.unionByName(theirs).dropDuplicates(["set_id", "cell", "block"]), words, percent)
    return first.unionByName(again).select(F.col("set_id").alias("a"), F.col("root").alias("b"))


def _compare(texts: DataFrame, dealt: DataFrame, words: int, percent: int) -> DataFrame:
    """``set_id, root, headed`` for each set dealt to a cell: the first set there that it reaches."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in portions(batches):
            places = list(zip(*(batch.column(at).to_pylist() for at in (0, 2, 3))))
            fresh = [at for at, place in enumerate(places) if place not in seen and not seen.add(place)]
            batch = batch.take(pa.array(fresh, pa.int64()))
            blobs = [shingle_set(text, words).tobytes() for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(blobs, pa.binary())], names=[*batch.schema.names[:-1], "shingles"])

    def link(table: pa.Table) -> pa.Table:
        group = table.column("grp")[0].as_py()
        sets = dict(zip(table.column("set_id").to_pylist(), table.column("shingles").to_pylist()))
        ids = sorted(sets, key=lambda i: (i != group, i))
        first = linked_groups([np.frombuffer(sets[i], np.uint64) for i in ids], percent)
        return pa.table({"set_id": pa.array(ids, pa.int64()), "root": pa.array([ids[at] for at in first], pa.int64()),
                         "headed": pa.array([ids[at] == group for at in first])})

    # Most texts are in no cell. A list of occupied hash slots, bounded by the
    # number of slots, drops them before they are shuffled.
    slot = F.pmod("text_hash", F.lit(SLOTS)).alias("slot")
    likely = texts.select("*", slot).join(F.broadcast(dealt.select(slot).distinct()), "slot", "left_semi").drop("slot")
    rows = dealt.join(likely, ["doc_id", "text_hash"]).select("set_id", "grp", "cell", "block", "text")
    return (rows.mapInArrow(read, "set_id long, grp long, cell int, block int, shingles binary")
            .groupBy("grp", "cell", "block").applyInArrow(link, "set_id long, root long, headed boolean"))
