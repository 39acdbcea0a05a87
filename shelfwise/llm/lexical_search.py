"""Rank all documents for search texts by the words they share.

Documents are indexed in segments. A segment lists for each word the
documents that hold it with the word's share of their scores, and keeps the
highest share. For pairs of words that a search uses together it also keeps
the highest sum over the documents that hold both, which is often far below
the sum of the two highest shares.

A search combines these bounds. Pairs whose bounds together stay below the
score of the last hit so far can't lift a document into the ranking by
themselves, so only documents with other words are scored, and these are
dropped as soon as the bounds of what is left can't lift them either.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.annotate import portions, utf8
from shelfwise.llm.contamination import words_of
from shelfwise.session import stored

BLOCK_BYTES = 8 << 20
PIECE_BYTES = 1 << 20
FIRST_SEGMENTS = 32
NO_ID = -(2**63)
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_POSTINGS = "docs long, words long, ids array<long>, sizes array<long>, terms array<int>, ends array<int>, places array<int>, counts array<int>"
_INDEX = ("ids array<long>, terms array<int>, ends array<int>, places array<int>, shares array<long>, most array<long>, "
          "left array<int>, right array<int>, joint array<long>")


@dataclass(frozen=True)
class Searches:
    """A block of search texts: the number of every word, and the words of each text, rarest first once ordered."""

    ids: list
    numbers: dict[bytes, int]
    terms: list[np.ndarray]


def ranked_documents(docs: DataFrame, searches: DataFrame, k: int = 50) -> DataFrame:
    """Return ``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` (doc_id, text) for each of ``searches`` (item_id, text).

    Words are runs of ASCII letters (in lower case), digits and characters
    beyond ASCII. Of N documents with words, df hold a word; its weight is
    floor(1000 * ln((2N + 2) / (2df + 1))). A document in which it occurs tf
    times scores weight * (10^9 * tf div (1000 * tf + 20 * m)), where m is 50
    plus 50 times the document's length over the mean length, rounded down.
    Scores add up over the distinct words of the search; ties go to the
    smaller doc_id, and documents without a shared word of any weight are left out.

    Null and empty texts have no words. Rows without a doc_id count in the
    statistics but aren't returned; repeated rows are each ranked. Searches
    without an item_id are ignored, and texts that share one are read as one
    search. Other columns are ignored. The searches are read in blocks of
    ``BLOCK_BYTES``, which bounds what the executors hold of them; the
    documents pass through one scan for each block, usually one.
    """
    kind = searches.schema["item_id"].dataType
    found = docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long").withColumn("item_id", F.col("item_id").cast(kind))
    for block in _blocks(searches):
        found = found.union(_search(docs, block, k, kind))
    return found


def _blocks(searches: DataFrame) -> Iterator[Searches]:
    """The searches that have words, in blocks of bounded size."""
    texts = searches.where("item_id IS NOT NULL").groupBy("item_id").agg(F.encode(F.concat_ws(" ", F.collect_set("text")), "UTF-8").alias("text"))
    block, size = Searches([], {}, []), 0
    for item, text in texts.orderBy("item_id").toLocalIterator():
        words = set().union(*_words(bytes(text)))
        if not words:
            continue
        block.ids.append(item)
        block.terms.append(np.unique([block.numbers.setdefault(w, len(block.numbers)) for w in words]))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = Searches([], {}, []), 0
    if block.ids:
        yield block


def _words(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, piece by piece."""
    at = 0
    while text and at < len(text):
        gap = _GAP.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield words_of(text[at:end])
        at = end


def _search(docs: DataFrame, searches: Searches, k: int, kind) -> DataFrame:
    session = docs.sparkSession
    postings = stored(_postings(docs, searches.numbers), "postings")
    total, words = postings.agg(F.sum("docs"), F.sum("words")).first()
    holders = np.zeros(len(searches.numbers), np.int64)
    spans = F.expr("transform(terms, (t, i) -> struct(t AS term, ends[i] - if(i = 0, 0, ends[i - 1]) AS n))")
    held = postings.select(F.inline(spans)).groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holders[held.column("term").to_numpy()] = held.column("n").to_numpy()

    weights = np.asarray([math.floor(1000 * math.log((2 * (total or 0) + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    terms = [own[np.argsort(holders[own], kind="stable")] for own in searches.terms]
    pairs = np.unique(np.concatenate([np.sort(np.stack((own[:-1], own[1:]), axis=1), axis=1) for own in terms]), axis=0)
    index = stored(_index(postings, weights, pairs, total or 0, words or 1), "index")

    # The last hits among a few segments are what all others have to reach. Any segments would do.
    first = _hits(index.where(F.pmod(F.xxhash64("ids"), F.lit(FIRST_SEGMENTS)) == 0), terms, None, k)
    lowest = _best(first, k).where(F.col("rank") == k).select("search", "score").toArrow()
    floor = np.ones(len(terms), np.int64)
    floor[lowest.column("search").to_numpy()] = lowest.column("score").to_numpy()
    names = session.createDataFrame(list(enumerate(searches.ids)), "search int, item_id " + kind.simpleString())
    return _best(_hits(index, terms, floor, k), k).join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score")


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def _lists(*columns: tuple[np.ndarray, pa.DataType]) -> list[pa.Array]:
    """A list column of one row for each array."""
    return [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind)) for values, kind in columns]


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """One row for each portion of the documents: which of them hold the numbered words, and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in portions(batches):
            ids, sizes, terms, places, counts, words, full = [], [], [], [], [], 0, 0
            for doc, text in zip(batch.column(0).fill_null(NO_ID).to_pylist(), utf8(batch.column(1))):
                size, held = 0, Counter()
                for piece in _words(text):
                    size += len(piece)
                    held.update(map(number, piece))
                held.pop(None, None)
                words, full = words + size, full + (size > 0)
                if held:
                    terms.extend(held)
                    counts.extend(held.values())
                    places.extend([len(ids)] * len(held))
                    ids.append(doc)
                    sizes.append(size)
            term = np.asarray(terms, np.int32)
            order = np.argsort(term, kind="stable")
            own, first = np.unique(term[order], return_index=True)
            lists = _lists((ids, pa.int64()), (sizes, pa.int64()), (own, pa.int32()), (np.append(first, len(term))[1:], pa.int32()),
                           (np.asarray(places, np.int32)[order], pa.int32()), (np.asarray(counts, np.int32)[order], pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array([full], pa.int64()), pa.array([words], pa.int64()), *lists],
                                             names=["docs", "words", "ids", "sizes", "terms", "ends", "places", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _POSTINGS)


def _row(batch: pa.RecordBatch, at: int) -> dict[str, np.ndarray]:
    """The lists of one row as arrays."""
    return {name: batch.column(name)[at].values.to_numpy(zero_copy_only=False) for name in batch.schema.names if pa.types.is_list(batch.schema.field(name).type)}


def _index(postings: DataFrame, weights: np.ndarray, pairs: np.ndarray, total: int, words: int) -> DataFrame:
    """Segments with scores in place of counts, the highest score of every word and the highest joint score of every pair."""
    shared = postings.sparkSession.sparkContext.broadcast((weights, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, pairs = shared.value
        for batch in batches:
            for at in range(batch.num_rows):
                row = _row(batch, at)
                terms, ends, places, counts = (row[name] for name in ("terms", "ends", "places", "counts"))
                if not len(terms):
                    continue
                length = np.asarray([50 + 50 * int(n) * total // words for n in row["sizes"]], np.int64)
                counts = counts.astype(np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                shares = np.repeat(weights[terms], ends - starts) * (10**9 * counts // (1000 * counts + 20 * length[places]))
                shares[row["ids"][places] == NO_ID] = 0
                spot = np.full(len(weights), -1)
                spot[terms] = np.arange(len(terms))
                left, right = spot[pairs].T
                both = (left >= 0) & (right >= 0)
                left, right = left[both], right[both]
                joint = np.asarray([_joint(places, shares, starts[a], ends[a], starts[b], ends[b]) for a, b in zip(left, right)], np.int64)
                yield pa.RecordBatch.from_arrays(
                    _lists((row["ids"], pa.int64()), (terms, pa.int32()), (ends, pa.int32()), (places, pa.int32()), (shares, pa.int64()),
                           (np.maximum.reduceat(shares, starts), pa.int64()), (left, pa.int32()), (right, pa.int32()), (joint, pa.int64())),
                    names=["ids", "terms", "ends", "places", "shares", "most", "left", "right", "joint"])

    return postings.mapInArrow(run, _INDEX)


def _joint(places: np.ndarray, shares: np.ndarray, a: int, a_end: int, b: int, b_end: int) -> int:
    """The highest sum of two words' scores over the documents that hold both, 0 if there are none."""
    if a_end - a > b_end - b:
        a, a_end, b, b_end = b, b_end, a, a_end
    spot = np.minimum(np.searchsorted(places[b:b_end], places[a:a_end]), b_end - b - 1) + b
    same = places[spot] == places[a:a_end]
    return int((shares[a:a_end] + shares[spot])[same].max(initial=0))


class Segment:
    """One segment of the index, ready for searches."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.ids, self.places, self.shares, self.most = row["ids"], row["places"], row["shares"], row["most"]
        self.spot = dict(zip(row["terms"].tolist(), range(len(row["terms"]))))
        self.ends = row["ends"].tolist()
        self.joint = dict(zip(zip(row["left"].tolist(), row["right"].tolist()), row["joint"].tolist()))

    def units(self, terms: list[int]) -> list[tuple[int, list[int]]]:
        """The words of a search alone or in pairs, each with the most that it adds to a document, lowest first.

        ``terms`` are ordered by rarity, and pairs are neighbours in that
        order. Those that lower the sum of the bounds most are taken first.
        """
        spots = [self.spot[t] for t in terms if t in self.spot]
        most = {s: int(self.most[s]) for s in spots}
        saved = []
        for a, b in zip(spots, spots[1:]):
            joint = self.joint.get((a, b), self.joint.get((b, a)))
            if joint is not None:
                bound = max(most[a], most[b], joint)
                saved.append((bound - most[a] - most[b], bound, a, b))
        units = []
        for gain, bound, a, b in sorted(saved):
            if gain < 0 and a in most and b in most:
                units.append((bound, [a, b]))
                del most[a], most[b]
        return sorted(units + [(bound, [s]) for s, bound in most.items()])

    def search(self, terms: list[int], floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score ``floor`` or more, 1 at least."""
        units = self.units(terms)
        rest, low = 0, 0
        while low < len(units) and rest + units[low][0] < floor:
            rest += units[low][0]
            low += 1
        if low == len(units):
            return self.ids[:0], self.shares[:0]
        score = np.zeros(len(self.ids), np.int64)
        for _, spots in units[low:]:
            for spot in spots:
                start, end = self.ends[spot - 1] if spot else 0, self.ends[spot]
                score[self.places[start:end]] += self.shares[start:end]
        near = np.flatnonzero((score > 0) & (score + rest >= floor))
        for bound, spots in reversed(units[:low]):
            for spot in spots:
                start, end = self.ends[spot - 1] if spot else 0, self.ends[spot]
                at = np.minimum(np.searchsorted(self.places[start:end], near), end - start - 1) + start
                held = self.places[at] == near
                score[near[held]] += self.shares[at[held]]
            rest -= bound
            near = near[score[near] + rest >= floor]
        return self.ids[near], score[near]


def _hits(index: DataFrame, terms: list[np.ndarray], floor: np.ndarray | None, k: int) -> DataFrame:
    """``search, doc_id, score``: for each search the ``k`` best documents that a task has seen, if they reach ``floor``."""
    shared = index.sparkSession.sparkContext.broadcast(([own.tolist() for own in terms], floor))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, floor = shared.value
        least = np.ones(len(searches), np.int64) if floor is None else floor.copy()
        best = {}
        for batch in batches:
            for at in range(batch.num_rows):
                segment = Segment(_row(batch, at))
                for search, own in enumerate(searches):
                    ids, scores = segment.search(own, int(least[search]))
                    if not len(ids):
                        continue
                    if search in best:
                        ids, scores = np.concatenate((best[search][0], ids)), np.concatenate((best[search][1], scores))
                    order = np.lexsort((ids, -scores))[:k]
                    best[search] = ids[order], scores[order]
                    if len(order) == k:
                        least[search] = max(least[search], scores[order[-1]])
        for search, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), search), pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())],
                                             names=["search", "doc_id", "score"])

    return index.mapInArrow(run, "search int, doc_id long, score long")
