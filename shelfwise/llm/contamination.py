"""Find passages of benchmark items in documents.

Both sides are reduced to words: runs of letters a-z (A-Z in lower case),
digits and characters beyond ASCII. Every window of consecutive item words is
a pattern of one Aho-Corasick automaton over words, which reads each document
once; hits are reported as places in the original text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.annotate import portions, utf8

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Bytes of words stay, in lower case; all others become spaces.
_PLAIN = bytes(b if WORD.match(bytes([b])) else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
BLOCK_WORDS = 500_000
ADDED = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_PLAIN).split()


def with_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """Return ``keep`` (default: every column) of ``docs`` plus what they share with ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item; an item with fewer,
    but not none, is one window. Added are ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``items`` (ids of the items with
    occurring windows, ascending as strings) and ``spans`` (start and end of
    each run of hit words, in code points of the original text). A null or
    empty text has no words; items without an id or words are ignored.

    The items are read in blocks of ``BLOCK_WORDS`` words, which bounds the
    automaton; the documents pass through one scan for each block, usually one.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c not in StructType.fromDDL(ADDED).names]
    # The caller's columns travel in one, so that none can have the name of another.
    found = docs.select(F.struct(*(docs[c] for c in columns)).alias("row"), docs["text"].cast("string").alias("text"),
                        F.expr("CAST(array() AS array<int>)").alias("edges"), F.expr("CAST(array() AS array<string>)").alias("items"))
    for items in _blocks(benchmark):
        found = _scan(found, items, window)
    return found.select("row.*", "n_words", "n_hit", "items", "spans")


def is_contaminated(least_share: float = 0.05):
    """Condition on the added columns: some word is hit, and at least ``least_share`` of all are."""
    per = round(1 / least_share)
    return (F.col("n_hit") > 0) & (per * F.col("n_hit") >= F.col("n_words"))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of bounded size; one empty block if there are none."""
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), F.encode("text", "UTF-8"))
    block, size, given = [], 0, False
    for item, text in rows.toLocalIterator():
        block.append((item, bytes(text)))
        size += len(words_of(block[-1][1]))
        if size >= BLOCK_WORDS:
            yield block
            block, size, given = [], 0, True
    if block or not given:
        yield block


@dataclass
class _Patterns:
    """A block of items; each Python worker builds the automaton once and keeps it for its later tasks."""

    items: list[tuple[str, bytes]]
    window: int

    @functools.cached_property
    def automaton(self) -> tuple[ahocorasick.Automaton, dict[bytes, int]]:
        """The automaton over word numbers and the numbers; a pattern's value is its length and its items."""
        numbers: dict[bytes, int] = {}
        patterns: dict[tuple[int, ...], set[str]] = {}
        for item, text in self.items:
            words = tuple(numbers.setdefault(w, len(numbers) + 1) for w in words_of(text))
            for at in range(max(1, len(words) - self.window + 1) if words else 0):
                patterns.setdefault(words[at:at + self.window], set()).add(item)
        machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, owners in patterns.items():
            machine.add_word(words, (len(words), owners))
        if patterns:
            machine.make_automaton()
        return machine, numbers


def _scan(docs: DataFrame, items: list[tuple[str, bytes]], window: int) -> DataFrame:
    """Add the hits of one block to those found before.

    ``edges`` holds the hit words of a document: first and past-the-last
    position of each run, alternating.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_Patterns(items, window))
    before = docs.select("row", "edges", "items", "text")
    schema = StructType(before.schema.fields + StructType.fromDDL("n_words long, n_hit long, spans array<struct<start: long, end: long>>").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, numbers = shared.value.automaton
        for batch in portions(batches):
            edges, owners = (c.to_pylist() for c in batch.columns[1:3])
            sizes, hits, spans = [], [], []
            for at, text in enumerate(utf8(batch.column("text"))):
                words = words_of(text)
                coded = tuple(map(numbers.get, words, repeat(0)))
                if any(coded):
                    edges[at], owners[at] = _hits(machine, coded, edges[at], owners[at])
                sizes.append(len(words))
                hits.append(sum(edges[at][1::2]) - sum(edges[at][::2]))
                spans.append(_places(text, edges[at]) if edges[at] else [])
            added = [pa.array(edges, pa.list_(pa.int32())), pa.array(owners, pa.list_(pa.string())), batch.column("text"),
                     pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *added], names=schema.names)

    return before.mapInArrow(run, schema)


def _hits(machine: ahocorasick.Automaton, coded: tuple[int, ...], edges: list[int], owners: list[str]) -> tuple[list[int], list[str]]:
    found = list(machine.iter(coded))
    if not found:
        return edges, owners
    step = np.zeros(len(coded) + 1, np.int64)
    for start, end in [*((last - length + 1, last + 1) for last, (length, _) in found), *zip(edges[::2], edges[1::2])]:
        step[start] += 1
        step[end] -= 1
    inside = np.concatenate(([False], np.cumsum(step) > 0))
    return np.flatnonzero(inside[1:] != inside[:-1]).tolist(), sorted(set(owners).union(*(own for _, (_, own) in found)))


def _places(text: bytes, edges: list[int]) -> list[dict[str, int]]:
    """Code point offsets of the runs of words in ``edges``."""
    spans = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_PLAIN))]
    points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [{"start": int(points[spans[a][0]]), "end": int(points[spans[b - 1][1]])} for a, b in zip(edges[::2], edges[1::2])]
