"""Rearrange texts for fill-in-the-middle training, and restore them.

A text is cut in three: prefix, middle and suffix. The output holds the same
bytes in another order, each part behind its mark. A whole batch is
rearranged at once: every part shifts its bytes by one distance, the changes
of distance form a difference array over the batch, and its running sum is
the place to which each byte is scattered. Restoring finds the marks and
gathers the bytes back along the inverse shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.annotate import portions

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKED = "<[PSM]>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
ADDED = "n long, form string, prefix_chars long, middle_chars long, output string"
BYTES_AT_ONCE = 1 << 22
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def with_infill(docs: DataFrame, seed: str = "1", apply_percent: int = 90, spm_percent: int = 20,
                keep: list[str] | None = None) -> DataFrame:
    """Return ``keep`` (default: every column) of ``docs`` plus ``n, form, prefix_chars, middle_chars, output``.

    Texts are cut between units: runs of ASCII letters, and single characters
    of any other kind; ``n`` is their number. The SHA-256 of ``seed``, a
    colon and the doc_id decides everything, so reruns agree: its first two
    32-bit groups modulo ``n`` + 1 are the cuts, the third leaves
    100 - ``apply_percent`` percent of the texts ``plain``, and the fourth
    makes ``spm_percent`` percent of the others ``spm`` (suffix, prefix,
    middle) instead of ``psm`` (prefix, suffix, middle). The lengths count
    code points and are null for plain texts.

    Empty texts and texts that contain a mark stay plain. A null text counts
    as empty and a null doc_id as an empty one; repeated rows are rearranged
    alike. Columns of ``docs`` with the names of added ones are replaced.
    """
    added = StructType.fromDDL(ADDED)
    columns = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    group = [F.conv(F.substring(digest, 1 + 8 * at, 8), 16, 10).cast("long") for at in range(4)]
    form = (F.when((text == "") | text.rlike(MARKED) | (group[2] % 100 >= apply_percent), PLAIN)
            .when(group[3] % 100 < spm_percent, SPM).otherwise(PSM))
    rows = docs.select(*_numbered(docs, columns), group[0].alias("one"), group[1].alias("two"), form.alias("form"), text.alias("text"))
    schema = StructType([docs.schema[c] for c in columns] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            one, two, forms, texts = batch.columns[len(columns):]
            new = _rearrange(texts, np.stack((one.to_numpy(), two.to_numpy())), np.asarray(forms.to_pylist(), object))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], new[0], forms, *new[1:]], names=schema.names)

    return rows.mapInArrow(run, schema)


def with_restored(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Return ``keep`` (default: every column) of ``docs`` plus ``restored``: the text before its rearrangement.

    Only ``output`` and ``form`` are read. A null output stays null; one
    whose form is plain, null or unknown is returned as it is, as is one that
    lacks a mark. A column named ``restored`` is replaced.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c != "restored"]
    rows = docs.select(*_numbered(docs, columns), docs["form"].cast("string").alias("form"), docs["output"].cast("string").alias("output"))
    schema = StructType([docs.schema[c] for c in columns]).add("restored", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            forms, texts = batch.columns[len(columns):]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], _restore(texts, np.asarray(forms.to_pylist(), object))], names=schema.names)

    return rows.mapInArrow(run, schema)


def _numbered(docs: DataFrame, columns: list[str]) -> list[Column]:
    """The caller's columns under names that differ from all others."""
    return [docs[c].alias(f"c{at}") for at, c in enumerate(columns)]


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (with the end of the last)."""
    column = texts.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8)[places[0]:places[-1]] if data else np.empty(0, np.uint8)
    return whole, places - places[0]


def _as_texts(data: np.ndarray, places: np.ndarray, nulls: pa.Array | None = None) -> pa.Array:
    """Strings over ``data``, null where ``nulls`` is."""
    bits = pa.array(nulls.is_valid().to_pylist()).buffers()[1] if nulls is not None and nulls.null_count else None
    made = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [bits, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)])
    return made.cast(pa.string())


def _moves(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each stretch of ``size`` bytes the place where every byte goes, ``shifts`` beginning at ``starts``.

    ``starts`` ascend; where several are equal, the last one holds.
    """
    changes = np.diff(shifts, prepend=0)
    before = 0
    for first in range(0, size, BYTES_AT_ONCE):
        last = min(size, first + BYTES_AT_ONCE)
        a, b = np.searchsorted(starts, (first, last))
        step = np.ones(last - first, np.int64)
        step[0] = first + before
        np.add.at(step, starts[a:b] - first, changes[a:b])
        before += changes[a:b].sum()
        yield first, last, np.cumsum(step)


def _rearrange(texts: pa.Array, draws: np.ndarray, forms: np.ndarray) -> list[pa.Array]:
    """Unit counts, prefix and middle lengths, and the outputs of one batch."""
    data, places = _laid_out(texts)
    begin, end = places[:-1], places[1:]
    letters, inner = _LETTER[data], (data & 0xC0) == 0x80
    unit = ~inner
    unit[1:] &= ~(letters[1:] & letters[:-1])
    unit[begin[begin < end]] = True
    units = np.flatnonzero(unit)
    first, past = np.searchsorted(units, begin), np.searchsorted(units, end)
    count = past - first

    cuts = np.sort(draws % (count + 1), axis=0)
    one, two = (np.where(cut < count, np.append(units, 0)[np.minimum(first + cut, len(units))], end) for cut in cuts)
    moved, spm = forms != PLAIN, forms == SPM
    out = np.concatenate(([0], np.cumsum(end - begin + 9 * moved)))
    start, suffix = out[:-1], end - two
    # Where each part's mark stands in the output, by form.
    marks = {PREFIX: start + np.where(spm, 3 + suffix, 0), SUFFIX: start + np.where(spm, 0, 3 + one - begin),
             MIDDLE: start + 6 + one - begin + suffix}
    parts = np.stack((begin, one, two), axis=1).ravel()
    goes = np.stack([np.where(moved, marks[mark] + 3, start + at - begin) - at
                     for mark, at in ((PREFIX, begin), (MIDDLE, one), (SUFFIX, two))], axis=1).ravel()
    made = np.empty(out[-1], np.uint8)
    for mark, at in marks.items():
        for offset, byte in enumerate(mark):
            made[at[moved] + offset] = byte
    for a, b, to in _moves(parts, goes, len(data)):
        made[to] = data[a:b]
    return [pa.array(count, pa.int64()), pa.array(_code_points(inner, begin, one), pa.int64(), mask=~moved),
            pa.array(_code_points(inner, one, two), pa.int64(), mask=~moved), _as_texts(made, out)]


def _code_points(inner: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Code points between byte places ``a`` and ``b`` of each text; ``inner`` marks bytes that continue one."""
    return np.asarray([j - i - np.count_nonzero(inner[i:j]) for i, j in zip(a.tolist(), b.tolist())], np.int64)


def _restore(texts: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts whose rearranged bytes ``texts`` holds."""
    data, places = _laid_out(texts)
    begin, end = places[:-1], places[1:]
    at = np.flatnonzero((data[:-2] == 60) & (data[2:] == 62)) if len(data) > 2 else np.empty(0, np.int64)
    owner = np.searchsorted(places, at, side="right") - 1
    found = {}
    for mark in (PREFIX, SUFFIX, MIDDLE):
        own = data[at + 1] == mark[1]
        found[mark] = np.full(len(begin), -1)
        found[mark][owner[own][::-1]] = at[own][::-1]
    moved = np.isin(forms, (PSM, SPM)) & np.all([place >= 0 for place in found.values()], axis=0)
    spm = forms == SPM

    prefix, suffix, middle = (found[mark] + 3 for mark in (PREFIX, SUFFIX, MIDDLE))
    long_prefix = np.where(spm, middle, suffix) - 3 - prefix
    long_suffix = np.where(spm, prefix, middle) - 3 - suffix
    long_middle = end - middle
    out = np.concatenate(([0], np.cumsum(np.where(moved, end - begin - 9, end - begin))))
    start = out[:-1]
    # The restored text is prefix, middle, suffix; each part is read from where its mark stood.
    to = np.stack((start, np.where(moved, start + long_prefix, start), np.where(moved, start + long_prefix + long_middle, start)), axis=1).ravel()
    reads = np.stack([np.where(moved, part, begin) for part in (prefix, middle, suffix)], axis=1).ravel()
    made = np.empty(out[-1], np.uint8)
    for a, b, source in _moves(to, reads - to, len(made)):
        made[a:b] = data[source]
    return _as_texts(made, out, texts)
