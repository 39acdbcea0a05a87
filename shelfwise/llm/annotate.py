"""Add columns that Python computes from a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Step = Callable[[list[bytes | None]], list[pa.Array]]
BYTES_AT_ONCE = 8 << 20


def add_columns(docs: DataFrame, text: str, added: str, start: Callable[[], Step],
                keep: list[str] | None = None) -> DataFrame:
    """Return ``keep`` (default: every column) of ``docs`` plus the ``added`` columns.

    ``start`` runs once per task and returns the function that turns a list
    of UTF-8 texts (null stays None) into one Arrow array per added column.
    A column of ``docs`` that has the name of an added one is replaced.
    """
    fields = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in fields.names]
    schema = StructType([docs.schema[c] for c in kept] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for part in portions(batches):
            new = step(utf8(part.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *new], names=schema.names)

    # Numbered names keep the caller's columns apart from the text.
    source = docs.select(*(docs[c].alias(f"c{at}") for at, c in enumerate(kept)), docs[text].cast("string").alias("text"))
    return source.mapInArrow(run, schema)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in their last column fill about ``BYTES_AT_ONCE``, one text at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()
