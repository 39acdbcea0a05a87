"""Deal documents to shards that are balanced in bytes, words and rows at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.mixture import word_count
from shelfwise.session import stored

CELLS_PER_SHARD = 400
ADDED = ("size", "shard", "slot")


def pack(items: np.ndarray, bins: int) -> np.ndarray:
    """Place vectors in ``bins`` equal bins and return each one's bin.

    Both are measured in shares of the total. Items go from the largest to
    the smallest, each to the bin where its dot product with the capacity
    that is left is highest (the first of equals).
    """
    total = items.sum(axis=0)
    parts = items / np.where(total > 0, total, 1)
    left = np.full((bins, items.shape[1]), 1 / bins)
    placed = np.zeros(len(items), np.int64)
    for at in np.lexsort((np.arange(len(items)), -parts.max(axis=1))):
        placed[at] = np.argmax(left @ parts[at])
        left[placed[at]] -= parts[at]
    return placed


def level(sizes: np.ndarray, placed: np.ndarray, bins: int) -> np.ndarray:
    """Move items, or exchange two, between the fullest and the emptiest bin until that brings them no closer."""
    placed, load = placed.copy(), np.bincount(placed, sizes, bins)
    for _ in range(50 * bins):
        high, low = load.argmax(), load.argmin()
        gap, mine = load[high] - load[low], np.flatnonzero(placed == high)
        theirs = np.append(np.flatnonzero(placed == low), -1)
        worth = np.append(sizes[theirs[:-1]], 0.0)
        order = np.argsort(worth, kind="stable")
        # The best partner of an item is smaller by half the gap; the last of theirs stands for none.
        spot = np.searchsorted(worth[order], sizes[mine] - gap / 2)
        pairs = [(abs(sizes[a] - worth[b] - gap / 2), a, b) for shift in (-1, 0)
                 for a, b in zip(mine, order[np.clip(spot + shift, 0, len(order) - 1)])]
        off, a, b = min(pairs, default=(gap, 0, 0))
        if off >= gap / 2 or gap <= 0:
            break
        moved = sizes[a] - worth[b]
        placed[a] = low
        if theirs[b] >= 0:
            placed[theirs[b]] = high
        load[high], load[low] = load[high] - moved, load[low] + moved
    return placed


def with_shards(docs: DataFrame, shards: int = 24, keep: list[str] | None = None) -> DataFrame:
    """Return ``keep`` (default: every column) of ``docs`` plus ``size, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 8 for the row. Documents with
    equal texts stay together, unless they are more than a shard holds; then
    they are dealt out by doc_id. Small groups are gathered by hash into
    cells, ``CELLS_PER_SHARD`` for each shard, so what is packed on the driver
    is a bounded list of cells and larger groups, whatever the number of
    documents. ``slot`` numbers the rows of a shard from 0 without gaps.

    A null text has no bytes and equals only other null texts. Repeated rows
    are each placed. Columns of ``docs`` with the names of added ones are
    replaced; all others are returned as they are. An empty table stays empty.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c not in ADDED]
    cells = shards * CELLS_PER_SHARD
    text = docs["text"].cast("string")
    facts = {"grp": F.coalesce(F.xxhash64(text), F.lit(0)), "spread": F.xxhash64(docs["doc_id"], text),
             "size": (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")}
    measured = stored(docs.select(*(v.alias(k) for k, v in facts.items()), word_count(text).alias("words")), "measured")

    total = measured.agg(F.sum("size")).first()[0] or 1
    # A group larger than a cell is a unit of its own; there can be no more of them than cells.
    large = stored(measured.groupBy("grp").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * cells > total)
                   .select("grp", F.ceil(F.col("bytes") * cells / total).cast("int").alias("pieces")), "large")
    parts = (_with_part(measured, large, cells).groupBy("large", "part", "piece")
             .agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("n")).toPandas())
    places = docs.sparkSession.createDataFrame(_placed(parts, shards), "large boolean, part long, piece int, shard int, first long")

    # The caller's columns travel in one, so that none can have the name of another.
    rows = docs.select(F.struct(*(docs[c] for c in columns)).alias("row"), docs["doc_id"].alias("id"), *(v.alias(k) for k, v in facts.items()))
    number = F.row_number().over(Window.partitionBy("large", "part", "piece").orderBy("id", "grp")) - 1
    return (_with_part(rows, large, cells).withColumn("number", number)
            .join(F.broadcast(places), ["large", "part", "piece"])
            .select("row.*", "size", "shard", (F.col("first") + F.col("number")).alias("slot")))


def _with_part(rows: DataFrame, large: DataFrame, cells: int) -> DataFrame:
    """Add the part to which a row belongs: a piece of its large group, or the cell of its small one."""
    joined = rows.join(F.broadcast(large), "grp", "left")
    own = F.col("pieces").isNotNull()
    return (joined.withColumn("large", own)
            .withColumn("part", F.when(own, F.col("grp")).otherwise(F.pmod("grp", F.lit(cells))))
            .withColumn("piece", F.when(own, F.pmod("spread", "pieces")).otherwise(0).cast("int")))


def _placed(parts: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Pack the parts, groups that fit in a shard as a whole, level the bytes, and say with which slot each part begins."""
    parts = parts.sort_values(["large", "part", "piece"], ignore_index=True)
    sizes = ["bytes", "words", "n"]
    group = parts.groupby(["large", "part"], sort=False)
    apart = group["bytes"].transform("sum") > parts["bytes"].sum() / shards
    unit = (apart | (group.cumcount() == 0)).cumsum() - 1
    units = parts.groupby(unit)[sizes].sum().to_numpy(float)
    parts["shard"] = level(units[:, 0], pack(units, shards), shards)[unit] if len(parts) else []
    parts["first"] = parts.groupby("shard")["n"].cumsum() - parts["n"]
    return parts[["large", "part", "piece", "shard", "first"]]
