"""Mix sources to target weights by systematic sampling, with native expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored

BUCKETS = 1024
ADDED = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (a row for each source: ``src``, ``source_size``).

    Sources in the order of ``src`` take ``weights`` in turn and split
    ``share`` times the total size by them. No target exceeds ``most`` times
    its source's size; what a full source can't take goes to the others by
    weight. The level that fills them is found from running sums over the
    sources in the order in which they fill up. These windows see a row for
    each source, not for each document.
    """
    place = (F.row_number().over(Window.orderBy("src")) - 1) % len(weights)
    room = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place + 1).cast("int"))).withColumn(
        "room", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("room") / F.col("weight"), "src")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    filled = room.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
    last = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return filled.withColumn("last", last).select(
        "src", "source_size", F.when(F.col("full"), F.col("room")).otherwise(F.col("last") * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """Return ``keep`` (default: every column) of ``docs`` plus ``size, source_size, target, copies``.

    A document's size is its number of words. All documents of a source have
    the same expected number of copies, its target over its size. They are
    lined up by size, the expected copies are summed along the line from one
    random offset, and a document gets a copy for each whole number that its
    step crosses. So the words taken from a source differ from its target by
    less than its largest document, and no document gets more copies than the
    expected number rounded up. The offset depends on ``seed`` and the source
    alone, and ties are ordered by content: reruns agree.

    Places in the line come from counts per source, size and hash bucket, so
    no task sorts a whole source. Null sources are one source, the last one;
    null and empty texts have size 0; repeated rows are each counted. Columns
    of ``docs`` with the names of added ones are replaced; all others are
    returned as they are.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c not in ADDED]
    # The caller's columns travel in one, so that none can have the name of another.
    rows = docs.select(F.struct(*(docs[c] for c in columns)).alias("row"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("hash"),
                       F.coalesce(F.concat(F.lit("s"), docs["source"].cast("string")), F.lit("t")).alias("src"),
                       word_count(docs["text"]).alias("size"))
    key = ["src", "size", "bucket"]
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id", "hash"), F.lit(BUCKETS)))
    counts = stored(rows.groupBy(*key).agg(F.count("*").alias("n")), "counts")

    by_size = counts.groupBy("src", "size").agg(F.sum("n").alias("n"))
    line = Window.partitionBy("src").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("src", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_size.select("src", "size", F.coalesce(F.sum("n").over(line), F.lit(0)).alias("ahead"))
    sources = by_size.groupBy("src").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    starts = (counts.select(*key, F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("within"))
              .join(ahead, ["src", "size"]).join(source_targets(sources, weights, share, most), "src")
              .select(*key, (F.col("ahead") + F.col("within")).alias("first"), "source_size", "target"))

    place = F.row_number().over(Window.partitionBy(*key).orderBy("id", "hash"))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("src", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    crossed = F.floor(F.col("place") * expected + offset) - F.floor((F.col("place") - 1) * expected + offset)
    return (rows.withColumn("place", place).join(starts, key).withColumn("place", F.col("place") + F.col("first"))
            .select("row.*", "size", "source_size", F.col("target").cast("double").alias("target"), crossed.cast("int").alias("copies")))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, each as often as ``with_copies`` says."""
    counted = with_copies(docs.withColumn("__row", F.struct(*docs.columns)), keep=["__row"], **settings)
    return counted.where("copies > 0").select("__row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("__row.*")
