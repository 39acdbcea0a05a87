"""Results of single exports, kept in a table and worked out again only when needed.

What an export's rows show can depend on the exports before it, and deliveries
can arrive late, in parts or again. So each result is kept with its *basis*, a
number made from all that the result depends on. Only exports whose basis is
new or different are worked out; their rows replace the ones kept before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored
from shelfwise.sources.merged import MergedTable


def _last_worked_out(rows: DataFrame) -> DataFrame:
    last = F.max("seen").over(Window.partitionBy("source"))
    return rows.withColumn("_last", last).where("seen = _last").drop("_last")


def kept_results(log: DataFrame, exports: DataFrame, basis: Column, path: str, schema: str,
                 work_out: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The results of all ``exports`` (a row for each ``source``), with the columns of ``schema``.

    ``log`` holds every row that arrived so far. ``work_out`` gets the exports
    whose ``basis`` changed and returns their results; rows that it returns
    for other exports are left out. An export without results is remembered
    by an empty row, so it isn't worked out again either.
    """
    spark = log.sparkSession
    kept = MergedTable(path, f"{schema}, basis bigint, seen bigint, empty boolean", _last_worked_out)
    based = exports.where("source IS NOT NULL").withColumn("basis", basis)
    due = stored(based.join(kept.read(spark).select("source", "basis"), ["source", "basis"], "left_anti"), "due")
    if not due.isEmpty():
        marks = due.select("source", "basis")
        results = work_out(due).join(marks, "source").withColumn("empty", F.lit(False))
        both = results.unionByName(marks.withColumn("empty", F.lit(True)), allowMissingColumns=True)
        # The log only grows, so its size orders the runs.
        kept.merge(stored(both.withColumn("seen", F.lit(log.count())), "results"))
    return kept.read(spark).where("NOT empty").drop("basis", "seen", "empty")
