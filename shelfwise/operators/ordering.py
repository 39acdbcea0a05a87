"""Ordering helpers that stay parallel when one group is very large.

Reports rank rows inside an export (``source``) or follow a product of a shop
through time:

* :func:`top_k` keeps the first ``k`` rows per group with ``row_number``
  filtered by ``<= k``; Spark plans it with a partial group limit before
  the shuffle, so every map task sends at most ``k`` rows per group.
* :func:`positions` numbers every row of each group; a workbook sheet has a
  bounded number of rows, so one task can sort it.
* :func:`numbered` numbers a whole table, which no single task could sort.
* :func:`previous_in_order` finds each row's predecessor in a sort that splits
  a long group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order inside a group for the result to be
    deterministic; callers end it with a unique tie-break.
    """
    order = _cols(order)
    if not group:
        head = df.orderBy(*order).limit(k)
        return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _ranged(df: DataFrame, keys: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``keys`` over many tasks, with the part (``_pid``) and the place (``_mid``) of each row.

    Several passes read the sorted rows, so they are written once to the shared folder.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_mid", F.monotonically_increasing_id()), "ordered")


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
              name: str = "position") -> DataFrame:
    """Number the rows of each group from 1 by ``order`` (a total order).

    Meant for groups of bounded size, such as the rows of one workbook sheet
    (1,048,576 at most), since a group is sorted in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*_cols(order))).cast("bigint"))


def numbered(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number all rows from 1 by ``order`` (a total order), sorted over many tasks."""
    ranged = _ranged(df, _cols(order))
    # monotonically_increasing_id counts from the part's number shifted by 33 bits.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part: bounded by the number of parts, safe to broadcast.
    offsets = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + local + 1).drop("_pid", "_mid", "_offset")


def previous_in_order(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                      carry: Sequence[str], prefix: str = "previous_",
                      partitions: int | None = None) -> DataFrame:
    """Attach the ``carry`` columns of each row's predecessor in its group.

    The predecessor is the row just before in the (group, order) sort; the
    first row of a group gets nulls. Equivalent to ``lag`` over a window, but
    a large group is split over many tasks: each looks back inside its part
    of the sort, and only the last row of each part is carried to the next.
    """
    ranged = _ranged(df, [F.col(g).asc_nulls_last() for g in group] + _cols(order), partitions)
    row = F.struct(*group, *(F.col(c).alias(f"{prefix}{c}") for c in carry))
    # One row per part: bounded by the number of parts, safe to broadcast.
    ends = ranged.groupBy("_pid").agg(F.max_by(row, "_mid").alias("_end")).select(
        "_pid", F.lag("_end").over(Window.orderBy("_pid")).alias("_end"))
    inside = F.lag(row).over(Window.partitionBy("_pid").orderBy("_mid"))
    joined = ranged.join(F.broadcast(ends), "_pid").withColumn("_previous", F.coalesce(inside, "_end"))
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(f"_previous.{g}")) for g in group))
    return joined.select(*df.columns, *(F.when(same, F.col(f"_previous.{prefix}{c}")).alias(f"{prefix}{c}") for c in carry))
