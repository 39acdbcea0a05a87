"""Parquet tables kept current by merging new rows into them.

A merge writes the new rows as a further part of the table and leaves the
others alone; readers reduce all live parts together by a rule that keeps the
newest rows. Parts that have become small beside what came after them are
written together into one, so a table has few parts, and a row is rewritten
only when the table has grown by half since.

Each merge ends by appending one file to ``merges``, which names its part and
the first of the parts that it replaces. A merge that stops halfway is never seen; the next
one writes over what it left. Merging the same rows again changes nothing.

Replaced parts stay on disk for readers that still use them. Those that
``live_parts`` doesn't name may be removed at any time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from shelfwise.session import read_if_present

GROWTH = 2


@dataclass(frozen=True)
class MergedTable:
    """A table at ``path`` whose rows are reduced by ``newest``.

    Reducing must not depend on the order or grouping of the parts.
    """

    path: str
    schema: str
    newest: Callable[[DataFrame], DataFrame]

    def live_parts(self, spark: SparkSession) -> list[Row]:
        """``part, replaces, rows`` of each part that counts, newest first. There are few, as their sizes grow."""
        merges, live = read_if_present(spark, f"{self.path}/merges"), []
        for row in [] if merges is None else merges.orderBy("part", ascending=False).toLocalIterator():
            if not live or row["part"] < live[-1]["replaces"]:
                live.append(row)
        return live

    def _part(self, number: int) -> str:
        return f"{self.path}/data/part={number}"

    def _rows(self, spark: SparkSession, parts: list[int]) -> DataFrame:
        # Each part is reduced already.
        tables = [spark.read.schema(self.schema).parquet(self._part(number)) for number in parts]
        return tables[0] if len(tables) == 1 else self.newest(reduce(DataFrame.unionByName, tables)).select(tables[0].columns)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows as of the last finished merge."""
        live = self.live_parts(spark)
        return self._rows(spark, [row["part"] for row in live]) if live else spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, number: int) -> int:
        """Write a part and return its number of rows."""
        rows.write.mode("overwrite").parquet(self._part(number))
        return rows.sparkSession.read.schema(self.schema).parquet(self._part(number)).count()

    def merge(self, rows: DataFrame) -> None:
        """Merge ``rows``, which may repeat rows of the table or of each other."""
        spark, live = rows.sparkSession, self.live_parts(rows.sparkSession)
        number = replaces = live[0]["part"] + 1 if live else 0
        columns = spark.createDataFrame([], self.schema).columns
        size = total = self._write(self.newest(rows.select(columns)).select(columns), number)
        if not size:
            return
        joined = [number]
        for row in live:
            if row["rows"] > GROWTH * total:
                break
            joined.append(row["part"])
            replaces, total = row["replaces"], total + row["rows"]
        if len(joined) > 1:
            number += 1
            size = self._write(self._rows(spark, joined), number)
        spark.createDataFrame([(number, replaces, size)], "part int, replaces int, rows long").coalesce(1).write.mode("append").parquet(
            f"{self.path}/merges")
