"""Find when the weekly demand for a product moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.names import by_normal_name

LEAST_WEEKS = 4
PENALTY = 3.0
SAME = 1e-6
SERIES_AT_ONCE = 256


def _monday(c: str) -> F.Column:
    return F.date_trunc("week", F.col(c)).cast("date")


def demand_shifts(merged: DataFrame, latest: DataFrame) -> DataFrame:
    """Stretches of weeks over which a shop sold a product at one level, in sales lines a week.

    A product's series runs from the week of its first line to that of the
    shop's newest export. It is cut where two levels explain the counts so
    much better than one that it outweighs a penalty for each stretch; see
    :func:`split_series`. ``latest`` is ``latest_export_per_shop``.
    """
    last = latest.select("shop", _monday("exported_at").alias("last_week"))
    lines = by_normal_name(merged.where("qty > 0 AND ts IS NOT NULL")).join(last, "shop").withColumn("week", _monday("ts"))
    weeks = lines.where("week <= last_week").groupBy("shop", "product", "last_week", "week").agg(F.count("*").alias("lines"))
    # A series has a number for each week at most, so it fits in a row.
    back = (F.date_diff("last_week", "week") / 7).cast("int")
    series = weeks.groupBy("shop", "product", "last_week").agg(F.collect_list(F.struct(back.alias("back"), "lines")).alias("counts"))
    return series.mapInPandas(_split, "shop string, product string, from_week date, weeks bigint, lines bigint, level double")


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch.assign(n=[1 + max(c["back"] for c in counts) for counts in batch["counts"]]).sort_values("n", ignore_index=True)
        for start in range(0, len(batch), SERIES_AT_ONCE):
            part = batch.iloc[start:start + SERIES_AT_ONCE]
            series = []
            for n, counts in zip(part["n"], part["counts"]):
                series.append(np.zeros(n, np.int64))
                for c in counts:
                    series[-1][n - 1 - c["back"]] = c["lines"]
            found = []
            for shop, product, last, lines, sizes in zip(part["shop"], part["product"], part["last_week"], series, split_series(series)):
                ends = np.cumsum(sizes)
                for size, end in zip(sizes, ends):
                    total = int(lines[end - size:end].sum())
                    first = last - pd.Timedelta(days=7 * int(len(lines) - 1 - (end - size)))
                    found.append((shop, product, first, size, total, total / size))
            yield pd.DataFrame(found, columns=["shop", "product", "from_week", "weeks", "lines", "level"])


def split_series(series: list[np.ndarray]) -> list[list[int]]:
    """The sizes of the segments into which each series of counts is best split.

    A segment of m weeks with k lines costs 3 * ln(n) - 2 * k * ln(k / m) in a
    series of n weeks, and has ``LEAST_WEEKS`` at least, unless the series is
    shorter. Totals closer than ``SAME`` are equal; then fewer segments win,
    then the longer first segment, then the longer second, and so on.

    The best split of the last r weeks is found for r = 1, 2, ... from those of
    fewer weeks, for all series at once, which are aligned at their end.
    """
    sizes = np.asarray([len(s) for s in series])
    most = int(sizes.max())
    # total[:, r] is the number of lines in the last r weeks.
    total = np.zeros((len(series), most + 1))
    for row, own in zip(total, series):
        row[1:len(own) + 1] = np.cumsum(own[::-1])
        row[len(own) + 1:] = row[len(own)]
    penalty = PENALTY * np.log(sizes)[:, None]
    cost, parts = np.full((len(series), most + 1), np.inf), np.zeros((len(series), most + 1), np.int64)
    first = np.zeros((len(series), most + 1), np.int64)
    cost[:, 0] = 0
    for r in range(1, most + 1):
        size = np.arange(min(r, LEAST_WEEKS), r + 1)
        lines = total[:, r:r + 1] - total[:, r - size]
        paid = penalty - 2 * lines * np.log(np.where(lines > 0, lines, 1) / np.where(lines > 0, size, 1)) + cost[:, r - size]
        # The last weeks can be a segment of their own only if they are many enough, or all there are.
        paid[:, -1] = np.where((r >= LEAST_WEEKS) | (sizes == r), paid[:, -1], np.inf)
        equal = paid <= paid.min(axis=1, keepdims=True) + SAME
        pick = np.where(equal, (parts[:, r - size] + 1) * (most + 1) - size, np.iinfo(np.int64).max).argmin(axis=1)
        at = np.arange(len(series))
        cost[:, r], parts[:, r], first[:, r] = paid[at, pick], parts[at, r - size[pick]] + 1, size[pick]
    out = []
    for row, left in zip(first.tolist(), sizes.tolist()):
        out.append([])
        while left:
            out[-1].append(row[left])
            left -= row[left]
    return out
