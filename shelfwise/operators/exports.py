"""Exports over time: the latest export per shop, merged tables and changes.

A shop exports its workbook again and again; each export is a full copy of
its sheets. Sales rows keep their ``row_id`` in later exports, so the shop's
history is the union of its exports with later exports winning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import SALES_INPUT, sales_column_presence, typed_sales
from shelfwise.operators.ordering import top_k


def exports_of(*tables: DataFrame) -> DataFrame:
    """Distinct (shop, source, exported_at) over any number of raw or typed tables."""
    parts = [t.select("shop", "source", "exported_at").distinct() for t in tables]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def latest_export_per_shop(*tables: DataFrame) -> DataFrame:
    """Each shop's newest export (greatest time, ties to the greatest path).

    ``exports`` counts the shop's distinct exports over all given tables.
    """
    exports = exports_of(*tables)
    return exports.groupBy("shop").agg(
        F.max(F.struct("exported_at", "source")).alias("_latest"),
        F.count(F.lit(1)).alias("exports"),
    ).select("shop", F.col("_latest.source").alias("latest_source"),
             F.col("_latest.exported_at").alias("exported_at"), "exports")


def latest_lines(lines: DataFrame, *tables: DataFrame) -> DataFrame:
    """Raw or typed ``lines`` that belong to their shop's latest export.

    The latest export is chosen over ``tables`` (default: ``lines`` itself).
    One row per shop, so the semi join broadcasts when it is small.
    """
    latest = latest_export_per_shop(*(tables or (lines,))).select(
        F.col("latest_source").alias("source"))
    return lines.join(latest, "source", "left_semi")


def newest_sale_rows(raw_sales: DataFrame) -> DataFrame:
    """One raw row per (shop, row_id): the one from the newest export holding it.

    Rows are dealt out before they are sorted. A file's part holds far more rows than
    a task can sort in memory, and few of them share a key that could be reduced there.
    """
    return top_k(raw_sales.repartition("shop", "row_id"), ["shop", "row_id"], [F.desc("exported_at"), F.desc("source")], 1).drop("rank")


def newest_stock_rows(raw_stock: DataFrame) -> DataFrame:
    """One raw row per (shop, product): the last one in the newest export holding it."""
    return top_k(raw_stock, ["shop", "product"], [F.desc("exported_at"), F.desc("source"), F.desc("row_id")], 1).drop("rank")


MERGED_SALES_COLUMNS = ["shop", "row_id", "source", "exported_at", "ts", "month_key", "product", "qty",
                        "unit_price", "line_total", "unit_cost", "unit_profit"]


def current_sales_merge(raw_sales: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One typed line per (shop, row_id): the one from the newest export holding it.

    Lines missing from later exports stay. The newest raw row is chosen first,
    so superseded copies are never parsed. ``extra`` carries more raw columns
    along (for example the customer).
    """
    extra = extra or []
    newest = newest_sale_rows(raw_sales.select(*SALES_INPUT, *extra))
    return typed_sales(newest, sales_column_presence(raw_sales), extra).select(*MERGED_SALES_COLUMNS, *extra)


def with_latest_flag(merged_stock: DataFrame, latest: DataFrame) -> DataFrame:
    """Mark merged stock rows that are in their shop's latest export.

    ``latest`` is the result of :func:`latest_export_per_shop`.
    """
    return merged_stock.join(latest.select("shop", "latest_source"), "shop", "left").select(
        "shop", "product", "source", "row_id", "exported_at", "on_hand", "avg_unit_cost",
        "suggested_price",
        F.coalesce(F.col("source") == F.col("latest_source"), F.lit(False)).alias("in_latest"))


SALE_TEXT_FIELDS = ["sold_on", "product", "qty", "unit_price", "line_total", "unit_cost",
                    "unit_profit"]


def previous_exports(raw_sales: DataFrame) -> DataFrame:
    """Each export paired with its shop's previous export by (exported_at, source).

    One row per export; the window holds the exports of one shop.
    """
    exports = raw_sales.select("shop", "source", "exported_at").distinct()
    w = Window.partitionBy("shop").orderBy("exported_at", "source")
    return exports.withColumn("previous_source", F.lag("source").over(w))


def export_changes(raw_sales: DataFrame) -> DataFrame:
    """Sheet rows added, removed or changed between each export and the previous one.

    Rows are compared by ``row_id`` on their raw text; null equals null.
    A shop's first export gives no rows.
    """
    rows = raw_sales.select("source", "row_id", *SALE_TEXT_FIELDS).distinct()
    pairs = previous_exports(raw_sales).where(F.col("previous_source").isNotNull())
    later = rows.join(pairs.select("shop", "source", "previous_source"), "source")
    earlier = rows.join(
        pairs.select("shop", F.col("source").alias("_next"), F.col("previous_source").alias("source")),
        "source",
    ).select(F.col("_next").alias("source"), "row_id", "shop",
             F.col("source").alias("_prev_source"),
             *[F.col(c).alias(f"_old_{c}") for c in SALE_TEXT_FIELDS])
    both = later.join(earlier, ["source", "row_id"], "full_outer")
    same = F.lit(True)
    for c in SALE_TEXT_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    in_later = F.col("previous_source").isNotNull()
    in_earlier = F.col("_prev_source").isNotNull()
    change = (F.when(in_later & ~in_earlier, "added")
              .when(~in_later & in_earlier, "removed")
              .when(~same, "changed"))
    return both.select(
        F.coalesce(later["shop"], earlier["shop"]).alias("shop"),
        "source",
        F.coalesce("previous_source", "_prev_source").alias("previous_source"),
        "row_id",
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def repeated_load_rows(**tables: DataFrame) -> DataFrame:
    """(table, source, row_id) keys that occur more than once in the raw tables."""
    parts = [t.groupBy("source", "row_id").agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1).select(F.lit(name).alias("table"), "source", "row_id", "copies")
             for name, t in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
