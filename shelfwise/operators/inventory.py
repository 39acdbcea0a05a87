"""Stock reports: idle days, stale stock, stock value and largest holdings.

"As of" is the export's own time (``exported_at``), so an old export is
read as it stood when it was taken. Products match by exact text inside the
same export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.formatting import day_first_date
from shelfwise.functions.parsing import whole_days
from shelfwise.operators.cleaning import Store
from shelfwise.operators.measures import product_purchases, product_units
from shelfwise.operators.ordering import positions, top_k

NEVER_ACTIVE_DAYS = 9999


def with_last_activity(store: Store) -> DataFrame:
    """Every stock row with its product's last sale and last purchase.

    Sales and purchases are reduced to one row per (source, product) before
    the join, so a popular product cannot skew it.
    """
    sold = product_units(store.sales).select("source", "product", "last_sale")
    bought = product_purchases(store.purchases)
    return (store.stock.join(sold, ["source", "product"], "left")
            .join(bought, ["source", "product"], "left"))


def idle_days() -> F.Column:
    """Whole days since the last sale, else since the last purchase, else 9999.

    A later purchase does not reset the count; dates after the export give
    negative days.
    """
    return F.coalesce(
        whole_days("last_sale", "exported_at"),
        whole_days("last_purchase", "exported_at"),
        F.lit(NEVER_ACTIVE_DAYS).cast("bigint"),
    )


def product_idle_days(store: Store) -> DataFrame:
    """Last sale, last purchase and idle days of every stock row."""
    return with_last_activity(store).select(
        "source", "row_id", "product", "on_hand", "last_sale", "last_purchase",
        idle_days().alias("idle_days"),
    )


def stale_order() -> list[F.Column]:
    """Longest idle first, then product in code-point order (nulls last), then row."""
    return [F.desc("idle_days"), F.asc_nulls_last("product"), F.asc("row_id")]


def stale_stock(store: Store, k: int = 10) -> DataFrame:
    """The ``k`` in-stock rows of each export idle the longest.

    Stale is a rank, not an age threshold: with ``k`` or fewer rows in stock,
    all of them are listed.
    """
    idle = product_idle_days(store).where(F.col("on_hand") > 0)
    return top_k(idle, ["source"], stale_order(), k).select(
        "source", "rank", "row_id", "product", "on_hand", "last_sale", "last_purchase", "idle_days")


def stale_stock_report(stale: DataFrame) -> DataFrame:
    """Stale stock as display text: dates day-first, missing dates as a dash."""
    return stale.select(
        "source", "rank", "product", "on_hand",
        day_first_date("last_sale").alias("last_sale"),
        day_first_date("last_purchase").alias("last_purchase"),
        "idle_days",
    )


def top_stock(stock: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stock rows of each export with the most units, ungrouped."""
    order = [F.desc("on_hand"), F.asc_nulls_last("product"), F.asc("row_id")]
    return top_k(stock, ["source"], order, k).select(
        "source", "rank", "row_id", "product", "on_hand", "avg_unit_cost", "suggested_price")


def stock_report(stock: DataFrame) -> DataFrame:
    """Every stock row with its value at cost and at suggested price, largest first."""
    valued = stock.select(
        "source", "row_id", "product", "on_hand", "avg_unit_cost", "suggested_price",
        (F.col("avg_unit_cost") * F.col("on_hand")).cast("decimal(38,6)").alias("value_at_cost"),
        (F.col("suggested_price") * F.col("on_hand")).cast("decimal(38,6)").alias("value_at_price"),
    )
    order = [F.desc("on_hand"), F.asc_nulls_last("product"), F.asc("row_id")]
    return positions(valued, ["source"], order).select(
        "source", "row_id", "position", "product", "on_hand", "avg_unit_cost", "suggested_price",
        "value_at_cost", "value_at_price")


def duplicate_stock_products(stock: DataFrame) -> DataFrame:
    """Products listed more than once in the same stock snapshot."""
    rows = stock.where(F.col("product").isNotNull())
    grouped = rows.groupBy("source", "product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list(F.struct("row_id", "on_hand"))).alias("_pairs"),
    ).where(F.col("rows") >= 2)
    return grouped.select(
        "source", "product", "rows",
        F.col("_pairs.row_id").alias("row_ids"),
        F.col("_pairs.on_hand").alias("on_hand_values"),
    )
