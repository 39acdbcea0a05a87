"""The searchable product catalog: one card per stock row.

Each card carries units sold, last purchase, sales recency, badges and a
highlight. Sales and purchases are reduced to one row per (export, product)
and joined to the stock rows; the stale and best-seller lists are computed
once per export, before any search or filter, and joined as flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import whole_days
from shelfwise.operators.cleaning import Store
from shelfwise.operators.inventory import NEVER_ACTIVE_DAYS, stale_order
from shelfwise.operators.measures import known_products, zsum
from shelfwise.operators.ordering import positions, top_k
from shelfwise.operators.rankings import best_sellers

LOW_STOCK_AT_MOST = 3
FAST_MOVING_UNITS = 15
HIGH_STOCK_AT_LEAST = 20
NO_NAME = "—"  # shown as initials when a product has no name

CATALOG_COLUMNS = ["source", "row_id", "product", "initials", "on_hand", "units_sold",
                   "suggested_price", "avg_unit_cost", "last_purchase", "days_since_sale",
                   "recency", "badges", "highlight"]


def initials(product: Column) -> Column:
    """Upper-cased first letters of the first two words, or a dash."""
    words = F.slice(F.regexp_extract_all(product, F.lit(r"(?U)(\S+)"), 1), 1, 2)
    letters = F.array_join(F.transform(words, lambda w: F.upper(F.substring(w, 1, 1))), "")
    return F.coalesce(F.when(letters != "", letters), F.lit(NO_NAME))


def recency_band(days: Column) -> Column:
    """``critical`` (60+ days since the last sale), ``warning`` (30+), ``watch`` (7+), ``fresh``."""
    return (F.when(days >= 60, "critical").when(days >= 30, "warning")
            .when(days >= 7, "watch").when(days.isNotNull(), "fresh"))


def with_activity(store: Store) -> DataFrame:
    """Stock rows with their product's sales and purchase summary."""
    sold = known_products(store.sales).groupBy("source", "product").agg(
        zsum("qty", "bigint").alias("_units"),
        F.max("ts").alias("last_sale"),
        F.lit(True).alias("_has_sale"),
    )
    bought = known_products(store.purchases).groupBy("source", "product").agg(
        F.max("ts").alias("last_purchase"),
        F.lit(True).alias("_has_purchase"),
    )
    return (store.stock.join(sold, ["source", "product"], "left")
            .join(bought, ["source", "product"], "left")
            .withColumn("units_sold", F.coalesce("_units", F.lit(0).cast("bigint")))
            .withColumn("_has_sale", F.coalesce("_has_sale", F.lit(False)))
            .withColumn("_has_purchase", F.coalesce("_has_purchase", F.lit(False))))


def _flag(df: DataFrame, listed: DataFrame, name: str) -> DataFrame:
    """Mark rows whose (source, product) is in ``listed`` (a few rows per export)."""
    marks = (listed.where(F.col("product").isNotNull()).select("source", "product").distinct()
             .withColumn(name, F.lit(True)))
    return (df.join(marks, ["source", "product"], "left")
            .withColumn(name, F.coalesce(name, F.lit(False))))


def product_catalog(store: Store, stale_k: int = 10, best_k: int = 5) -> DataFrame:
    """One catalog card per stock row of each export, as of the export's time."""
    active = with_activity(store)
    idle = F.coalesce(whole_days("last_sale", "exported_at"),
                      whole_days("last_purchase", "exported_at"),
                      F.lit(NEVER_ACTIVE_DAYS).cast("bigint"))
    stale = top_k(active.where(F.col("on_hand") > 0).withColumn("idle_days", idle),
                  ["source"], stale_order(), stale_k)
    best = best_sellers(store.sales, best_k)
    flagged = _flag(_flag(active, stale, "_stale"), best, "_best")

    named = F.col("product").isNotNull()
    days = F.when((F.col("on_hand") > 0) & F.col("last_sale").isNotNull(),
                  whole_days("last_sale", "exported_at"))
    never_sold = (named & (F.col("units_sold") == 0) & F.col("_has_purchase")
                  & ~F.col("_has_sale"))
    badges = F.array_compact(F.array(
        F.when(F.col("on_hand") <= LOW_STOCK_AT_MOST, F.lit("low_stock")),
        F.when(F.col("units_sold") >= FAST_MOVING_UNITS, F.lit("fast_moving")),
        F.when(never_sold, F.lit("never_sold")),
        F.when(F.col("_stale"), F.lit("stale")),
        F.when(F.col("_best"), F.lit("best_seller")),
    ))
    highlight = F.when(F.col("_stale"), "stale").when(F.col("_best"), "best_seller")
    return flagged.select(
        "source", "row_id", "product",
        initials(F.col("product")).alias("initials"),
        "on_hand", "units_sold", "suggested_price", "avg_unit_cost", "last_purchase",
        days.alias("days_since_sale"),
        recency_band(days).alias("recency"),
        badges.alias("badges"),
        highlight.alias("highlight"),
        F.col("_has_sale"), F.col("_has_purchase"),
    )


def catalog_cards(catalog: DataFrame) -> DataFrame:
    """The public card columns of :func:`product_catalog`."""
    return catalog.select(*CATALOG_COLUMNS)


def search_products(catalog: DataFrame, term: str | None, regex: bool = True) -> DataFrame:
    """Cards whose name matches ``term`` anywhere, ignoring case for all letters.

    ``term`` is a Java regular expression used untrimmed unless ``regex`` is
    false; a blank term keeps every card; null names never match.
    """
    if term is None or term.strip() == "":
        return catalog
    pattern = term if regex else "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return catalog.where(F.col("product").rlike("(?iu)" + pattern))


def low_stock_selling(catalog: DataFrame) -> DataFrame:
    """Nearly out of stock (3 or fewer, zero and negative included) but still selling."""
    return catalog.where((F.col("on_hand") <= LOW_STOCK_AT_MOST) & (F.col("units_sold") > 0))


def overstock_unsold(catalog: DataFrame) -> DataFrame:
    """Twenty or more in stock and no net units sold (returns cancelling sales count)."""
    return catalog.where((F.col("on_hand") >= HIGH_STOCK_AT_LEAST) & (F.col("units_sold") == 0))


def page_summary(stock: DataFrame, page: int, size: int) -> DataFrame:
    """Per export: result count, page count and the requested page clamped to range."""
    counts = stock.groupBy("source").agg(F.count(F.lit(1)).alias("results"))
    pages = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("results") / F.lit(size)).cast("bigint"))
    return counts.select(
        "source", "results", pages.alias("pages"),
        F.least(F.greatest(F.lit(page), F.lit(1)).cast("bigint"), pages).alias("page"))


def catalog_page(catalog: DataFrame, stock: DataFrame, page: int = 2, size: int = 12) -> DataFrame:
    """One page of each export's catalog sorted by name, clamped to the last page.

    Only the first ``page * size`` cards per export are ranked (a group
    limit applied before the shuffle), never a whole export. ``stock`` holds
    the rows that the cards stand for, which are quicker to count.
    """
    order = [F.asc_nulls_last("product"), F.asc("row_id")]
    head = top_k(catalog, ["source"], order, page * size, rank_col="position")
    summary = page_summary(stock, page, size).select("source", F.col("page").cast("int").alias("page"))
    shown = head.join(summary, "source")
    first = (F.col("page") - 1) * size + 1
    return shown.where((F.col("position") >= first) & (F.col("position") < first + size)).select(
        "source", "page", F.col("position").cast("bigint").alias("position"), "row_id", "product",
        "on_hand", "units_sold", "suggested_price", "badges", "highlight")


ORDERS = {
    "name_asc": F.asc_nulls_last, "name_desc": F.desc_nulls_last, "price_asc": F.asc_nulls_last, "price_desc": F.desc_nulls_last,
    "units_desc": F.desc_nulls_last, "on_hand_desc": F.desc_nulls_last, "purchase_desc": F.desc_nulls_last, "purchase_asc": F.asc_nulls_last}
_SORTED_BY = {"name": "product", "price": "suggested_price", "units": "units_sold", "on_hand": "on_hand", "purchase": "last_purchase"}


def browse(catalog: DataFrame, order: str = "name_asc", term: str | None = None, filters: Sequence[str] = (),
           page: int | None = None, size: int = 12) -> DataFrame:
    """Each export's cards that match ``term`` and all ``filters``, in one of the ``ORDERS``.

    Filters are ``low`` (3 or fewer in stock), ``high`` (20 or more), ``sold``
    and ``unsold``. Adds ``position`` and ``page``; all pages are returned
    unless one is asked for; past the last page, that is the last one. Nulls
    come last; ties go by name, then row.
    """
    tests = {"low": F.col("on_hand") <= LOW_STOCK_AT_MOST, "high": F.col("on_hand") >= HIGH_STOCK_AT_LEAST,
             "sold": F.col("units_sold") > 0, "unsold": F.col("units_sold") == 0}
    cards = search_products(catalog, term)
    for name in filters:
        cards = cards.where(tests[name])
    by = [ORDERS[order](_SORTED_BY[order.rpartition("_")[0]]), F.asc_nulls_last("product"), F.asc("row_id")]
    placed = positions(cards, ["source"], by).withColumn("page", F.ceil(F.col("position") / size).cast("bigint"))
    if page is None:
        return placed
    last = F.max("page").over(Window.partitionBy("source"))
    return placed.withColumn("_last", last).where(F.col("page") == F.least(F.lit(max(page, 1)), F.col("_last"))).drop("_last")


def catalog_by_last_purchase(store: Store) -> DataFrame:
    """Every stock row ordered by last purchase, oldest first, never-bought last."""
    bought = known_products(store.purchases).groupBy("source", "product").agg(
        F.max("ts").alias("last_purchase"))
    rows = store.stock.join(bought, ["source", "product"], "left").select(
        "source", "row_id", "product", "on_hand", "last_purchase")
    order = [F.asc_nulls_last("last_purchase"), F.asc_nulls_last("product"), F.asc("row_id")]
    return positions(rows, ["source"], order).select(
        "source", "position", "row_id", "product", "on_hand", "last_purchase")


def bought_never_sold(store: Store) -> DataFrame:
    """Stock rows whose product was bought at least once and never appears in sales."""
    named = store.stock.where(F.col("product").isNotNull())
    bought = store.purchases.select("source", "product")
    sold = store.sales.select("source", "product")
    return (named.join(bought, ["source", "product"], "left_semi")
            .join(sold, ["source", "product"], "left_anti")
            .select("source", "row_id", "product", "on_hand"))


def sale_recency_bands(catalog: DataFrame) -> DataFrame:
    """Per export and recency band: how many in-stock cards and their units."""
    return (catalog.where(F.col("recency").isNotNull())
            .groupBy("source", "recency")
            .agg(F.count(F.lit(1)).alias("rows"), zsum("on_hand", "bigint").alias("units")))


def stock_filter_counts(catalog: DataFrame) -> DataFrame:
    """Counts of low-stock, high-stock, unsold and never-active in-stock cards per export."""
    idle = (F.col("on_hand") > 0) & ~F.col("_has_sale") & ~F.col("_has_purchase")
    return catalog.groupBy("source").agg(
        F.count(F.when(F.col("on_hand") <= LOW_STOCK_AT_MOST, 1)).alias("low_stock"),
        F.count(F.when(F.col("on_hand") >= HIGH_STOCK_AT_LEAST, 1)).alias("high_stock"),
        F.count(F.when(F.col("units_sold") == 0, 1)).alias("unsold"),
        F.count(F.when(idle, 1)).alias("idle_9999"),
    )
