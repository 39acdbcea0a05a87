"""Ingestion of decoded workbooks: sheet cells in, typed tables out.

A decoded workbook arrives as ``sheet_cells``: one row per sheet row with its
cell texts. Header position and column names drift between files, so every
sheet version (source, modified_at, sheet) gets a small *layout* row: where
its header is and which cell position holds each field. The data rows are
then joined to their layout and read with ``get(cells, position)``, so no
Python runs per row and a large workbook is split across tasks like any
other table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import MONEY, money, month_key, quantity, sheet_timestamp
from shelfwise.operators.cleaning import z
from shelfwise.operators.ordering import positions

SHEET_KEY = ["source", "modified_at", "sheet"]
HEADER_SEARCH_ROWS = 12

# Sheet names the shops use, and words that mark each sheet's header row.
HEADER_KEYWORDS = {
    "ESTOQUE": ["PRODUTO", "EM ESTOQUE"],
    "VENDAS": ["DATA", "PRODUTO"],
    "COMPRAS": ["DATA", "CUSTO"],
}

# Header names of each field, in priority order (exact match on trimmed text).
SALES_ALIASES = {
    "ts": ["DATA"],
    "product": ["PRODUTO"],
    "unit_price": ["VALOR VENDA", "VALOR_VENDA", "VALORVENDA"],
    "line_total": ["VALOR TOTAL", "VALOR_TOTAL", "VALORTOTAL"],
    "unit_cost": ["MEDIA C. UNITARIO", "MEDIA CUSTO UNITARIO", "MEDIA CUSTO"],
    "unit_profit": ["LUCRO UNITARIO", "LUCRO_UNITARIO"],
}
SALES_QTY_NAMES = ["QTD", "QUANTIDADE", "QTY"]  # compared upper-cased
STOCK_ALIASES = {
    "on_hand": ["EM ESTOQUE", "ESTOQUE", "QTD", "QUANTIDADE"],
    "avg_unit_cost": ["Media C. UNITARIO", "MEDIA C. UNITARIO", "MEDIA CUSTO UNITARIO", "MEDIA C. UNIT"],
    "suggested_price": ["Valor Venda Sugerido", "VALOR VENDA SUGERIDO", "VALOR VENDA", "VALOR_VENDA"],
    "product": ["PRODUTO"],
}
PURCHASE_ALIASES = {"ts": ["DATA"], "product": ["PRODUTO"]}
PURCHASE_QTY_PART = ["QUANT"]            # name contains, any case
PURCHASE_COST_PARTS = ["CUSTO", "UNIT"]  # name contains, any case

BLANK_NAMES = ["", "nan", "none"]  # header texts that mean "no name" (any case)


# ----------------------------------------------------------------- headers


def _line(cells: Column) -> Column:
    return F.upper(F.array_join(cells, " ", "nan"))


def _matches_keyword(sheet: Column, line: Column) -> Column:
    cond = F.lit(False)
    for name, words in HEADER_KEYWORDS.items():
        hit = reduce(lambda a, b: a | b, [line.contains(w) for w in words])
        cond = cond | ((sheet == name) & hit)
    return cond


def sheet_headers(cells: DataFrame) -> DataFrame:
    """Header row, trimmed header cells and data row count of each known sheet version.

    Only sheets named exactly ESTOQUE, VENDAS or COMPRAS are considered.
    The header is the first of the first twelve rows whose upper-cased,
    space-joined text contains a keyword of its sheet (substrings count).
    """
    known = cells.where(F.col("sheet").isin(list(HEADER_KEYWORDS)))
    searched = F.col("row_id") < HEADER_SEARCH_ROWS
    is_header = _matches_keyword(F.col("sheet"), _line(F.col("cells")))
    # Only the searched rows are looked at one by one; the others, nearly all, are just counted.
    top = known.where(searched).groupBy(*SHEET_KEY).agg(
        F.min(F.when(is_header, F.struct("row_id", "cells"))).alias("_h"), F.collect_list("row_id").alias("_top"))
    below = known.groupBy(*SHEET_KEY).agg(F.count(F.when(~searched, 1)).alias("_below"))
    header_row = F.col("_h.row_id")
    data_rows = F.col("_below") + F.size(F.filter("_top", lambda row: row > header_row))
    return below.join(top, SHEET_KEY, "left").select(
        *SHEET_KEY, header_row.alias("header_row"), F.transform("_h.cells", lambda c: F.trim(c)).alias("header"),
        F.when(header_row.isNotNull(), data_rows).otherwise(0).cast("bigint").alias("data_rows"))


def _blank_name(name: Column) -> Column:
    return name.isNull() | F.lower(name).isin(BLANK_NAMES) | name.startswith("Unnamed")


def dropped_columns(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Cell positions ingestion drops: blank header name, or empty in every data row.

    Positions past the header's end that hold a value in some data row have
    no name and are dropped as blank.
    """
    with_header = headers.where(F.col("header_row").isNotNull())
    # Rows of a sheet are mostly filled alike. The last row of each kind tells if the kind occurs below the header.
    kinds = (cells.groupBy(*SHEET_KEY, F.transform("cells", lambda c: c.isNotNull()).alias("_kind"))
             .agg(F.max("row_id").alias("_last")))
    data = kinds.join(with_header.select(*SHEET_KEY, "header_row"), SHEET_KEY).where(
        F.col("_last") > F.col("header_row"))
    filled = (data.select(*SHEET_KEY, F.posexplode("_kind").alias("position", "value"))
              .where("value")
              .select(*SHEET_KEY, "position").distinct()
              .withColumn("_filled", F.lit(True)))
    named = with_header.select(*SHEET_KEY, F.posexplode("header").alias("position", "name"))
    named = named.join(filled, SHEET_KEY + ["position"], "left")
    in_header = named.select(
        *SHEET_KEY, F.col("position").cast("int").alias("position"), "name",
        F.when(_blank_name(F.col("name")), "blank_name")
        .when(F.col("_filled").isNull(), "empty").alias("reason"))
    beyond = (filled.join(with_header.select(*SHEET_KEY, F.size("header").alias("_width")), SHEET_KEY)
              .where(F.col("position") >= F.col("_width"))
              .select(*SHEET_KEY, F.col("position").cast("int").alias("position"),
                      F.lit(None).cast("string").alias("name"), F.lit("blank_name").alias("reason")))
    return in_header.where(F.col("reason").isNotNull()).unionByName(beyond)


# ----------------------------------------------------------------- layouts


def _kept_names(headers: DataFrame, dropped: DataFrame) -> DataFrame:
    """Header names with dropped positions replaced by null, per sheet version."""
    gone = dropped.groupBy(*SHEET_KEY).agg(F.collect_set("position").alias("_gone"))
    joined = headers.where(F.col("header_row").isNotNull()).join(gone, SHEET_KEY, "left")
    kept = F.transform("header", lambda name, i: F.when(
        ~F.coalesce(F.array_contains(F.col("_gone"), i), F.lit(False)), name))
    return joined.select(*SHEET_KEY, "header_row", kept.alias("kept"))


def _position_of(names: list[str]) -> Column:
    """0-based position of the first alias present (priority order), else null."""
    hits = [F.when(F.array_position("kept", n) > 0, F.array_position("kept", n) - 1) for n in names]
    return F.coalesce(*hits).cast("int")


def _leftmost(test) -> Column:
    """0-based position of the leftmost kept name passing ``test``, else null."""
    flags = F.transform("kept", lambda n: F.coalesce(test(n), F.lit(False)))
    pos = F.array_position(flags, True)
    return F.when(pos > 0, pos - 1).cast("int")


def _cell(pos: str) -> Column:
    return F.when(F.col(pos).isNotNull(), F.get(F.col("cells"), F.col(pos)))


def latest_versions(cells: DataFrame) -> DataFrame:
    """The newest (source, modified_at) of each source; older uploads are superseded."""
    return cells.groupBy("source").agg(F.max("modified_at").alias("modified_at"))


def _sheet_rows(cells: DataFrame, sheet: str, layouts: DataFrame) -> DataFrame:
    # Layouts are few, so they are reduced to the latest uploads; the rows meet them in the only join.
    latest = layouts.join(latest_versions(cells), ["source", "modified_at"], "left_semi")
    return cells.where(F.col("sheet") == sheet).join(latest, SHEET_KEY).where(F.col("row_id") > F.col("header_row"))


def sales_table(cells: DataFrame, headers: DataFrame, dropped: DataFrame) -> DataFrame:
    """Typed sales lines from the VENDAS sheet of each source's latest upload."""
    kept = _kept_names(headers.where(F.col("sheet") == "VENDAS"), dropped)
    layout = kept.select(
        *SHEET_KEY, "header_row",
        *[_position_of(names).alias(f"_{field}") for field, names in SALES_ALIASES.items()],
        _leftmost(lambda n: F.upper(n).isin(SALES_QTY_NAMES)).alias("_qty"))
    rows = _sheet_rows(cells, "VENDAS", layout)
    qty = F.coalesce(quantity(_cell("_qty")), F.lit(0))
    price = money(_cell("_unit_price"))
    cost = money(_cell("_unit_cost"))
    total = F.when(F.col("_line_total").isNotNull(), money(_cell("_line_total"))).otherwise(
        (z(price) * qty).try_cast(MONEY))
    profit = (F.when(F.col("_unit_profit").isNotNull(), money(_cell("_unit_profit")))
              .when(F.col("_unit_price").isNotNull() & F.col("_unit_cost").isNotNull(),
                    (z(price) - z(cost)).try_cast(MONEY)))
    typed = rows.select(
        "source", "row_id", sheet_timestamp(_cell("_ts")).alias("ts"),
        _cell("_product").alias("product"), qty.alias("qty"), price.alias("unit_price"),
        total.alias("line_total"), cost.alias("unit_cost"), profit.alias("unit_profit"))
    return typed.select("source", "row_id", "ts", month_key("ts").alias("month_key"), "product",
                        "qty", "unit_price", "line_total", "unit_cost", "unit_profit")


def _stock_layout(headers: DataFrame, dropped: DataFrame) -> DataFrame:
    """Field positions of each ESTOQUE sheet, with its kept header names.

    Without a PRODUTO column, the leftmost column not taken by another field
    holds the product name.
    """
    kept = _kept_names(headers.where(F.col("sheet") == "ESTOQUE"), dropped)
    fields = kept.select(
        *SHEET_KEY, "header_row", "kept",
        *[_position_of(names).alias(f"_{field}") for field, names in STOCK_ALIASES.items()])
    taken = F.array_compact(F.array("_on_hand", "_avg_unit_cost", "_suggested_price"))
    free = F.filter(F.sequence(F.lit(0), F.size("kept") - 1),
                    lambda i: F.get(F.col("kept"), i).isNotNull() & ~F.array_contains(taken, i))
    return fields.withColumn("_product", F.coalesce("_product", F.when(F.size(free) > 0, F.get(free, 0))))


def stock_table(cells: DataFrame, headers: DataFrame, dropped: DataFrame) -> DataFrame:
    """Typed stock rows from the ESTOQUE sheet of each source's latest upload."""
    rows = _sheet_rows(cells, "ESTOQUE", _stock_layout(headers, dropped))
    zero = F.lit(0).cast(MONEY)
    return rows.select(
        "source", "row_id", _cell("_product").alias("product"),
        F.coalesce(quantity(_cell("_on_hand")), F.lit(0)).alias("on_hand"),
        F.coalesce(money(_cell("_avg_unit_cost")), zero).alias("avg_unit_cost"),
        F.coalesce(money(_cell("_suggested_price")), zero).alias("suggested_price"))


def stock_listing(cells: DataFrame, headers: DataFrame, dropped: DataFrame, largest_first: bool = False) -> DataFrame:
    """The ESTOQUE sheet of each source's latest upload by product name, without empty columns.

    With ``largest_first`` the rows with the most units on hand come first. ``names`` holds the sheet's own column names and ``values`` the row's texts
    below them; rows are numbered from 1, those without a product last.
    """
    rows = _sheet_rows(cells, "ESTOQUE", _stock_layout(headers, dropped))
    shown = F.filter(F.sequence(F.lit(0), F.size("kept") - 1), lambda i: F.get(F.col("kept"), i).isNotNull())
    listed = rows.select("source", "row_id", _cell("_product").alias("product"), F.array_compact("kept").alias("names"), F.coalesce(quantity(_cell("_on_hand")), F.lit(0)).alias("_units"),
                         F.transform(shown, lambda i: F.get(F.col("cells"), i)).alias("values"))
    order = [F.desc("_units")] if largest_first else []
    return positions(listed, ["source"], [*order, F.asc_nulls_last("product"), F.asc("row_id")]).select(
        "source", "position", "row_id", "product", "names", "values")


def purchases_table(cells: DataFrame, headers: DataFrame, dropped: DataFrame) -> DataFrame:
    """Typed purchase lines from the COMPRAS sheet of each source's latest upload.

    Quantity is the leftmost column whose name contains QUANT; unit cost the
    leftmost containing CUSTO or UNIT (so a total column left of the unit
    cost is taken, as the sheets have it). Line cost is recomputed.
    """
    kept = _kept_names(headers.where(F.col("sheet") == "COMPRAS"), dropped)

    def contains_any(parts: list[str]):
        return lambda n: reduce(lambda a, b: a | b, [F.upper(n).contains(p) for p in parts])

    layout = kept.select(
        *SHEET_KEY, "header_row",
        *[_position_of(names).alias(f"_{field}") for field, names in PURCHASE_ALIASES.items()],
        _leftmost(contains_any(PURCHASE_QTY_PART)).alias("_qty"),
        _leftmost(contains_any(PURCHASE_COST_PARTS)).alias("_unit_cost"))
    rows = _sheet_rows(cells, "COMPRAS", layout)
    typed = rows.select(
        "source", "row_id", sheet_timestamp(_cell("_ts")).alias("ts"),
        _cell("_product").alias("product"),
        F.coalesce(quantity(_cell("_qty")), F.lit(0)).alias("qty"),
        F.coalesce(money(_cell("_unit_cost")), F.lit(0).cast(MONEY)).alias("unit_cost"))
    return typed.select(
        "source", "row_id", "ts", month_key("ts").alias("month_key"), "product", "qty", "unit_cost",
        (F.col("qty") * F.col("unit_cost")).cast("decimal(38,6)").alias("line_cost"))


def ingest_log(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """One log row per sheet version: loaded, superseded, ignored or headerless."""
    versions = cells.select(*SHEET_KEY).distinct()
    latest = latest_versions(cells).withColumnRenamed("modified_at", "_latest")
    joined = (versions.join(latest, "source")
              .join(headers.select(*SHEET_KEY, "header_row", "data_rows"), SHEET_KEY, "left"))
    status = (F.when(F.col("modified_at") < F.col("_latest"), "superseded")
              .when(~F.col("sheet").isin(list(HEADER_KEYWORDS)), "ignored_sheet")
              .when(F.col("header_row").isNull(), "no_header")
              .otherwise("loaded"))
    return joined.select(
        *SHEET_KEY, status.alias("status"),
        F.when(status == "loaded", F.col("data_rows")).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_loaded"))
