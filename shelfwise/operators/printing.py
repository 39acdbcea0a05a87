"""The dashboard's reports as lines of Brazilian display text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.formatting import brl, day_first_date
from shelfwise.operators import inventory, kpis, rankings, sales
from shelfwise.operators.cleaning import Store
from shelfwise.operators.ordering import positions


def _lines(report: DataFrame, section: str, position: str, cells: list[Column | str]) -> DataFrame:
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cells]
    return report.select("source", F.lit(section).alias("section"), F.col(position).cast("bigint").alias("position"), F.array(*texts).alias("cells"))


def printed_dashboard(store: Store) -> DataFrame:
    """Every line that the dashboard prints for an export: ``source, section, position, cells``.

    Sections are ``figures`` (headline figures), ``weeks`` (weekly revenue),
    ``sales`` (the ledger), ``best`` (best sellers), ``stale`` (stale stock)
    and ``stock`` (the stock report). ``position`` numbers the lines of a
    section in report order. Money is written as in ``R$ 1.299,90``, headline
    figures and stock values in whole reais; dates day first, a missing one as
    a dash. ``store.sales`` must carry the free-text columns of the ledger.
    """
    figures = kpis.kpi_summary_formatted(kpis.kpi_summary(store))
    weeks = positions(sales.weekly_revenue(store.sales), ["source"], [F.asc_nulls_last("year"), F.asc_nulls_last("week")])
    whole = lambda c: brl(c, cents=False)
    parts = [
        _lines(figures.withColumn("position", F.lit(1)), "figures", "position", [c for c in figures.columns if c != "source"]),
        _lines(weeks, "weeks", "position", ["label", brl("revenue")]),
        _lines(sales.sales_ledger(store.sales), "sales", "position", [
            day_first_date("ts"), "product", "qty", brl("unit_price"), brl("line_total"), brl("unit_cost"), brl("unit_profit"),
            "makeup", "profit_pct", "status", "customer", "note", brl("line_margin")]),
        _lines(rankings.best_sellers(store.sales), "best", "rank", ["product", "units"]),
        _lines(inventory.stale_stock_report(inventory.stale_stock(store)), "stale", "rank", ["product", "on_hand", "last_sale", "last_purchase", "idle_days"]),
        _lines(inventory.stock_report(store.stock), "stock", "position", [
            "product", "on_hand", brl("avg_unit_cost"), brl("suggested_price"), whole("value_at_cost"), whole("value_at_price")])]
    return reduce(DataFrame.unionByName, parts)
