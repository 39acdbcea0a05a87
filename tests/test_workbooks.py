"""Workbook sheets with drifting, blank, repeated and missing headers, with the tables that they must give.

All sheets are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfwise.plans.ingest import ingest
from shelfwise.sources import workbooks as wb
from shelfwise.sources.tables import SHEET_CELLS_SCHEMA

OLD, NEW = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
SHEETS = {
    # A title that names a keyword is taken for the header, so its only cell names the only column.
    ("title", NEW, "ESTOQUE"): [["x"], ["LISTA DE PRODUTOS"], ["PRODUTO", "EM ESTOQUE"], ["Cabo", "3"]],
    ("plain", OLD, "VENDAS"): [["DATA", "PRODUTO"], ["2025-01-01", "replaced by the newer upload"]],
    ("plain", NEW, "VENDAS"): [
        [None, "Vendas 2025"], [],
        [" DATA ", "PRODUTO", "Qty", "VALOR_VENDA", "VALOR VENDA", "MEDIA CUSTO", "LUCRO UNITARIO", None, "PRODUTO", "Unnamed: 9", "OBS"],
        ["2025-03-04", " Cabo ", "2 un", "9", "R$ 1.299,90", "1.000,00", None, "no name", "other", "x"],
        [None, None, None, None, None, None, None],
        ["04/03/25", "Fone", "-1", None, "10", None, "4,5", None, None, None, None, "beyond the header"]],
    ("plain", NEW, "ESTOQUE"): [
        ["ITEM", "EM ESTOQUE", "Media C. UNITARIO", "VALOR VENDA"], ["Cabo", "5", "2,50", "9"], [None, None, None, None], ["Anel", "x", "R$ -", None], ["Boné", "12 un", None, "1.000,50"]],
    ("plain", NEW, "COMPRAS"): [
        ["DATA", "PRODUTO", "Quantidade", "CUSTO TOTAL", "CUSTO UNITÁRIO"], ["2025-02-30", "Cabo", "3", "30", "10"], ["2025-02-03 10:20:30", None, None, None, "7"]],
    ("late", NEW, "VENDAS"): [["x"]] * 12 + [["DATA", "PRODUTO"], ["2025-01-01", "header too far down"]],
    ("late", NEW, "COMPRAS"): [["x"]] * 11 + [["custo unit."], ["5"]],
    ("empty", NEW, "VENDAS"): [["PRODUTO", "VALOR VENDA", "MEDIA CUSTO", "VALOR TOTAL"], ["Cabo", "3", "1"], ["Fone"]],
    ("other", NEW, "vendas"): [["DATA", "PRODUTO"], ["2025-01-01", "not a known sheet"]],
}


@pytest.fixture(scope="module")
def sheets(spark):
    rows = [(source, at, sheet, row, cells) for (source, at, sheet), lines in SHEETS.items() for row, cells in enumerate(lines)]
    return ingest(spark.createDataFrame(rows, SHEET_CELLS_SCHEMA))


def rows_of(table) -> set[tuple]:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in table.collect()}


def test_headers_are_the_first_rows_with_a_keyword(sheets):
    got = {(r["source"], r["modified_at"], r["sheet"]): (r["header_row"], r["data_rows"]) for r in sheets.headers.collect()}
    assert got == {("title", NEW, "ESTOQUE"): (1, 2), ("plain", OLD, "VENDAS"): (0, 1), ("plain", NEW, "VENDAS"): (2, 3), ("plain", NEW, "ESTOQUE"): (0, 4),
                   ("plain", NEW, "COMPRAS"): (0, 2), ("late", NEW, "VENDAS"): (None, 0), ("late", NEW, "COMPRAS"): (11, 1), ("empty", NEW, "VENDAS"): (0, 2)}
    header = sheets.headers.where("source = 'plain' AND sheet = 'VENDAS' AND header_row = 2").first()["header"]
    assert header[:3] == ["DATA", "PRODUTO", "Qty"] and header[7] is None


def test_columns_without_a_name_or_data_are_dropped(sheets):
    assert rows_of(sheets.dropped) == {
        ("title", NEW, "ESTOQUE", 1, None, "blank_name"),
        ("plain", NEW, "VENDAS", 7, None, "blank_name"), ("plain", NEW, "VENDAS", 9, "Unnamed: 9", "blank_name"), ("plain", NEW, "VENDAS", 10, "OBS", "empty"),
        ("plain", NEW, "VENDAS", 11, None, "blank_name"), ("empty", NEW, "VENDAS", 3, "VALOR TOTAL", "empty")}


def test_sales_follow_the_names_of_their_own_header(sheets):
    march, ten = dt.datetime(2025, 3, 4), D("10.000000")
    assert rows_of(wb.sales_table(*_parts(sheets))) == {
        # No total column: price times quantity. The profit column is there, so its blank cells stay null.
        ("plain", 3, march, "2025-03", " Cabo ", 2, D("1299.900000"), D("2599.800000"), D("1000.000000"), None),
        ("plain", 4, None, None, None, 0, None, D("0.000000"), None, None),
        ("plain", 5, dt.datetime(2025, 4, 3), "2025-04", "Fone", -1, ten, -ten, None, D("4.500000")),
        # The total column is empty and so counts as missing; price and cost give the profit.
        ("empty", 1, None, None, "Cabo", 0, D("3.000000"), D("0.000000"), D("1.000000"), D("2.000000")),
        ("empty", 2, None, None, "Fone", 0, None, D("0.000000"), None, D("0.000000"))}


def test_stock_takes_the_first_free_column_for_the_product(sheets):
    zero = D("0.000000")
    assert rows_of(wb.stock_table(*_parts(sheets))) == {
        ("plain", 1, "Cabo", 5, D("2.500000"), D("9.000000")), ("plain", 2, None, 0, zero, zero), ("plain", 3, "Anel", 0, zero, zero),
        ("plain", 4, "Boné", 12, zero, D("1000.500000")), ("title", 2, "PRODUTO", 0, zero, zero), ("title", 3, "Cabo", 0, zero, zero)}


def test_purchases_take_the_leftmost_cost_column(sheets):
    zero = D("0.000000")
    assert rows_of(wb.purchases_table(*_parts(sheets))) == {
        ("plain", 1, None, None, "Cabo", 3, D("30.000000"), D("90.000000")),
        ("plain", 2, dt.datetime(2025, 2, 3, 10, 20, 30), "2025-02", None, 0, zero, zero), ("late", 12, None, None, None, 0, D("5.000000"), zero)}


def test_listings_by_name_and_by_stock(sheets):
    def listed(**more):
        table = wb.stock_listing(*_parts(sheets), **more).where("source = 'plain'")
        return [r["product"] for r in table.orderBy("position").collect()]

    assert listed() == ["Anel", "Boné", "Cabo", None] and listed(largest_first=True) == ["Boné", "Cabo", "Anel", None]


def test_the_log_names_what_became_of_every_sheet(sheets):
    log = {(r["source"], r["modified_at"], r["sheet"]): (r["status"], r["rows_loaded"]) for r in wb.ingest_log(sheets.cells, sheets.headers).collect()}
    assert log["plain", OLD, "VENDAS"] == ("superseded", 0) and log["plain", NEW, "VENDAS"] == ("loaded", 3)
    assert log["late", NEW, "VENDAS"] == ("no_header", 0) and log["other", NEW, "vendas"] == ("ignored_sheet", 0)


def _parts(sheets):
    return sheets.cells, sheets.headers, sheets.dropped
