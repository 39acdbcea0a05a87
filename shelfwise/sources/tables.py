"""Readers for the raw sheet tables.

Each table holds the text of one workbook sheet as exported by the shops,
one row per sheet row, with the export's path (``source``), its shop and its
export time. The readers apply the declared schema instead of inferring one,
so a folder of many files is never sampled and column types are stable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_KEY = "source string, row_id bigint, shop string, exported_at timestamp_ntz"

SALE_ROWS_SCHEMA = (
    f"{_KEY}, sold_on string, product string, qty string, unit_price string, "
    "line_total string, unit_cost string, unit_profit string, makeup string, "
    "profit_pct string, status string, customer string, note string"
)
PURCHASE_ROWS_SCHEMA = (
    f"{_KEY}, bought_on string, product string, status string, quantity string, "
    "unit_cost string, total_cost string"
)
STOCK_ROWS_SCHEMA = (
    f"{_KEY}, product string, on_hand string, purchased string, avg_unit_cost string, "
    "suggested_price string, sold string"
)
SHEET_CELLS_SCHEMA = (
    "source string, modified_at timestamp_ntz, sheet string, row_id bigint, cells array<string>"
)

SCHEMAS = {
    "sale_rows": SALE_ROWS_SCHEMA,
    "purchase_rows": PURCHASE_ROWS_SCHEMA,
    "stock_rows": STOCK_ROWS_SCHEMA,
    "sheet_cells": SHEET_CELLS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_sale_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_rows")


def read_purchase_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_rows")


def read_stock_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_rows")


def read_sheet_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_cells")


@dataclass(frozen=True)
class RawSheets:
    """The three raw sheet tables of a set of exports."""

    stock: DataFrame
    sales: DataFrame
    purchases: DataFrame


def read_raw_sheets(spark: SparkSession, root: str) -> RawSheets:
    return RawSheets(
        stock=read_stock_rows(spark, root),
        sales=read_sale_rows(spark, root),
        purchases=read_purchase_rows(spark, root),
    )
