"""Workbook ingestion jobs over decoded workbooks (``sheet_cells``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import workbooks as wb
from shelfwise.sources.tables import read_sheet_cells


@dataclass(frozen=True)
class Ingested:
    """Decoded cells with their per-sheet headers and dropped positions."""

    cells: DataFrame
    headers: DataFrame
    dropped: DataFrame


def ingest(cells: DataFrame) -> Ingested:
    headers = wb.sheet_headers(cells)
    return Ingested(cells, headers, wb.dropped_columns(cells, headers))


def _ingested(spark: SparkSession, root: str) -> Ingested:
    return ingest(read_sheet_cells(spark, root))


def workbook_sheet_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header row and header names of each known sheet of each upload."""
    return _ingested(spark, root).headers


def workbook_dropped_columns(spark: SparkSession, root: str) -> DataFrame:
    """Sheet columns dropped for a blank name or no data."""
    return _ingested(spark, root).dropped


def workbook_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines of each source's latest upload."""
    i = _ingested(spark, root)
    return wb.sales_table(i.cells, i.headers, i.dropped)


def workbook_stock_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed stock rows of each source's latest upload."""
    i = _ingested(spark, root)
    return wb.stock_table(i.cells, i.headers, i.dropped)


def workbook_stock_listing(spark: SparkSession, root: str) -> DataFrame:
    """The stock sheet of each source's latest upload by product name, without empty columns."""
    i = _ingested(spark, root)
    return wb.stock_listing(i.cells, i.headers, i.dropped)


def workbook_purchases_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchase lines of each source's latest upload."""
    i = _ingested(spark, root)
    return wb.purchases_table(i.cells, i.headers, i.dropped)
