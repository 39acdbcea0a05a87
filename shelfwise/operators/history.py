"""Histories that outlive single exports: tables that each new export or upload is merged into.

They hold raw sheet text, and only the rows that still count. A sheet whose
rows arrive in several deliveries is therefore read like one that arrives
whole, and texts are parsed once, after the newest row is known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import exports
from shelfwise.operators.cleaning import SALES_INPUT, clean_stock, sales_column_presence, typed_sales
from shelfwise.sources.merged import MergedTable
from shelfwise.sources.tables import SALE_ROWS_SCHEMA, SHEET_CELLS_SCHEMA, STOCK_ROWS_SCHEMA

# Only the columns that typed lines are read from; the free texts are most of a sheet.
_LINES_SCHEMA = ", ".join(field for field in SALE_ROWS_SCHEMA.split(", ") if field.split()[0] in SALES_INPUT)


def _presence(flags: DataFrame) -> DataFrame:
    return flags.groupBy("source").agg(F.bool_or("_has_total").alias("_has_total"), F.bool_or("_has_profit").alias("_has_profit"))


def _not_merged(rows: DataFrame, kept: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The ``rows`` that come after the one that ``kept`` has for their key, or whose key it lacks."""
    if kept.isEmpty():
        return rows
    last = kept.select(*(F.col(c).alias(f"_kept_{c}") for c in key), F.struct(*order).alias("_kept"))
    covered = F.col("_kept") >= F.struct(*order)
    for c in key:
        covered &= F.col(c).eqNullSafe(F.col(f"_kept_{c}"))
    return rows.join(last, covered, "left_anti")


@dataclass(frozen=True)
class SalesHistory:
    """Every shop's sales lines, each as its newest export has it, in tables under ``path``."""

    path: str

    @property
    def lines(self) -> MergedTable:
        return MergedTable(f"{self.path}/lines", _LINES_SCHEMA, exports.newest_sale_rows)

    @property
    def columns(self) -> MergedTable:
        """Which exports type totals and profits at all."""
        return MergedTable(f"{self.path}/columns", "source string, _has_total boolean, _has_profit boolean", _presence)

    def add(self, raw_sales: DataFrame) -> None:
        """Merge sales rows, also of exports that were merged before."""
        self.lines.merge(raw_sales)
        self.columns.merge(sales_column_presence(raw_sales))

    def add_new(self, raw_sales: DataFrame) -> None:
        """Merge the rows that the table lacks, also of exports that were merged in part; without any, nothing is written."""
        spark = raw_sales.sparkSession
        self.lines.merge(_not_merged(raw_sales, self.lines.read(spark), ["shop", "row_id"], ["exported_at", "source"]))
        self.columns.merge(sales_column_presence(raw_sales).subtract(self.columns.read(spark)))

    def read(self, spark: SparkSession) -> DataFrame:
        """The typed lines, one per (shop, row_id)."""
        return typed_sales(self.lines.read(spark), self.columns.read(spark)).select(exports.MERGED_SALES_COLUMNS)


@dataclass(frozen=True)
class StockHistory:
    """Every shop's products, each as its newest snapshot has it, in tables under ``path``."""

    path: str

    @property
    def rows(self) -> MergedTable:
        return MergedTable(f"{self.path}/rows", STOCK_ROWS_SCHEMA, exports.newest_stock_rows)

    @property
    def exports(self) -> MergedTable:
        """The exports seen, by the sheet they were seen in."""
        return MergedTable(f"{self.path}/exports", "shop string, source string, exported_at timestamp_ntz, sheet string", DataFrame.distinct)

    def add_exports(self, raw: DataFrame, sheet: str) -> None:
        """Note the exports that hold ``raw`` rows of ``sheet``."""
        self.exports.merge(exports.exports_of(raw).withColumn("sheet", F.lit(sheet)))

    def add(self, raw_stock: DataFrame) -> None:
        """Merge stock rows, also of snapshots that were merged before."""
        self.rows.merge(raw_stock.where("product IS NOT NULL"))
        self.add_exports(raw_stock, "stock")

    def add_new(self, raw_stock: DataFrame) -> None:
        """Merge the rows that the table lacks, also of snapshots that were merged in part."""
        self.add_exports(raw_stock, "stock")
        self.rows.merge(_not_merged(raw_stock.where("product IS NOT NULL"), self.rows.read(raw_stock.sparkSession),
                                    ["shop", "product"], ["exported_at", "source", "row_id"]))

    def read(self, spark: SparkSession) -> DataFrame:
        """The typed rows, one per (shop, product), marked if the shop's latest export has them."""
        return exports.with_latest_flag(clean_stock(self.rows.read(spark)), exports.latest_export_per_shop(self.exports.read(spark)))


def _newest_upload(cells: DataFrame) -> DataFrame:
    """The rows of each source's newest upload, without copies; a source is one workbook."""
    newest = F.max("modified_at").over(Window.partitionBy("source"))
    # One order serves both steps, so the cells are sorted once.
    ordered = cells.repartition("source").sortWithinPartitions("source", "sheet", "row_id")
    return (ordered.withColumn("_newest", newest).where("modified_at = _newest").drop("_newest")
            .dropDuplicates(["source", "sheet", "row_id"]))


def uploaded_cells(path: str) -> MergedTable:
    """The sheets of each workbook's newest upload, in a table at ``path``."""
    return MergedTable(path, SHEET_CELLS_SCHEMA, _newest_upload)
