"""Streaming jobs: merged sales and stock, daily and weekly revenue, export KPIs,
late lines, export changes and incremental workbook ingestion.

Merged sales, merged stock and uploaded workbooks are merged batch by batch
into tables under ``out`` (see :mod:`shelfwise.operators.history`). Jobs that
compare whole exports land them in a log there first (see
:mod:`shelfwise.streaming.logs`) and work out only what new exports change. Running a job again on the same ``out``
resumes from its checkpoint and picks up only new files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import exports, kpis
from shelfwise.operators.cleaning import PURCHASE_INPUT, SALES_INPUT, STOCK_INPUT, Store, clean_purchases, clean_sales, clean_stock, z
from shelfwise.operators.history import SalesHistory, StockHistory, uploaded_cells
from shelfwise.operators.measures import zsum
from shelfwise.operators.ordering import previous_in_order
from shelfwise.session import stored
from shelfwise.sources import workbooks as wb
from shelfwise.sources.merged import MergedTable
from shelfwise.streaming.logs import FILES_PER_BATCH, land, read_log, run_available, stream_table
from shelfwise.streaming.per_export import kept_results

WATERMARK_DAYS = 60

# Raw sales columns that the headline figures are made of, with the key of a line.
_SALES_FIGURES = ["source", "row_id", "qty", "unit_price", "line_total", "unit_cost", "unit_profit"]


def _landed(spark: SparkSession, root: str, out: str, name: str) -> DataFrame:
    log = os.path.join(out, "log", name)
    land(spark, root, name, log, os.path.join(out, "checkpoints", name))
    return read_log(spark, name, log)


def merged_sales(spark: SparkSession, root: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The merged sales table, after merging the exports that arrived since the last call."""
    history = SalesHistory(f"{out}/merged")
    run_available(stream_table(spark, root, "sale_rows", files_per_batch), f"{out}/checkpoints/merged_sales",
                  lambda rows, _: history.add(rows))
    return history.read(spark)


def merged_stock(spark: SparkSession, root: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The current stock table, after merging the snapshots that arrived since the last call.

    Sales and purchases only tell which exports a shop has, so of them only
    the columns that name an export are read.
    """
    history = StockHistory(f"{out}/merged")
    run_available(stream_table(spark, root, "stock_rows", files_per_batch), f"{out}/checkpoints/merged_stock",
                  lambda rows, _: history.add(rows))
    for name in ("sale_rows", "purchase_rows"):
        named = stream_table(spark, root, name, files_per_batch).select("shop", "source", "exported_at")
        run_available(named, f"{out}/checkpoints/exports_{name}", lambda rows, _, name=name: history.add_exports(rows, name))
    return history.read(spark)


def daily_revenue(merged: DataFrame) -> DataFrame:
    """Revenue, units and lines per shop and day of the merged, dated lines."""
    return (merged.where(F.col("ts").isNotNull())
            .groupBy("shop", F.to_date("ts").alias("day"))
            .agg(zsum(z("line_total")).alias("revenue"), zsum("qty", "bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


def shop_weekly_revenue(merged: DataFrame) -> DataFrame:
    """Revenue and lines per shop and ISO week of the merged, dated lines."""
    return (merged.where(F.col("ts").isNotNull())
            .groupBy("shop", F.extract(F.lit("YEAROFWEEK"), F.col("ts")).cast("int").alias("iso_year"),
                     F.weekofyear("ts").cast("int").alias("week"))
            .agg(zsum(z("line_total")).alias("revenue"), F.count(F.lit(1)).alias("lines")))


def watermarks(exported: DataFrame, days: int = WATERMARK_DAYS) -> DataFrame:
    """The watermark at each export time: ``days`` before the export time just before it."""
    times = exported.where("exported_at IS NOT NULL").select("exported_at", F.lit(0).alias("line")).distinct()
    return previous_in_order(times, ["line"], ["exported_at"], ["exported_at"]).select(
        "exported_at", (F.col("previous_exported_at") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("watermark"))


def source_kpis(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Headline figures of each export, kept in a result table.

    The three sheet streams land first, with the columns that figures are read
    from. An export's figures are worked out when rows of it arrive, and
    written once, and again only if some of the rows were new; a repeated
    delivery changes nothing.
    """
    # Most of a sales line is text that only tells lines apart, for which a hash will do.
    others = F.xxhash64(*(c for c in SALES_INPUT if c not in _SALES_FIGURES)).alias("others")
    logs = []
    for name, columns in (("stock_rows", STOCK_INPUT), ("sale_rows", [*_SALES_FIGURES, others]), ("purchase_rows", PURCHASE_INPUT)):
        log = os.path.join(out, "figure_log", name)
        land(spark, root, name, log, os.path.join(out, "checkpoints", f"figures_{name}"), columns=columns)
        logs.append(read_log(spark, name, log, "others bigint" if name == "sale_rows" else ""))
    everything = reduce(DataFrame.unionByName, [log.select("source") for log in logs])
    # Counts with repeats need no shuffle of the rows. They grow with every delivery.
    delivered = everything.where("source IS NOT NULL").groupBy("source").agg(F.count(F.lit(1)).alias("delivered"))
    looked_at = MergedTable(f"{out}/looked_at", "source string, delivered bigint",
                            lambda rows: rows.groupBy("source").agg(F.max("delivered").alias("delivered")))
    before = looked_at.read(spark)
    grown = stored(delivered.join(before, ["source", "delivered"], "left_anti"), "grown")

    measures = ", ".join(f"{name} {kind}" for name, kind in kpis.KPI_FIGURES.items())
    figures = spark.createDataFrame([], f"source string, {measures}, rows bigint")
    if not grown.isEmpty():
        # At first every export is due, and picking them out would move all rows once more.
        stock, sold, bought = logs if before.isEmpty() else (log.join(grown.select("source"), "source", "left_semi") for log in logs)
        figures = stored(kpis.sized_kpi_summary(Store(stock=clean_stock(stock), sales=clean_sales(sold, keep=["others"]), purchases=clean_purchases(bought))), "figures")
    result = kept_results(everything, figures, F.col("rows"), f"{out}/source_kpis", f"source string, {measures}",
                          lambda due: due.drop("basis", "rows"))
    if not grown.isEmpty():
        looked_at.merge(grown)
    return result


def _sized_exports(log: DataFrame) -> DataFrame:
    """The exports in a log with the number of their rows, which grows with every delivery."""
    return log.groupBy("shop", "source", "exported_at").agg(F.count(F.lit(1)).alias("rows"))


def late_sales(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Lines that a 60-day event-time watermark drops when exports arrive in time order.

    A batch is one export time, and its watermark is 60 days before the latest
    export time of earlier batches; dated lines older than it are dropped into
    a side table. An export is looked at again only when its watermark or its
    rows changed, so the table is right however the files arrived.
    """
    log = _landed(spark, root, out, "sale_rows")
    sized = _sized_exports(log)
    exported = sized.join(watermarks(sized), "exported_at")

    def dropped(due: DataFrame) -> DataFrame:
        lines = clean_sales(log.join(due.select("source"), "source", "left_semi"))
        return (lines.join(due.select("source", "watermark"), "source").where("ts < watermark")
                .select("source", "row_id", "shop", "ts", "watermark"))

    return kept_results(log, exported, F.xxhash64("watermark", "rows"), f"{out}/late_sales",
                        "source string, row_id bigint, shop string, ts timestamp_ntz, watermark timestamp_ntz", dropped)


def export_changes(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Changes of each export against the shop's previous export, kept in a table.

    Only new exports are compared, and those whose previous export changed.
    """
    log = _landed(spark, root, out, "sale_rows")
    before = Window.partitionBy("shop").orderBy("exported_at", "source")
    paired = _sized_exports(log).select("source", "rows", F.lag("source").over(before).alias("previous"),
                                        F.lag("rows").over(before).alias("previous_rows"))

    def compared(due: DataFrame) -> DataFrame:
        needed = due.select("source").union(due.select("previous")).distinct()
        return exports.export_changes(log.join(needed, "source", "left_semi"))

    return kept_results(log, paired, F.xxhash64("rows", "previous", "previous_rows"), f"{out}/export_changes",
                        "shop string, source string, previous_source string, row_id bigint, change string", compared)


def incremental_workbooks(spark: SparkSession, root: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> dict[str, DataFrame]:
    """Typed stock, sales and purchases tables kept from a stream of decoded workbooks.

    The newest upload of each source replaces all its earlier rows.
    """
    kept = uploaded_cells(f"{out}/merged")
    run_available(stream_table(spark, root, "sheet_cells", files_per_batch), f"{out}/checkpoints/merged_cells",
                  lambda rows, _: kept.merge(rows))
    cells = kept.read(spark)
    # Few rows for each sheet, which all three tables are read by.
    headers = stored(wb.sheet_headers(cells), "headers")
    dropped = stored(wb.dropped_columns(cells, headers), "dropped-columns")
    return {
        "sales": wb.sales_table(cells, headers, dropped),
        "stock": wb.stock_table(cells, headers, dropped),
        "purchases": wb.purchases_table(cells, headers, dropped),
    }
