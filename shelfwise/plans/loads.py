"""Load jobs that write typed tables for downstream reports.

A load writes each batch of new exports into its own partition
(``load_batch``), tagged by a hash of the exports it holds, and writes its
summary (or log) last. The summary is the commit record: readers take each
export from the last batch listed there. A rerun after a stop recomputes the
same tag for the same pending exports and overwrites that partition, so the
tables end up as one clean run would leave them. Exports already committed are
skipped, unless more of their rows have arrived; older batches are never
rewritten.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog, inventory, kpis, rankings, sales
from shelfwise.operators.cleaning import Store, clean_purchases, clean_sales, clean_stock
from shelfwise.operators.ordering import top_k
from shelfwise.plans.ingest import ingest
from shelfwise.session import read_if_present, stored, table_tag, work_dir
from shelfwise.sources import workbooks as wb
from shelfwise.sources.tables import RawSheets, read_raw_sheets, read_sheet_cells

BATCH = "load_batch"


def _tag(keys: DataFrame, cols: list[str]) -> str:
    """Order-free tag of a set of keys: count and xor of their 64-bit hashes."""
    row = keys.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*cols)).alias("h")).first()
    return f"{row['n']}-{(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def _write(df: DataFrame, path: str, tag: str) -> None:
    (df.withColumn(BATCH, F.lit(tag)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def load_summary(raw: RawSheets) -> DataFrame:
    """Per export: its shop and time, distinct lines per sheet, repeated copies, undated sales."""
    def per_sheet(df: DataFrame, name: str) -> DataFrame:
        keys = df.groupBy("source", "shop", "exported_at", "row_id").agg(F.count(F.lit(1)).alias("_n"))
        return keys.groupBy("source", "shop", "exported_at").agg(
            F.count(F.lit(1)).alias(f"{name}_lines"), F.sum(F.col("_n") - 1).alias("repeated_copies"))

    undated = (clean_sales(raw.sales).where(F.col("ts").isNull())
               .groupBy("source", "shop", "exported_at").agg(F.count(F.lit(1)).alias("undated_sales")))
    parts = [per_sheet(raw.stock, "stock"), per_sheet(raw.sales, "sale"),
             per_sheet(raw.purchases, "purchase"), undated]
    figures = ["stock_lines", "sale_lines", "purchase_lines", "repeated_copies", "undated_sales"]
    filled = [p.select("source", "shop", "exported_at",
                       *[(F.col(f) if f in p.columns else F.lit(0)).cast("bigint").alias(f) for f in figures])
              for p in parts]
    stacked = reduce(lambda a, b: a.unionByName(b), filled)
    return stacked.groupBy("source").agg(
        F.max("shop").alias("shop"), F.max("exported_at").alias("exported_at"),
        *[F.sum(f).cast("bigint").alias(f) for f in figures])


def _current(summary: DataFrame) -> DataFrame:
    """The last load of each export: the one that found the most rows."""
    rows = F.col("stock_lines") + F.col("sale_lines") + F.col("purchase_lines") + F.col("repeated_copies")
    return top_k(summary, ["source"], [rows.desc(), F.asc(BATCH)], 1).drop("rank")


def load_sheet_tables(spark: SparkSession, raw: RawSheets, out: str) -> DataFrame:
    """Clean and write the exports that aren't loaded with all their rows; return the summary of what is loaded."""
    summary_path = os.path.join(out, "summary")
    found, done = load_summary(raw), read_if_present(spark, summary_path)
    pending = stored(found if done is None else found.subtract(_current(done).select(found.columns)), "pending-loads")
    if not pending.isEmpty():
        tag = _tag(pending, pending.columns)
        stock, sold, bought = (t.join(pending.select("source"), "source", "left_semi") for t in (raw.stock, raw.sales, raw.purchases))
        _write(clean_stock(stock), os.path.join(out, "stock"), tag)
        _write(clean_sales(sold), os.path.join(out, "sales"), tag)
        _write(clean_purchases(bought), os.path.join(out, "purchases"), tag)
        _write(pending, summary_path, tag)
    return _current(spark.read.parquet(summary_path)).drop(BATCH)


def read_loaded(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A loaded table, with each export's rows from its last committed batch."""
    committed = _current(spark.read.parquet(os.path.join(out, "summary"))).select("source", BATCH)
    return spark.read.parquet(os.path.join(out, table)).join(committed, ["source", BATCH], "left_semi").drop(BATCH)


def ingest_workbooks(spark: SparkSession, cells: DataFrame, out: str) -> DataFrame:
    """Ingest decoded workbooks: write the three typed tables and the load log.

    The tables hold each source's latest upload and replace those of earlier
    runs, so a re-upload leaves one row for each sheet row, and a rerun after
    a stop leaves the tables as one clean run would. The log is written last.
    """
    i = ingest(cells)
    for name, table in (("stock", wb.stock_table(i.cells, i.headers, i.dropped)), ("sales", wb.sales_table(i.cells, i.headers, i.dropped)),
                        ("purchases", wb.purchases_table(i.cells, i.headers, i.dropped)), ("log", wb.ingest_log(i.cells, i.headers))):
        table.write.mode("overwrite").parquet(os.path.join(out, name))
    return spark.read.parquet(os.path.join(out, "log"))


def _out(spark: SparkSession, root: str, job: str) -> str:
    return os.path.join(work_dir(spark), "loads", job, table_tag(root))


def sheet_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the sheet exports under ``root``; return what was loaded per export."""
    return load_sheet_tables(spark, read_raw_sheets(spark, root), _out(spark, root, "sheet_tables"))


def workbook_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the decoded workbooks under ``root``; return the load log of every sheet version."""
    return ingest_workbooks(spark, read_sheet_cells(spark, root), _out(spark, root, "workbooks"))


def write_dashboard(spark: SparkSession, cells: DataFrame, out: str) -> DataFrame:
    """Ingest decoded workbooks and write every report of their dashboards under ``out``.

    The reports are ``weekly_revenue`` and ``sales_ledger`` of the opening
    month, ``stock_report``, ``top_stock``, ``stale_stock``, the same as display
    text in ``stale_stock_report``, and ``product_catalog``. All describe each source's latest upload and replace
    those of earlier runs. Returns, and writes last, the ``dashboard`` table:
    one row per source with its opening figures, best sellers and stale stock.
    """
    ingest_workbooks(spark, cells, f"{out}/tables")
    uploads = stored(wb.latest_versions(cells).select("source", F.col("source").alias("shop"), F.col("modified_at").alias("exported_at")), "uploads")
    stock, sold, bought = (spark.read.parquet(f"{out}/tables/{name}").join(uploads, "source") for name in ("stock", "sales", "purchases"))
    store = Store(stock=stock, sales=sold, purchases=bought)

    def written(report: DataFrame, name: str) -> DataFrame:
        report.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    opening = stored(kpis.default_month_kpis(store), "opening")
    opened = sold.join(opening.select("source", "month"), "source").where("month IS NULL OR month = month_key").drop("month")
    written(sales.weekly_revenue(opened), "weekly_revenue")
    written(sales.sales_ledger(opened, []), "sales_ledger")
    written(inventory.stock_report(stock), "stock_report")
    written(inventory.top_stock(stock), "top_stock")
    written(catalog.catalog_cards(catalog.product_catalog(store)), "product_catalog")
    stale = written(inventory.stale_stock(store), "stale_stock")
    written(inventory.stale_stock_report(stale), "stale_stock_report")

    def products(ranked: DataFrame, name: str) -> DataFrame:
        """The few ranked products of each source as a list."""
        return ranked.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("rank", "product"))).getField("product").alias(name))

    figures = [F.coalesce(c, F.lit(0)).cast(kpis.KPI_FIGURES[c]).alias(c)
               for c in ("revenue", "profit", "purchases", "stock_at_cost", "stock_at_price", "stock_units")]
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("best_sellers", "stale")]
    rows = (uploads.join(opening, "source", "left").join(products(rankings.best_sellers(sold), "best_sellers"), "source", "left")
            .join(products(stale, "stale"), "source", "left"))
    return written(rows.select("source", F.col("exported_at").alias("as_of"), "month", *figures, *lists), "dashboard")


def workbook_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Opening figures, best sellers and stale stock of each workbook under ``root``; all its reports are written."""
    return write_dashboard(spark, read_sheet_cells(spark, root), _out(spark, root, "dashboard"))
