"""Load jobs: summaries match a direct count, reruns change nothing, new exports append."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shelfwise.operators.cleaning import SALES_COLUMNS
from shelfwise.plans import checks, ingest, loads
from shelfwise.plans.cleaning_sql import CLEAN_SALE_ROWS_SQL
from shelfwise.sources.tables import RawSheets, read_raw_sheets, read_sheet_cells
from tests.compare import assert_same, duck

SUMMARY_SQL = """
WITH k AS (
  SELECT 'stock' AS t, source, shop, exported_at, row_id, count(*) AS n FROM stock_rows GROUP BY ALL
  UNION ALL SELECT 'sale', source, shop, exported_at, row_id, count(*) FROM sale_rows GROUP BY ALL
  UNION ALL SELECT 'purchase', source, shop, exported_at, row_id, count(*) FROM purchase_rows GROUP BY ALL)
SELECT source, max(shop), max(exported_at),
       count(*) FILTER (WHERE t = 'stock'), count(*) FILTER (WHERE t = 'sale'),
       count(*) FILTER (WHERE t = 'purchase'), CAST(sum(n - 1) AS BIGINT)
FROM k GROUP BY source"""


def test_sheet_load_summary_and_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="load-")
    raw = read_raw_sheets(spark, small_dir)
    first = loads.load_sheet_tables(spark, raw, out)
    assert_same(first.drop("undated_sales"), duck(small_dir), SUMMARY_SQL)
    sales_before = loads.read_loaded(spark, out, "sales").count()
    again = loads.load_sheet_tables(spark, raw, out)
    assert again.count() == first.count()
    assert loads.read_loaded(spark, out, "sales").count() == sales_before


def test_sheet_load_appends_new_exports_only(spark, small_dir):
    out = tempfile.mkdtemp(prefix="load-")
    raw = read_raw_sheets(spark, small_dir)
    cut = raw.sales.agg(F.percentile_approx("exported_at", 0.5)).first()[0]

    def older(df):
        return df.where(F.col("exported_at") <= cut)

    loads.load_sheet_tables(spark, RawSheets(older(raw.stock), older(raw.sales), older(raw.purchases)), out)
    early = loads.read_loaded(spark, out, "stock").count()
    full = loads.load_sheet_tables(spark, raw, out)
    total_sources = raw.stock.select("source").union(raw.sales.select("source")).union(
        raw.purchases.select("source")).distinct().count()
    assert full.count() == total_sources
    assert loads.read_loaded(spark, out, "stock").count() >= early
    assert loads.read_loaded(spark, out, "sales").select("source", "row_id").distinct().count() == \
        loads.read_loaded(spark, out, "sales").count()


def test_exports_loaded_in_part_are_completed(spark, small_dir):
    out, raw = tempfile.mkdtemp(prefix="load-"), read_raw_sheets(spark, small_dir)
    loads.load_sheet_tables(spark, RawSheets(*(t.where("row_id % 3 = 0") for t in (raw.stock, raw.sales, raw.purchases))), out)
    for _ in range(2):
        assert_same(loads.load_sheet_tables(spark, raw, out).drop("undated_sales"), duck(small_dir), SUMMARY_SQL)
    assert_same(loads.read_loaded(spark, out, "sales").select(SALES_COLUMNS), duck(small_dir), CLEAN_SALE_ROWS_SQL)


def test_workbook_ingest_log_and_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    cells = read_sheet_cells(spark, small_dir)
    log = loads.ingest_workbooks(spark, cells, out)
    versions = cells.select("source", "modified_at", "sheet").distinct().count()
    assert log.count() == versions
    loaded = log.where("status = 'loaded' AND sheet = 'VENDAS'").agg(F.sum("rows_loaded")).first()[0] or 0
    assert spark.read.parquet(out + "/sales").count() == loaded
    first_rows = sorted(log.collect())
    again = loads.ingest_workbooks(spark, cells, out)
    assert sorted(again.collect()) == first_rows
    assert spark.read.parquet(out + "/sales").count() == loaded


def test_quarantine_keeps_raw_texts(spark, small_dir):
    out = tempfile.mkdtemp(prefix="quarantine-")
    table = checks.quarantine_sale_rows(spark, small_dir, out)
    assert "sold_on" in table.columns and "issues" in table.columns
    assert table.count() == checks.sale_row_issues(spark, small_dir).count()
