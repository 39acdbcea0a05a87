"""Tables kept by merging, and the stock sheet and dashboard of uploaded workbooks."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from datetime import timedelta

from pyspark.sql import functions as F

from shelfwise.functions.parsing import money
from shelfwise.operators import exports, names
from shelfwise.operators.cleaning import clean_sales, sales_column_presence, typed_sales
from shelfwise.operators.history import SalesHistory, StockHistory, uploaded_cells
from shelfwise.plans import ingest, insights, loads, reports
from shelfwise.session import new_folder, stored
from shelfwise.sources.tables import read_purchase_rows, read_sale_rows, read_sheet_cells, read_stock_rows
from shelfwise.streaming import jobs
from tests.compare import assert_same, duck

CURRENT_STOCK_SQL = """
WITH e AS (SELECT shop, source, exported_at FROM sale_rows UNION SELECT shop, source, exported_at FROM purchase_rows
           UNION SELECT shop, source, exported_at FROM stock_rows),
latest AS (SELECT shop, arg_max(source, (exported_at, source)) AS latest_source FROM e GROUP BY shop),
r AS (SELECT *, row_number() OVER (PARTITION BY shop, product ORDER BY exported_at DESC, source DESC, row_id DESC) AS n
      FROM stock_rows WHERE product IS NOT NULL)
SELECT shop, product, source, row_id, exported_at, source = latest_source FROM r JOIN latest USING (shop) WHERE n = 1"""


def same(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_merging_in_parts_and_again_equals_one_merge(spark, small_dir):
    raw = read_sale_rows(spark, small_dir)
    parts = SalesHistory(new_folder(spark, "parts"))
    # Rows of one sheet come in different parts, newest rows first.
    for part in (2, 1, 0, 1):
        parts.add(raw.where(F.col("row_id") % 3 == part))
    assert same(parts.read(spark), reports.current_sales_merge(spark, small_dir))
    before = parts.lines.read(spark).inputFiles()
    parts.add_new(raw)
    assert parts.lines.read(spark).inputFiles() == before


def test_exports_merged_in_part_are_completed(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        for kind, read in ((SalesHistory, read_sale_rows), (StockHistory, read_stock_rows)):
            # Of repeated sheet rows either copy may count, so one is taken.
            raw = stored(read(spark, root).dropDuplicates(["source", "row_id"]), "one-copy")
            whole, parts = kind(new_folder(spark, "whole")), kind(new_folder(spark, "parts"))
            whole.add(raw)
            parts.add_new(raw.where("row_id % 3 = 0"))
            parts.add_new(raw)
            assert same(parts.read(spark), whole.read(spark))
            kept = parts.lines if kind is SalesHistory else parts.rows
            before = kept.read(spark).inputFiles()
            parts.add_new(raw)
            assert kept.read(spark).inputFiles() == before


def test_unfinished_merge_is_not_seen(spark, small_dir):
    raw = read_sale_rows(spark, small_dir)
    history = SalesHistory(new_folder(spark, "stopped"))
    history.add(raw.where("row_id < 5"))
    before = history.read(spark).count()
    # Data of a merge that stopped before its commit.
    raw.limit(7).write.parquet(f"{history.path}/lines/data/part=1")
    assert history.read(spark).count() == before
    history.add(raw)
    assert same(history.read(spark), reports.current_sales_merge(spark, small_dir))


def test_a_merge_writes_about_what_is_new(spark, medium_dir):
    raw = read_sale_rows(spark, medium_dir)
    history, last = SalesHistory(new_folder(spark, "growing")), raw.agg(F.max_by("source", "exported_at")).first()[0]
    history.add(raw.where(F.col("source") != last))
    large = history.lines.live_parts(spark)
    for _ in range(3):
        history.add(raw.where(F.col("source") == last))
    parts = history.lines.live_parts(spark)
    assert len(large) == 1 and len(parts) == 2 and parts[1] == large[0]
    assert parts[0]["rows"] == raw.where(F.col("source") == last).select("shop", "row_id").distinct().count() < large[0]["rows"] / 10
    assert same(history.read(spark), reports.current_sales_merge(spark, medium_dir))


def test_current_stock(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        kept = ["shop", "product", "source", "row_id", "exported_at", "in_latest"]
        assert_same(reports.current_stock_merge(spark, root).select(kept), duck(root), CURRENT_STOCK_SQL)


def test_stock_stream_in_batches(spark, small_dir):
    root, out = new_folder(spark, "exports"), new_folder(spark, "stream")
    for name, read in (("sale_rows", read_sale_rows), ("purchase_rows", read_purchase_rows), ("stock_rows", read_stock_rows)):
        read(spark, small_dir).repartition(3).write.parquet(f"{root}/{name}.parquet")
    want = reports.current_stock_merge(spark, small_dir)
    assert same(jobs.merged_stock(spark, root, out, files_per_batch=2), want)
    read_stock_rows(spark, small_dir).limit(40).write.mode("append").parquet(f"{root}/stock_rows.parquet")
    assert same(jobs.merged_stock(spark, root, out), want)


def test_results_of_exports_follow_deliveries_out_of_order(spark, small_dir):
    root, out = new_folder(spark, "exports"), new_folder(spark, "stream")
    raw, half = read_sale_rows(spark, small_dir), F.xxhash64("source") % 2 == 0
    raw.where(half).write.parquet(f"{root}/sale_rows.parquet")
    jobs.export_changes(spark, root, out)
    jobs.late_sales(spark, root, out)
    raw.where(~half).unionByName(raw.where(half).limit(30)).write.mode("append").parquet(f"{root}/sale_rows.parquet")
    changes, late = jobs.export_changes(spark, root, f"{out}/changes"), jobs.late_sales(spark, root, out)
    assert same(changes, reports.export_changes(spark, small_dir))
    assert same(jobs.export_changes(spark, root, out), changes)

    times = sorted({r["exported_at"] for r in raw.select("exported_at").distinct().collect()})
    marks = {b: a - timedelta(days=60) for a, b in zip(times, times[1:])}
    want = {(r["source"], r["row_id"], marks[r["exported_at"]]) for r in clean_sales(raw).where("ts IS NOT NULL").collect()
            if r["exported_at"] in marks and r["ts"] < marks[r["exported_at"]]}
    got = [(r["source"], r["row_id"], r["watermark"]) for r in late.collect()]
    assert set(got) == want and len(got) == len(want) > 0
    assert jobs.late_sales(spark, root, out).inputFiles() == late.inputFiles()


def test_figures_are_completed_when_stock_comes_later(spark, small_dir):
    root, out = new_folder(spark, "exports"), new_folder(spark, "stream")
    read_sale_rows(spark, small_dir).write.parquet(f"{root}/sale_rows.parquet")
    read_purchase_rows(spark, small_dir).write.parquet(f"{root}/purchase_rows.parquet")
    read_stock_rows(spark, small_dir).where("row_id < 3").write.parquet(f"{root}/stock_rows.parquet")
    jobs.source_kpis(spark, root, out)
    read_stock_rows(spark, small_dir).write.mode("append").parquet(f"{root}/stock_rows.parquet")
    found = jobs.source_kpis(spark, root, out)
    assert same(found, reports.kpi_summary(spark, small_dir))
    read_stock_rows(spark, small_dir).limit(9).write.mode("append").parquet(f"{root}/stock_rows.parquet")
    assert jobs.source_kpis(spark, root, out).inputFiles() == found.inputFiles()


def test_stock_listing_shows_the_sheet(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        cells = {(r["source"], r["modified_at"], r["row_id"]): r["cells"] for r in read_sheet_cells(spark, root).where("sheet = 'ESTOQUE'").collect()}
        newest = {r["source"]: r["m"] for r in read_sheet_cells(spark, root).groupBy("source").agg(F.max("modified_at").alias("m")).collect()}
        headers = {(r["source"], r["modified_at"]): r for r in ingest.workbook_sheet_headers(spark, root).where("sheet = 'ESTOQUE' AND header IS NOT NULL").collect()}
        gone = {(r["source"], r["modified_at"], r["position"]) for r in ingest.workbook_dropped_columns(spark, root).where("sheet = 'ESTOQUE'").collect()}
        product = {(r["source"], r["row_id"]): r["product"] for r in ingest.workbook_stock_table(spark, root).collect()}
        want = {}
        for (source, modified, row), texts in cells.items():
            header = headers.get((source, modified))
            if newest[source] == modified and header and row > header["header_row"]:
                shown = [i for i in range(len(header["header"])) if (source, modified, i) not in gone]
                want[source, row] = (product[source, row], [header["header"][i] for i in shown], [texts[i] if i < len(texts) else None for i in shown])
        got = ingest.workbook_stock_listing(spark, root).orderBy("source", "position").collect()
        assert {(r["source"], r["row_id"]): (r["product"], r["names"], r["values"]) for r in got} == want and len(got) == len(want)
        order = [(r["source"], r["product"] is None, (r["product"] or "").encode(), r["row_id"]) for r in got]
        assert order == sorted(order)


def test_dashboard_covers_every_workbook(spark, small_dir):
    out, cells = new_folder(spark, "dashboard"), read_sheet_cells(spark, small_dir)
    rows = loads.write_dashboard(spark, cells, out).collect()
    assert sorted(r["source"] for r in rows) == sorted(r["source"] for r in cells.select("source").distinct().collect())
    revenue = {r["source"]: r["total"] for r in spark.read.parquet(f"{out}/weekly_revenue").groupBy("source").agg(F.sum("revenue").alias("total")).collect()}
    stock = {r["source"]: r["units"] for r in spark.read.parquet(f"{out}/stock_report").groupBy("source").agg(F.sum("on_hand").alias("units")).collect()}
    for r in rows:
        assert r["revenue"] == revenue.get(r["source"], 0) and r["stock_units"] == stock.get(r["source"], 0)
        assert r["month"] in (None, r["as_of"].strftime("%Y-%m")) and len(r["best_sellers"]) <= 5 and len(r["stale"]) <= 10
    empty = cells.where("sheet = 'RESUMO'").limit(1)
    only = loads.write_dashboard(spark, empty, out).first()
    assert only["revenue"] == 0 and only["best_sellers"] == [] and only["stale"] == [] and only["month"] is None


def test_long_chain_of_names_is_one_cluster(spark):
    # Invented names: each differs from the next in two letters, so only the whole chain links the ends.
    chain = ["".join("b" if j < 2 * i else "a" for j in range(120)) for i in range(60)]
    rows = [("s", n) for n in chain] + [("other", chain[0]), ("other", chain[2])]
    texts = spark.createDataFrame([("sale_rows", "x", i, *r) for i, r in enumerate(rows)], "table string, source string, row_id long, shop string, product string")
    got = {(r["shop"], r["normal"]): (r["cluster"], r["size"]) for r in names.product_name_clusters(texts).collect()}
    assert {got["s", n] for n in chain} == {(chain[0], 60)}
    assert got["other", chain[0]] == (chain[0], 1) and got["other", chain[2]] == (chain[2], 1)


def test_names_are_compared_without_a_broadcast(spark):
    """A small file of names gives far more keys than its size tells, so they must not pass through one process."""
    path = new_folder(spark, "names")
    spark.range(2000).selectExpr("'s' AS shop", "concat('adaptador slim ', id) AS normal").write.parquet(path)
    pairs = names.similar_pairs(spark.read.parquet(path))
    with redirect_stdout(io.StringIO()) as plan:
        pairs.explain()
    assert "Broadcast" not in plan.getvalue() and "SortMergeJoin" in plan.getvalue()


def test_names_two_edits_apart_meet_wherever_the_edits_are(spark):
    name, found = "abcdefghijk", set()
    for first in range(len(name) + 1):
        for second in range(first, len(name) + 1):
            middle, end = name[first:second], name[second:]
            found |= {name[:first] + a + middle[cut:] + b + end[other:] for a in ("", "1") for cut in (0, 1) for b in ("", "2") for other in (0, 1)}
    found.discard(name)
    rows = spark.createDataFrame([("s", n) for n in [name, *found]], "shop string, normal string")
    pairs = {(r["a"], r["b"]) for r in names.similar_pairs(rows).collect()}
    assert len(found) > 300 and all((min(n, name), max(n, name)) in pairs for n in found)


def plan_of(df) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def test_merged_sales_are_dealt_out_before_they_are_sorted(spark, small_dir):
    """A file's part can hold more rows than a task sorts in memory."""
    plan = plan_of(exports.newest_sale_rows(read_sale_rows(spark, small_dir)))
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange hashpartitioning"):]


def test_merged_sales_keep_no_free_texts(spark, small_dir):
    history = SalesHistory(new_folder(spark, "lean"))
    history.add(read_sale_rows(spark, small_dir))
    assert not {"note", "customer", "status", "makeup", "profit_pct"} & set(history.lines.read(spark).columns)


def test_each_sales_text_is_parsed_once(spark, small_dir):
    rows = read_sale_rows(spark, small_dir)
    plan = plan_of(typed_sales(rows, sales_column_presence(rows)))
    assert plan.count("regexp_replace(unit_price") == plan_of(rows.select(money("unit_price").alias("price"))).count("regexp_replace(unit_price")


def test_month_dashboard_parses_the_sheets_once(spark, small_dir):
    """Its five sections read typed lines that are written first."""
    assert "regexp_replace" not in plan_of(reports.month_dashboard(spark, small_dir))


def test_monthly_top_products_deal_a_workbook_out_to_many_tasks(spark, small_dir):
    plan = plan_of(reports.monthly_top_products(spark, small_dir))
    assert re.search(r"hashpartitioning\(source#\d+, row_id#\d+L?, \d+\), REPARTITION", plan)


def test_printed_dashboard_parses_the_sheets_once(spark, small_dir, monkeypatch):
    stores, printed = [], insights.printing.printed_dashboard
    monkeypatch.setattr(insights.printing, "printed_dashboard", lambda store: stores.append(store) or printed(store))
    insights.printed_dashboard(spark, small_dir)
    assert not any("regexp_replace" in plan_of(table) for table in (stores[0].stock, stores[0].sales, stores[0].purchases))


def test_money_is_read_without_translating_single_characters(spark):
    texts = {"R$ 1.299,90": "1299.90", "1.234.567": "1234567", "1,234,567": "1234567", "12,5": "12.5", "1,234.56": "1.23456", "-R$ 5,00": "-5", "1.2,3,4": None, ".": None}
    rows = spark.createDataFrame(list(texts.items()), "typed string, want string").withColumn("got", money("typed"))
    assert rows.where("NOT got <=> CAST(want AS DECIMAL(18,6))").count() == 0 and "translate(" not in plan_of(rows)


def test_figures_of_exports_read_a_log_without_free_texts(spark, small_dir):
    out = new_folder(spark, "figures")
    assert same(jobs.source_kpis(spark, small_dir, out), reports.kpi_summary(spark, small_dir))
    log = spark.read.parquet(f"{out}/figure_log/sale_rows")
    assert log.count() == read_sale_rows(spark, small_dir).count() and not {"note", "customer", "product", "sold_on"} & set(log.columns)


def test_repeated_exports_are_looked_at_once(spark, small_dir, monkeypatch):
    root, out, looked = new_folder(spark, "exports"), new_folder(spark, "stream"), []
    summary = jobs.kpis.sized_kpi_summary
    monkeypatch.setattr(jobs.kpis, "sized_kpi_summary", lambda store: looked.append(store) or summary(store))
    for name in ("sale_rows", "purchase_rows", "stock_rows"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    found = jobs.source_kpis(spark, root, out)
    read_sale_rows(spark, small_dir).limit(9).write.mode("append").parquet(f"{root}/sale_rows.parquet")
    for _ in range(2):
        assert jobs.source_kpis(spark, root, out).inputFiles() == found.inputFiles()
    assert len(looked) == 2


def test_uploaded_cells_are_sorted_once(spark, small_dir):
    plan = plan_of(uploaded_cells("unused").newest(read_sheet_cells(spark, small_dir)))
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_headers_of_uploads_are_searched_once_for_all_tables(spark, small_dir):
    tables = jobs.incremental_workbooks(spark, small_dir, new_folder(spark, "uploads"))
    assert len(tables) == 3 and not any("array_join" in plan_of(table) for table in tables.values())
