"""Reference SQL (DuckDB dialect) for the report jobs of :mod:`shelfwise.plans.reports`
and :mod:`shelfwise.plans.stock`.

Each constant is a complete statement over the raw tables (``sale_rows``,
``purchase_rows``, ``stock_rows``) registered as views. Tests run them in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from shelfwise.plans.cleaning_sql import ALL_CLEAN_CTES, money_sql, quantity_sql, timestamp_sql

W = ALL_CLEAN_CTES + ","

KPI_SUMMARY_SQL = W + """
srcs AS (SELECT source FROM sales UNION SELECT source FROM purchases UNION SELECT source FROM stock),
s AS (SELECT source, sum(coalesce(line_total, 0)) AS revenue,
             sum(coalesce(unit_profit, 0) * qty) AS profit,
             sum((coalesce(unit_price, 0) - coalesce(unit_cost, 0)) * qty) AS margin
      FROM sales GROUP BY source),
p AS (SELECT source, sum(line_cost) AS purchases FROM purchases GROUP BY source),
k AS (SELECT source, sum(avg_unit_cost * on_hand) AS stock_at_cost,
             sum(suggested_price * on_hand) AS stock_at_price, sum(on_hand) AS stock_units
      FROM stock GROUP BY source)
SELECT srcs.source,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce(profit, 0) AS DECIMAL(38,6)) AS profit,
       CAST(coalesce(margin, 0) AS DECIMAL(38,6)) AS margin,
       CAST(coalesce(purchases, 0) AS DECIMAL(38,6)) AS purchases,
       CAST(coalesce(stock_at_cost, 0) AS DECIMAL(38,6)) AS stock_at_cost,
       CAST(coalesce(stock_at_price, 0) AS DECIMAL(38,6)) AS stock_at_price,
       CAST(coalesce(stock_units, 0) AS BIGINT) AS stock_units
FROM srcs LEFT JOIN s USING (source) LEFT JOIN p USING (source) LEFT JOIN k USING (source)"""

MONTHLY_KPIS_SQL = W + """
keys AS (SELECT source, month_key FROM sales WHERE month_key IS NOT NULL
         UNION SELECT source, month_key FROM purchases WHERE month_key IS NOT NULL),
s AS (SELECT source, month_key, sum(coalesce(line_total, 0)) AS revenue,
             sum(coalesce(unit_profit, 0) * qty) AS profit,
             sum((coalesce(unit_price, 0) - coalesce(unit_cost, 0)) * qty) AS margin,
             count(*) AS sale_lines
      FROM sales WHERE month_key IS NOT NULL GROUP BY ALL),
p AS (SELECT source, month_key, sum(line_cost) AS purchases FROM purchases
      WHERE month_key IS NOT NULL GROUP BY ALL)
SELECT keys.source, keys.month_key,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce(profit, 0) AS DECIMAL(38,6)) AS profit,
       CAST(coalesce(margin, 0) AS DECIMAL(38,6)) AS margin,
       CAST(coalesce(purchases, 0) AS DECIMAL(38,6)) AS purchases,
       CAST(coalesce(sale_lines, 0) AS BIGINT) AS sale_lines
FROM keys LEFT JOIN s USING (source, month_key) LEFT JOIN p USING (source, month_key)"""

AVAILABLE_MONTHS_SQL = W + """
m AS (SELECT DISTINCT source, month_key FROM sales WHERE month_key IS NOT NULL)
SELECT source, month_key,
       CAST(row_number() OVER (PARTITION BY source ORDER BY month_key DESC) AS INTEGER) AS rank
FROM m"""

PRODUCT_PERFORMANCE_SQL = W + """
x AS (SELECT 1)
SELECT source, product,
       CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue,
       CAST(sum(coalesce(unit_profit, 0) * qty) AS DECIMAL(38,6)) AS profit,
       CAST(sum((coalesce(unit_price, 0) - coalesce(unit_cost, 0)) * qty) AS DECIMAL(38,6)) AS margin,
       CAST(sum(qty) AS BIGINT) AS units, count(*) AS lines
FROM sales WHERE product IS NOT NULL GROUP BY source, product"""


def _top_sql(measure_sql: str, measure: str, k: int, extra: str = "") -> str:
    return W + f"""
g AS (SELECT source, product, {measure_sql} AS {measure} {extra}
      FROM sales WHERE product IS NOT NULL GROUP BY source, product),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY {measure} DESC, product) AS INTEGER)
             AS rank FROM g)
SELECT source, rank, product, {measure} {', units' if extra else ''} FROM r WHERE rank <= {k}"""


BEST_SELLERS_SQL = _top_sql("CAST(sum(qty) AS BIGINT)", "units", 5)
TOP_PRODUCTS_BY_UNITS_SQL = _top_sql("CAST(sum(qty) AS BIGINT)", "units", 10)
TOP_PRODUCTS_BY_REVENUE_SQL = _top_sql(
    "CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6))", "revenue", 10,
    ", CAST(sum(qty) AS BIGINT) AS units")
TOP_PRODUCTS_BY_PROFIT_SQL = _top_sql(
    "CAST(sum(coalesce(unit_profit, 0) * qty) AS DECIMAL(38,6))", "profit", 10,
    ", CAST(sum(qty) AS BIGINT) AS units")

MONTHLY_TOP_PRODUCTS_SQL = W + """
g AS (SELECT source, month_key, product,
             CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue,
             CAST(sum(qty) AS BIGINT) AS units
      FROM sales WHERE product IS NOT NULL AND month_key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source, month_key
                                         ORDER BY revenue DESC, product) AS INTEGER) AS rank FROM g)
SELECT source, month_key, rank, product, revenue, units FROM r WHERE rank <= 3"""

_IDLE = """
ls AS (SELECT source, product, max(ts) AS last_sale FROM sales WHERE product IS NOT NULL GROUP BY ALL),
lp AS (SELECT source, product, max(ts) AS last_purchase FROM purchases
       WHERE product IS NOT NULL GROUP BY ALL),
idle AS (
  SELECT st.source, st.row_id, st.product, st.on_hand, last_sale, last_purchase,
         CAST(coalesce(floor((epoch_us(st.exported_at) - epoch_us(last_sale)) / 86400000000.0),
                       floor((epoch_us(st.exported_at) - epoch_us(last_purchase)) / 86400000000.0), 9999) AS BIGINT)
           AS idle_days
  FROM stock st LEFT JOIN ls USING (source, product) LEFT JOIN lp USING (source, product))"""

PRODUCT_IDLE_DAYS_SQL = W + _IDLE + "\nSELECT * FROM idle"

STALE_STOCK_SQL = W + _IDLE + """,
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source
                     ORDER BY idle_days DESC, product ASC NULLS LAST, row_id) AS INTEGER) AS rank
      FROM idle WHERE on_hand > 0)
SELECT source, rank, row_id, product, on_hand, last_sale, last_purchase, idle_days
FROM r WHERE rank <= 10"""

TOP_STOCK_SQL = W + """
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source
                     ORDER BY on_hand DESC, product ASC NULLS LAST, row_id) AS INTEGER) AS rank FROM stock)
SELECT source, rank, row_id, product, on_hand, avg_unit_cost, suggested_price FROM r WHERE rank <= 10"""

STOCK_REPORT_SQL = W + """
x AS (SELECT 1)
SELECT source, row_id,
       row_number() OVER (PARTITION BY source ORDER BY on_hand DESC, product ASC NULLS LAST, row_id)
         AS position,
       product, on_hand, avg_unit_cost, suggested_price,
       CAST(avg_unit_cost * on_hand AS DECIMAL(38,6)) AS value_at_cost,
       CAST(suggested_price * on_hand AS DECIMAL(38,6)) AS value_at_price
FROM stock"""

WEEKLY_REVENUE_SQL = W + """
g AS (SELECT source, CAST(year(ts) AS INTEGER) AS year, CAST(week(ts) AS INTEGER) AS week,
             CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue
      FROM sales GROUP BY ALL),
m AS (SELECT *, CAST(date_trunc('week', make_date(year, 1, 4)) AS DATE) + 7 * (week - 1) AS monday FROM g)
SELECT source, year, week, revenue,
       CASE WHEN year IS NOT NULL AND isoyear(monday) = year
            THEN strftime(monday, '%d/%m') || ' → ' || strftime(monday + 6, '%d/%m') ELSE 'N/A' END AS label
FROM m"""

WEEKLY_REVENUE_ISO_SQL = WEEKLY_REVENUE_SQL.replace("CAST(year(ts) AS INTEGER)", "CAST(isoyear(ts) AS INTEGER)")

SALE_PROFIT_MISMATCH_SQL = W + """
x AS (SELECT 1)
SELECT source, count(*) AS lines,
       count(*) FILTER (WHERE abs(unit_profit - (unit_price - unit_cost)) > 0.01) AS differing,
       CAST(coalesce(sum(coalesce(unit_profit, 0) * qty), 0) AS DECIMAL(38,6)) AS profit,
       CAST(coalesce(sum((coalesce(unit_price, 0) - coalesce(unit_cost, 0)) * qty), 0) AS DECIMAL(38,6))
         AS margin
FROM sales GROUP BY source"""

PRODUCTS_MISSING_FROM_STOCK_SQL = W + """
g AS (SELECT source, product, CAST(sum(qty) AS BIGINT) AS units,
             CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue
      FROM sales WHERE product IS NOT NULL GROUP BY ALL)
SELECT * FROM g WHERE NOT EXISTS (
  SELECT 1 FROM stock s WHERE s.source = g.source AND s.product = g.product)"""

BOUGHT_NEVER_SOLD_SQL = W + """
x AS (SELECT 1)
SELECT source, row_id, product, on_hand FROM stock s
WHERE product IS NOT NULL
  AND EXISTS (SELECT 1 FROM purchases p WHERE p.source = s.source AND p.product = s.product)
  AND NOT EXISTS (SELECT 1 FROM sales l WHERE l.source = s.source AND l.product = s.product)"""

CATALOG_PAGE_SUMMARY_SQL = W + """
c AS (SELECT source, count(*) AS results FROM stock GROUP BY source)
SELECT source, results, CAST(greatest(1, ceil(results / 12)) AS BIGINT) AS pages,
       CAST(least(5, greatest(1, ceil(results / 12))) AS BIGINT) AS page FROM c"""

DUPLICATE_STOCK_PRODUCTS_SQL = W + """
x AS (SELECT 1)
SELECT source, product, count(*) AS rows, list(row_id ORDER BY row_id) AS row_ids,
       list(on_hand ORDER BY row_id) AS on_hand_values
FROM stock WHERE product IS NOT NULL GROUP BY source, product HAVING count(*) >= 2"""

LATEST_EXPORT_PER_SHOP_SQL = """
WITH e AS (SELECT DISTINCT shop, source, exported_at FROM sale_rows
           UNION SELECT DISTINCT shop, source, exported_at FROM purchase_rows
           UNION SELECT DISTINCT shop, source, exported_at FROM stock_rows)
SELECT shop, arg_max(source, (exported_at, source)) AS latest_source,
       max(exported_at) AS exported_at, count(DISTINCT source) AS exports
FROM e GROUP BY shop"""

CURRENT_SALES_MERGE_SQL = W + """
r AS (SELECT *, row_number() OVER (PARTITION BY shop, row_id ORDER BY exported_at DESC, source DESC) AS n
      FROM sales)
SELECT shop, row_id, source, exported_at, ts, month_key, product, qty, unit_price, line_total,
       unit_cost, unit_profit FROM r WHERE n = 1"""

REPEATED_LOAD_ROWS_SQL = """
SELECT 'sale_rows' AS "table", source, row_id, count(*) AS copies FROM sale_rows
GROUP BY source, row_id HAVING count(*) > 1
UNION ALL
SELECT 'purchase_rows', source, row_id, count(*) FROM purchase_rows GROUP BY source, row_id HAVING count(*) > 1
UNION ALL
SELECT 'stock_rows', source, row_id, count(*) FROM stock_rows GROUP BY source, row_id HAVING count(*) > 1"""

EXPORT_CHANGES_SQL = """
WITH rows AS (SELECT DISTINCT source, row_id, sold_on, product, qty, unit_price, line_total,
                     unit_cost, unit_profit FROM sale_rows),
ex AS (SELECT DISTINCT shop, source, exported_at FROM sale_rows),
pairs AS (SELECT shop, source,
                 lag(source) OVER (PARTITION BY shop ORDER BY exported_at, source) AS previous_source
          FROM ex),
p AS (SELECT * FROM pairs WHERE previous_source IS NOT NULL),
cur AS (SELECT p.shop, p.source, p.previous_source, r.* EXCLUDE (source)
        FROM p JOIN rows r ON r.source = p.source),
old AS (SELECT p.shop, p.source, p.previous_source, r.* EXCLUDE (source)
        FROM p JOIN rows r ON r.source = p.previous_source)
SELECT coalesce(cur.shop, old.shop) AS shop, coalesce(cur.source, old.source) AS source,
       coalesce(cur.previous_source, old.previous_source) AS previous_source,
       coalesce(cur.row_id, old.row_id) AS row_id,
       CASE WHEN old.row_id IS NULL THEN 'added' WHEN cur.row_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM cur FULL OUTER JOIN old ON cur.source = old.source AND cur.row_id = old.row_id
WHERE cur.row_id IS NULL OR old.row_id IS NULL
   OR cur.sold_on IS DISTINCT FROM old.sold_on OR cur.product IS DISTINCT FROM old.product
   OR cur.qty IS DISTINCT FROM old.qty OR cur.unit_price IS DISTINCT FROM old.unit_price
   OR cur.line_total IS DISTINCT FROM old.line_total OR cur.unit_cost IS DISTINCT FROM old.unit_cost
   OR cur.unit_profit IS DISTINCT FROM old.unit_profit"""

STOCK_MOVEMENT_BALANCE_SQL = W + """
d AS (SELECT source, product, CAST(ts AS DATE) AS day, qty AS bought, 0 AS sold FROM purchases
      WHERE product IS NOT NULL AND ts IS NOT NULL
      UNION ALL
      SELECT source, product, CAST(ts AS DATE), 0, qty FROM sales
      WHERE product IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT source, product, day, CAST(sum(bought) AS BIGINT) AS bought, CAST(sum(sold) AS BIGINT) AS sold
      FROM d GROUP BY ALL)
SELECT *, CAST(sum(bought - sold) OVER (PARTITION BY source, product ORDER BY day) AS BIGINT) AS balance
FROM g"""

LATE_SALE_ROWS_SQL = W + """
d AS (SELECT source, row_id, ts,
             max(ts) OVER (PARTITION BY source ORDER BY row_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
      FROM sales WHERE ts IS NOT NULL)
SELECT source, row_id, ts, previous_max,
       CAST(floor((epoch_us(previous_max) - epoch_us(ts)) / 86400000000.0) AS BIGINT) AS days_late
FROM d WHERE ts < previous_max - INTERVAL 30 DAY"""

ABC_CLASSIFICATION_SQL = W + """
g AS (SELECT source, product, CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue
      FROM sales WHERE product IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(revenue) OVER (PARTITION BY source ORDER BY revenue DESC, product
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             sum(revenue) OVER (PARTITION BY source) AS total FROM g)
SELECT source, product, revenue,
       CASE WHEN total > 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total > 0 AND CAST(running AS DOUBLE) / CAST(total AS DOUBLE) <= 0.8 THEN 'A'
            WHEN total > 0 AND CAST(running AS DOUBLE) / CAST(total AS DOUBLE) <= 0.95 THEN 'B'
            ELSE 'C' END AS class
FROM c"""

TOP_CUSTOMERS_SQL = W + """
m AS (SELECT *, row_number() OVER (PARTITION BY shop, row_id ORDER BY exported_at DESC, source DESC) AS n
      FROM sales),
c AS (SELECT shop, trim(customer) AS customer, line_total FROM m
      WHERE n = 1 AND customer IS NOT NULL AND trim(customer) <> ''),
g AS (SELECT shop, customer, CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue,
             count(*) AS lines FROM c GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY shop ORDER BY revenue DESC, customer) AS INTEGER)
             AS rank FROM g)
SELECT shop, rank, customer, revenue, lines FROM r WHERE rank <= 10"""

_LATEST_SALES = """
le AS (SELECT shop, arg_max(source, (exported_at, source)) AS source FROM
       (SELECT DISTINCT shop, source, exported_at FROM sale_rows) GROUP BY shop),
ls AS (SELECT s.* FROM sales s JOIN le ON s.source = le.source)"""

SHOP_MONTHLY_REVENUE_SQL = W + _LATEST_SALES + """
SELECT shop, month_key, CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue,
       CAST(sum(qty) AS BIGINT) AS units, count(*) AS lines
FROM ls WHERE month_key IS NOT NULL GROUP BY shop, month_key"""

CHAIN_BEST_SELLERS_SQL = W + _LATEST_SALES + """,
g AS (SELECT product, CAST(sum(qty) AS BIGINT) AS units, count(DISTINCT shop) AS shops
      FROM ls WHERE product IS NOT NULL GROUP BY product),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY units DESC, product) AS INTEGER) AS rank FROM g)
SELECT rank, product, units, shops FROM r WHERE rank <= 20"""

STALE_STOCK_REPORT_SQL = STALE_STOCK_SQL.replace(
    "SELECT source, rank, row_id, product, on_hand, last_sale, last_purchase, idle_days\nFROM r",
    "SELECT source, rank, product, on_hand, coalesce(strftime(last_sale, '%d/%m/%Y'), '—') AS last_sale,"
    " coalesce(strftime(last_purchase, '%d/%m/%Y'), '—') AS last_purchase, idle_days\nFROM r")

_MERGED = """
mg AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shop, row_id
                                                  ORDER BY exported_at DESC, source DESC) AS n
                      FROM sales) WHERE n = 1)"""

PRICE_OUTLIERS_SQL = W + _MERGED + """,
p AS (SELECT * FROM mg WHERE product IS NOT NULL AND unit_price > 0),
m AS (SELECT shop, product, median(CAST(unit_price AS DOUBLE)) AS median FROM p GROUP BY ALL)
SELECT shop, row_id, product, unit_price, median, CAST(unit_price AS DOUBLE) / median AS ratio
FROM p JOIN m USING (shop, product)
WHERE CAST(unit_price AS DOUBLE) > 3 * median OR CAST(unit_price AS DOUBLE) < median / 3"""

PRODUCT_PRICE_HISTORY_SQL = W + _MERGED + """,
p AS (SELECT shop, product, row_id, ts, unit_price,
             lag(unit_price) OVER (PARTITION BY shop, product ORDER BY ts, row_id) AS previous_price,
             row_number() OVER (PARTITION BY shop, product ORDER BY ts, row_id) AS k
      FROM mg WHERE product IS NOT NULL AND ts IS NOT NULL AND unit_price IS NOT NULL)
SELECT shop, product, row_id, ts, unit_price, previous_price FROM p
WHERE k = 1 OR unit_price <> previous_price"""

_ISSUES = f"""
WITH r AS (SELECT DISTINCT * FROM sale_rows),
t AS (SELECT source, row_id, shop,
             coalesce(trim(sold_on) <> '', false) AS has_date,
             {timestamp_sql('sold_on')} AS ts, exported_at,
             coalesce(trim(product) <> '', false) AS has_product,
             coalesce(trim(qty) <> '', false) AS has_qty, {quantity_sql('qty')} AS q,
             coalesce(trim(unit_price) <> '', false) AS has_price, {money_sql('unit_price')} AS price,
             {money_sql('line_total')} AS total
      FROM r),
f AS (SELECT source, row_id, shop, list_filter([
        CASE WHEN NOT has_date THEN 'no_date' END,
        CASE WHEN has_date AND ts IS NULL THEN 'bad_date' END,
        CASE WHEN ts > exported_at THEN 'future_date' END,
        CASE WHEN NOT has_product THEN 'no_product' END,
        CASE WHEN has_qty AND q IS NULL THEN 'bad_qty' END,
        CASE WHEN has_price AND price IS NULL THEN 'bad_price' END,
        CASE WHEN abs(total - price * coalesce(q, 0)) > 0.01 THEN 'total_mismatch' END], lambda x: x IS NOT NULL)
        AS issues
      FROM t)"""

SALE_ROW_ISSUES_SQL = _ISSUES + "\nSELECT source, row_id, shop, issues FROM f WHERE len(issues) > 0"

SOURCE_QUALITY_SUMMARY_SQL = _ISSUES + """
SELECT source, count(*) AS lines,
       count(*) FILTER (WHERE list_contains(issues, 'no_date')) AS no_date,
       count(*) FILTER (WHERE list_contains(issues, 'bad_date')) AS bad_date,
       count(*) FILTER (WHERE list_contains(issues, 'future_date')) AS future_date,
       count(*) FILTER (WHERE list_contains(issues, 'no_product')) AS no_product,
       count(*) FILTER (WHERE list_contains(issues, 'bad_qty')) AS bad_qty,
       count(*) FILTER (WHERE list_contains(issues, 'bad_price')) AS bad_price,
       count(*) FILTER (WHERE list_contains(issues, 'total_mismatch')) AS total_mismatch
FROM f GROUP BY source"""

PURCHASE_TOTAL_MISMATCH_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM purchase_rows),
t AS (SELECT source, row_id, shop, product, {money_sql('total_cost')} AS recorded_total,
             CAST(coalesce({quantity_sql('quantity')}, 0) * coalesce({money_sql('unit_cost')}, 0)
                  AS DECIMAL(38,6)) AS computed_total
      FROM r)
SELECT *, CAST(recorded_total - computed_total AS DECIMAL(38,6)) AS difference FROM t
WHERE recorded_total IS NOT NULL AND abs(recorded_total - computed_total) > 0.01"""

PRODUCT_NAME_VARIANTS_SQL = """
WITH t AS (SELECT DISTINCT 'stock' AS tb, source, row_id, shop, product FROM stock_rows WHERE product IS NOT NULL
           UNION SELECT DISTINCT 'sale', source, row_id, shop, product FROM sale_rows WHERE product IS NOT NULL
           UNION SELECT DISTINCT 'purchase', source, row_id, shop, product FROM purchase_rows
                 WHERE product IS NOT NULL),
n AS (SELECT *, lower(array_to_string(regexp_split_to_array(trim(nfc_normalize(product), ' '), '\\s+'), ' '))
             AS normal FROM t)
SELECT shop, normal, list_sort(list(DISTINCT product)) AS variants, count(*) AS lines
FROM n GROUP BY shop, normal HAVING count(DISTINCT product) >= 2"""

FIFO_PROFIT_SQL = W + """
s AS (SELECT *, sum(qty) OVER (PARTITION BY source, product ORDER BY ts, row_id) AS last_unit FROM sales
      WHERE product IS NOT NULL AND ts IS NOT NULL AND qty > 0),
p AS (SELECT *, sum(qty) OVER (PARTITION BY source, product ORDER BY ts, row_id) AS last_unit FROM purchases
      WHERE product IS NOT NULL AND ts IS NOT NULL AND qty > 0),
shared AS (SELECT s.source, s.row_id, p.unit_cost,
                  least(s.last_unit, p.last_unit) - greatest(s.last_unit - s.qty, p.last_unit - p.qty) AS units
           FROM s JOIN p ON s.source = p.source AND s.product = p.product
                        AND s.last_unit - s.qty < p.last_unit AND p.last_unit - p.qty < s.last_unit),
m AS (SELECT source, row_id, sum(units) AS matched, sum(units * unit_cost) AS cost FROM shared GROUP BY ALL),
f AS (SELECT s.*, qty - coalesce(matched, 0) AS unmatched,
             coalesce(cost, 0) + (qty - coalesce(matched, 0)) * coalesce(unit_cost, 0) AS fifo_cost
      FROM s LEFT JOIN m USING (source, row_id))
SELECT source, row_id, product, ts, qty, CAST(unmatched AS BIGINT), CAST(fifo_cost AS DECIMAL(38,6)),
       CAST(coalesce(line_total, 0) - fifo_cost AS DECIMAL(38,6)) FROM f"""

ASSORTMENT_GAPS_SQL = W + """
e AS (SELECT shop, source, exported_at FROM sale_rows UNION SELECT shop, source, exported_at FROM purchase_rows
      UNION SELECT shop, source, exported_at FROM stock_rows),
latest AS (SELECT shop, arg_max(source, (exported_at, source)) AS source FROM e GROUP BY shop),
named AS (SELECT shop, product, qty AS units, true AS sold FROM sales SEMI JOIN latest USING (source)
          UNION ALL SELECT shop, product, 0, false FROM stock SEMI JOIN latest USING (source)),
carried AS (SELECT shop, lower(array_to_string(regexp_split_to_array(trim(nfc_normalize(product), ' '), '\\s+'), ' ')) AS product,
                   units, sold FROM named WHERE product IS NOT NULL),
ranking AS (SELECT product, count(DISTINCT shop) AS shops, sum(units) AS units FROM carried
            WHERE sold AND product <> '' GROUP BY product),
missing AS (SELECT latest.shop, ranking.* FROM latest CROSS JOIN ranking ANTI JOIN carried USING (shop, product)),
r AS (SELECT *, row_number() OVER (PARTITION BY shop ORDER BY shops DESC, units DESC, product) AS rank FROM missing)
SELECT shop, rank, product, shops, CAST(units AS BIGINT) FROM r WHERE rank <= 10"""
