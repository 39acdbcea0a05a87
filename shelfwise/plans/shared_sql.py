"""Reference SQL (DuckDB dialect) for the shared-store jobs of :mod:`shelfwise.plans.shared`.

Statements run over the ``part`` and ``lineitem`` tables registered as views.
"""

from __future__ import annotations

SHARED_VIEWS_CTE = """
WITH item AS (
  SELECT p_partkey, p_size, p_name || ' ' || CAST(p_partkey AS VARCHAR) AS product,
         CAST(p_retailprice AS DECIMAL(10,2)) AS price,
         CAST(p_retailprice AS DECIMAL(10,2)) * CAST(40 + p_partkey % 60 AS DECIMAL(2,0)) * 0.01 AS cost
  FROM part),
movement AS (
  SELECT ((l_orderkey * 10 + l_linenumber) * 100000 + l_partkey) * 1000000
           + (year(l_shipdate) - 1990) * 10000 + month(l_shipdate) * 100 + day(l_shipdate) AS row_id,
         l_shipdate AS ts, product, p_partkey, l_returnflag, cost,
         1 + CAST(l_quantity AS BIGINT) % 2 AS qty,
         price * (1 - CAST(l_discount AS DECIMAL(3,2))) AS paid
  FROM lineitem JOIN item ON l_partkey = p_partkey),
stock AS (
  SELECT p_partkey AS row_id, product, CAST(p_size - 2 AS BIGINT) AS on_hand,
         CAST(cost AS DECIMAL(18,6)) AS avg_unit_cost, CAST(price AS DECIMAL(18,6)) AS suggested_price
  FROM item),
sales AS (
  SELECT row_id, ts, substr(CAST(ts AS VARCHAR), 1, 7) AS month_key, product, qty,
         CAST(paid AS DECIMAL(18,6)) AS unit_price, CAST(paid * qty AS DECIMAL(18,6)) AS line_total,
         CAST(cost AS DECIMAL(18,6)) AS unit_cost, CAST(paid - cost AS DECIMAL(18,6)) AS unit_profit
  FROM movement WHERE l_returnflag <> 'R' AND p_partkey % 23 <> 0),
purchases AS (
  SELECT row_id, ts, substr(CAST(ts AS VARCHAR), 1, 7) AS month_key, product, qty,
         CAST(cost AS DECIMAL(18,6)) AS unit_cost, CAST(cost * qty AS DECIMAL(18,6)) AS line_cost
  FROM movement WHERE l_returnflag = 'R' AND p_partkey % 29 <> 0)"""

SHARED_STOCK_VIEW_SQL = SHARED_VIEWS_CTE + "\nSELECT * FROM stock"
SHARED_SALES_VIEW_SQL = SHARED_VIEWS_CTE + "\nSELECT * FROM sales"
SHARED_PURCHASES_VIEW_SQL = SHARED_VIEWS_CTE + "\nSELECT * FROM purchases"

SHARED_AS_OF_SQL = "TIMESTAMP '2001-11-05 12:00:00'"

SHARED_STALE_STOCK_SQL = SHARED_VIEWS_CTE + f""",
ls AS (SELECT product, max(ts) AS last_sale FROM sales WHERE product IS NOT NULL GROUP BY product),
lp AS (SELECT product, max(ts) AS last_purchase FROM purchases WHERE product IS NOT NULL GROUP BY product),
idle AS (
  SELECT st.row_id, st.product, st.on_hand, last_sale, last_purchase,
         CAST(coalesce(floor((epoch_us({SHARED_AS_OF_SQL}) - epoch_us(last_sale)) / 86400000000.0),
                       floor((epoch_us({SHARED_AS_OF_SQL}) - epoch_us(last_purchase)) / 86400000000.0),
                       9999) AS BIGINT) AS idle_days
  FROM stock st LEFT JOIN ls USING (product) LEFT JOIN lp USING (product)),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY idle_days DESC, product ASC NULLS LAST, row_id) AS INTEGER)
             AS rank FROM idle WHERE on_hand > 0)
SELECT rank, row_id, product, on_hand, last_sale, last_purchase, idle_days FROM r WHERE rank <= 10"""

SHARED_MONTH_KPIS_SQL = SHARED_VIEWS_CTE + """
SELECT CAST(coalesce((SELECT sum(coalesce(line_total, 0)) FROM sales WHERE month_key = '2001-06'), 0)
            AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce((SELECT sum(coalesce(unit_profit, 0) * qty) FROM sales WHERE month_key = '2001-06'), 0)
            AS DECIMAL(38,6)) AS profit,
       CAST(coalesce((SELECT sum(line_cost) FROM purchases WHERE month_key = '2001-06'), 0)
            AS DECIMAL(38,6)) AS purchases,
       CAST(coalesce((SELECT sum(avg_unit_cost * on_hand) FROM stock), 0) AS DECIMAL(38,6)) AS stock_at_cost,
       CAST(coalesce((SELECT sum(suggested_price * on_hand) FROM stock), 0) AS DECIMAL(38,6))
         AS stock_at_price,
       CAST(coalesce((SELECT sum(on_hand) FROM stock), 0) AS BIGINT) AS stock_units"""

SHARED_BEST_SELLERS_SQL = SHARED_VIEWS_CTE + """,
g AS (SELECT product, CAST(sum(qty) AS BIGINT) AS units FROM sales WHERE product IS NOT NULL GROUP BY product),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY units DESC, product) AS INTEGER) AS rank FROM g)
SELECT rank, product, units FROM r WHERE rank <= 5"""

SHARED_WEEKLY_REVENUE_SQL = SHARED_VIEWS_CTE + """,
g AS (SELECT CAST(year(ts) AS INTEGER) AS year, CAST(week(ts) AS INTEGER) AS week,
             CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue FROM sales GROUP BY ALL),
m AS (SELECT *, CAST(date_trunc('week', make_date(year, 1, 4)) AS DATE) + 7 * (week - 1) AS monday FROM g)
SELECT year, week, revenue,
       CASE WHEN year IS NOT NULL AND isoyear(monday) = year
            THEN strftime(monday, '%d/%m') || ' → ' || strftime(monday + 6, '%d/%m') ELSE 'N/A' END AS label
FROM m"""
