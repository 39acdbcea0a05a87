"""Reference SQL (DuckDB dialect) for the catalog, the ledger and the opening figures.

Each constant is a complete statement over the raw tables. Tests compare the
jobs with them.
"""

from __future__ import annotations

from shelfwise.plans.cleaning_sql import quantity_sql
from shelfwise.plans.reports_sql import CURRENT_SALES_MERGE_SQL, KPI_SUMMARY_SQL, W
from shelfwise.plans.shared_sql import SHARED_AS_OF_SQL, SHARED_VIEWS_CTE

# A card for every row of the CTE stock_of, from the lines in sales_of and purchases_of.
_CARDS = """
su AS (SELECT source, product, sum(qty) AS units, max(ts) AS last_sale FROM sales_of WHERE product IS NOT NULL GROUP BY ALL),
pu AS (SELECT source, product, max(ts) AS last_purchase FROM purchases_of WHERE product IS NOT NULL GROUP BY ALL),
c0 AS (SELECT k.*, coalesce(units, 0) AS units_sold, last_sale, last_purchase, su.source IS NOT NULL AS has_sale, pu.source IS NOT NULL AS has_purchase,
              floor((epoch_us(exported_at) - epoch_us(last_sale)) / 86400000000.0) AS since_sale,
              floor((epoch_us(exported_at) - epoch_us(last_purchase)) / 86400000000.0) AS since_purchase
       FROM stock_of k LEFT JOIN su USING (source, product) LEFT JOIN pu USING (source, product)),
stale10 AS (SELECT source, product FROM c0 WHERE on_hand > 0
            QUALIFY row_number() OVER (PARTITION BY source ORDER BY coalesce(since_sale, since_purchase, 9999) DESC, product ASC NULLS LAST, row_id) <= 10),
best5 AS (SELECT source, product FROM su QUALIFY row_number() OVER (PARTITION BY source ORDER BY units DESC, product) <= 5),
c1 AS (SELECT *, CASE WHEN on_hand > 0 THEN CAST(since_sale AS BIGINT) END AS days_since_sale,
              (source, product) IN (SELECT (source, product) FROM stale10 WHERE product IS NOT NULL) AND product IS NOT NULL AS is_stale,
              (source, product) IN (SELECT (source, product) FROM best5) AND product IS NOT NULL AS is_best,
              regexp_extract_all(coalesce(product, ''), '\\S+') AS words FROM c0),
cards AS (
  SELECT source, row_id, product,
         CASE WHEN len(words) = 0 THEN '—' ELSE upper(left(words[1], 1) || coalesce(left(words[2], 1), '')) END AS initials,
         on_hand, CAST(units_sold AS BIGINT) AS units_sold, suggested_price, avg_unit_cost, last_purchase, days_since_sale,
         CASE WHEN days_since_sale >= 60 THEN 'critical' WHEN days_since_sale >= 30 THEN 'warning' WHEN days_since_sale >= 7 THEN 'watch'
              WHEN days_since_sale IS NOT NULL THEN 'fresh' END AS recency,
         list_filter([CASE WHEN on_hand <= 3 THEN 'low_stock' END, CASE WHEN units_sold >= 15 THEN 'fast_moving' END,
                      CASE WHEN units_sold = 0 AND has_purchase AND NOT has_sale THEN 'never_sold' END, CASE WHEN is_stale THEN 'stale' END,
                      CASE WHEN is_best THEN 'best_seller' END], lambda badge: badge IS NOT NULL) AS badges,
         CASE WHEN is_stale THEN 'stale' WHEN is_best THEN 'best_seller' END AS highlight, has_sale, has_purchase
  FROM c1)"""

_CATALOG = W + "stock_of AS (FROM stock), sales_of AS (FROM sales), purchases_of AS (FROM purchases)," + _CARDS

PRODUCT_CATALOG_SQL = _CATALOG + "\nSELECT * EXCLUDE (has_sale, has_purchase) FROM cards"

CATALOG_SEARCH_SQL = PRODUCT_CATALOG_SQL + " WHERE lower(product) LIKE '%película%' OR lower(product) LIKE '%fone%'"

CATALOG_LOW_STOCK_SELLING_SQL = _CATALOG + """
SELECT source, row_id, product, on_hand, units_sold, days_since_sale, recency FROM cards WHERE on_hand <= 3 AND units_sold > 0"""

CATALOG_OVERSTOCK_UNSOLD_SQL = _CATALOG + """
SELECT source, row_id, product, on_hand, suggested_price, last_purchase, badges FROM cards WHERE on_hand >= 20 AND units_sold = 0"""

CATALOG_PAGE_SQL = _CATALOG + """,
n AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY product ASC NULLS LAST, row_id) AS position,
             least(2, ceil(count(*) OVER (PARTITION BY source) / 12)) AS page FROM cards)
SELECT source, CAST(page AS INTEGER), position, row_id, product, on_hand, units_sold, suggested_price, badges, highlight
FROM n WHERE position > (page - 1) * 12 AND position <= page * 12"""

CATALOG_BY_LAST_PURCHASE_SQL = _CATALOG + """
SELECT source, row_number() OVER (PARTITION BY source ORDER BY last_purchase ASC NULLS LAST, product ASC NULLS LAST, row_id) AS position,
       row_id, product, on_hand, last_purchase FROM cards"""

SALE_RECENCY_BANDS_SQL = _CATALOG + """
SELECT source, recency, count(*) AS rows, CAST(sum(on_hand) AS BIGINT) AS units FROM cards WHERE recency IS NOT NULL GROUP BY ALL"""

_SHARED_CATALOG = SHARED_VIEWS_CTE + f""",
stock_of AS (SELECT 'shared' AS source, {SHARED_AS_OF_SQL} AS exported_at, * FROM stock),
sales_of AS (SELECT 'shared' AS source, * FROM sales), purchases_of AS (SELECT 'shared' AS source, * FROM purchases),""" + _CARDS

SHARED_CATALOG_SQL = _SHARED_CATALOG + "\nSELECT * EXCLUDE (source, has_sale, has_purchase) FROM cards"

SHARED_STOCK_FILTER_COUNTS_SQL = _SHARED_CATALOG + """
SELECT count(*) FILTER (on_hand <= 3), count(*) FILTER (on_hand >= 20), count(*) FILTER (units_sold = 0),
       count(*) FILTER (on_hand > 0 AND NOT has_sale AND NOT has_purchase) FROM cards"""

SALES_LEDGER_SQL = W + """
t AS (SELECT source, row_id, any_value(struct_pack(makeup, profit_pct, status, customer, note)) AS texts FROM sale_rows GROUP BY ALL)
SELECT source, row_id, row_number() OVER (PARTITION BY source ORDER BY ts DESC NULLS LAST, row_id) AS position, ts, product, qty, unit_price,
       line_total, unit_cost, unit_profit, CAST((coalesce(unit_price, 0) - coalesce(unit_cost, 0)) * qty AS DECIMAL(38,6)) AS line_margin,
       texts.makeup, texts.profit_pct, texts.status, texts.customer, texts.note
FROM sales JOIN t USING (source, row_id)"""

STOCK_SHEET_RECONCILIATION_SQL = W + f"""
k AS (SELECT source, product, arg_min(coalesce(sold, ''), row_id) AS sold FROM stock_rows WHERE product IS NOT NULL GROUP BY ALL),
u AS (SELECT source, product, sum(qty) AS units FROM sales GROUP BY ALL)
SELECT source, product, {quantity_sql('sold')} AS sold_recorded, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       coalesce({quantity_sql('sold')} = coalesce(units, 0), false) AS matches
FROM k LEFT JOIN u USING (source, product)"""

DEFAULT_MONTH_KPIS_SQL = W + f"""
e AS (SELECT source, strftime(exported_at, '%Y-%m') AS own FROM (FROM (SELECT source, exported_at FROM sales) UNION FROM (SELECT source, exported_at FROM stock)
                                                                 UNION FROM (SELECT source, exported_at FROM purchases))),
o AS (SELECT source, CASE WHEN (source, own) IN (SELECT (source, month_key) FROM sales WHERE month_key IS NOT NULL) THEN own END AS month FROM e),
s AS (SELECT source, sum(coalesce(line_total, 0)) AS revenue, sum(coalesce(unit_profit, 0) * qty) AS profit
      FROM sales JOIN o USING (source) WHERE month IS NULL OR month_key = month GROUP BY source),
p AS (SELECT source, sum(line_cost) AS purchases FROM purchases JOIN o USING (source) WHERE month IS NULL OR month_key = month GROUP BY source),
k AS ({KPI_SUMMARY_SQL})
SELECT source, month, CAST(coalesce(s.revenue, 0) AS DECIMAL(38,6)), CAST(coalesce(s.profit, 0) AS DECIMAL(38,6)),
       CAST(coalesce(p.purchases, 0) AS DECIMAL(38,6)), k.stock_at_cost, k.stock_at_price, k.stock_units
FROM o LEFT JOIN s USING (source) LEFT JOIN p USING (source) JOIN k USING (source)"""


def _reais(figure: str) -> str:
    return f"'R$ ' || replace(format('{{:,.0f}}', CAST({figure} AS DOUBLE)), ',', '.') AS {figure}"


KPI_SUMMARY_FORMATTED_SQL = (f"SELECT source, {_reais('revenue')}, {_reais('profit')}, {_reais('purchases')}, {_reais('stock_at_cost')}, "
                             f"{_reais('stock_at_price')}, CAST(stock_units AS VARCHAR) AS stock_units FROM ({KPI_SUMMARY_SQL})")

DAILY_REVENUE_SQL = f"""
SELECT shop, CAST(ts AS DATE) AS day, CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue, CAST(sum(qty) AS BIGINT) AS units, count(*) AS lines
FROM ({CURRENT_SALES_MERGE_SQL}) WHERE ts IS NOT NULL GROUP BY ALL"""

SHOP_WEEKLY_REVENUE_SQL = f"""
SELECT shop, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(week(ts) AS INTEGER) AS week, CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS revenue,
       count(*) AS lines
FROM ({CURRENT_SALES_MERGE_SQL}) WHERE ts IS NOT NULL GROUP BY ALL"""
