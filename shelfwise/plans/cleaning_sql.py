"""Reference SQL (DuckDB dialect) for the cleaning rules.

These statements restate, in plain SQL over the raw tables, what the
Spark cleaning jobs compute. Tests run them in DuckDB and compare results;
the fragments below are also the first CTEs of the report SQL.
"""

from __future__ import annotations


def money_sql(col: str) -> str:
    """Money text to DECIMAL(18,6) by the sheet money rule."""
    kept = f"regexp_replace({col}, '[^0-9.,-]', '', 'g')"
    dotted = f"replace({kept}, ',', '.')"
    return (
        f"TRY_CAST(CASE WHEN {kept} LIKE '%.%' AND {kept} LIKE '%,%' "
        f"THEN replace(replace({kept}, '.', ''), ',', '.') "
        f"WHEN length({dotted}) - length(replace({dotted}, '.', '')) > 1 "
        f"THEN replace({dotted}, '.', '') ELSE {dotted} END AS DECIMAL(18,6))"
    )


def quantity_sql(col: str) -> str:
    """Quantity text to BIGINT: digits and minus signs only."""
    return f"TRY_CAST(regexp_replace({col}, '[^0-9-]', '', 'g') AS BIGINT)"


def timestamp_sql(col: str) -> str:
    """Date text to TIMESTAMP by the ordered list of typed date forms."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
        f"THEN coalesce(try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%d/%m/%Y')) "
        f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{2}}') "
        f"THEN coalesce(try_strptime({t}, '%m/%d/%y'), try_strptime({t}, '%d/%m/%y')) END"
    )


def _blankish(col: str) -> str:
    return f"coalesce(trim({col}) <> '', false)"


# CTE bodies: typed tables named sales, purchases and stock.
CLEAN_SALES_CTE = f"""
sale_copy AS (SELECT DISTINCT * FROM sale_rows),
sale_presence AS (
  SELECT source, bool_or({_blankish('line_total')}) AS has_total,
         bool_or({_blankish('unit_profit')}) AS has_profit
  FROM sale_rows GROUP BY source),
sale_typed AS (
  SELECT r.source, r.row_id, r.shop, r.exported_at, {timestamp_sql('r.sold_on')} AS ts, r.product,
         coalesce({quantity_sql('r.qty')}, 0) AS qty,
         {money_sql('r.unit_price')} AS unit_price,
         {money_sql('r.line_total')} AS total_text,
         {money_sql('r.unit_cost')} AS unit_cost,
         {money_sql('r.unit_profit')} AS profit_text,
         p.has_total, p.has_profit, r.customer
  FROM sale_copy r JOIN sale_presence p USING (source)),
sales AS (
  SELECT source, row_id, shop, exported_at, ts, strftime(ts, '%Y-%m') AS month_key, product, qty,
         unit_price,
         CASE WHEN has_total THEN total_text
              ELSE TRY_CAST(coalesce(unit_price, 0) * qty AS DECIMAL(18,6)) END AS line_total,
         unit_cost,
         CASE WHEN has_profit THEN profit_text
              ELSE TRY_CAST(coalesce(unit_price, 0) - coalesce(unit_cost, 0) AS DECIMAL(18,6)) END
           AS unit_profit,
         customer
  FROM sale_typed)"""

CLEAN_PURCHASES_CTE = f"""
purchase_copy AS (SELECT DISTINCT * FROM purchase_rows),
purchases AS (
  SELECT source, row_id, shop, exported_at, ts, strftime(ts, '%Y-%m') AS month_key, product, qty,
         unit_cost, CAST(qty * unit_cost AS DECIMAL(38,6)) AS line_cost
  FROM (SELECT source, row_id, shop, exported_at, {timestamp_sql('bought_on')} AS ts, product,
               coalesce({quantity_sql('quantity')}, 0) AS qty,
               coalesce({money_sql('unit_cost')}, 0) AS unit_cost
        FROM purchase_copy))"""

CLEAN_STOCK_CTE = f"""
stock_copy AS (SELECT DISTINCT * FROM stock_rows),
stock AS (
  SELECT source, row_id, shop, exported_at, product,
         coalesce({quantity_sql('on_hand')}, 0) AS on_hand,
         coalesce({money_sql('avg_unit_cost')}, 0) AS avg_unit_cost,
         coalesce({money_sql('suggested_price')}, 0) AS suggested_price
  FROM stock_copy)"""

ALL_CLEAN_CTES = "WITH " + ",".join([CLEAN_SALES_CTE, CLEAN_PURCHASES_CTE, CLEAN_STOCK_CTE])

CLEAN_SALE_ROWS_SQL = ("WITH " + CLEAN_SALES_CTE + """
SELECT source, row_id, shop, exported_at, ts, month_key, product, qty, unit_price, line_total,
       unit_cost, unit_profit FROM sales""")

CLEAN_PURCHASE_ROWS_SQL = "WITH " + CLEAN_PURCHASES_CTE + "\nSELECT * FROM purchases"

CLEAN_STOCK_ROWS_SQL = "WITH " + CLEAN_STOCK_CTE + "\nSELECT * FROM stock"
