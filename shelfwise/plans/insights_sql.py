"""Reference SQL (DuckDB dialect) for the jobs of :mod:`shelfwise.plans.insights`.

Each constant is a complete statement over the raw tables, written for clarity
and not for speed. Tests compare the jobs with them.
"""

from __future__ import annotations

from shelfwise.plans.reports_sql import W


def normal_sql(col: str) -> str:
    """A product name in normal form: trimmed, single spaces, lower case."""
    return f"lower(array_to_string(regexp_split_to_array(trim(nfc_normalize({col}), ' '), '\\s+'), ' '))"


_LATEST = """
e AS (SELECT shop, source, exported_at FROM sale_rows UNION SELECT shop, source, exported_at FROM purchase_rows
      UNION SELECT shop, source, exported_at FROM stock_rows),
latest AS (SELECT shop, arg_max(source, (exported_at, source)) AS source, max(exported_at) AS as_of FROM e GROUP BY shop)"""

_MERGED = f"""
m AS (SELECT * REPLACE ({normal_sql('product')} AS product, trim(customer) AS customer) FROM sales
      QUALIFY row_number() OVER (PARTITION BY shop, row_id ORDER BY exported_at DESC, source DESC) = 1)"""

STOCKOUT_LOSSES_SQL = W + _MERGED + f""",
s AS (SELECT shop, product, ts, coalesce(line_total, 0) AS amount FROM m WHERE qty > 0 AND ts IS NOT NULL AND product <> ''),
k AS (SELECT shop, {normal_sql('product')} AS product, exported_at AS t, sum(on_hand) AS units FROM stock GROUP BY ALL),
n AS (SELECT *, lag(t) OVER w AS before, lead(t) OVER w AS after, units <= 0 AS out,
             coalesce(lag(units <= 0) OVER w, false) AS was_out
      FROM k WHERE product <> '' WINDOW w AS (PARTITION BY shop, product ORDER BY t)),
g AS (SELECT *, sum(CASE WHEN out AND NOT was_out THEN 1 ELSE 0 END) OVER (PARTITION BY shop, product ORDER BY t) AS run FROM n),
r AS (SELECT shop, product, min(t) AS first_at, arg_min(coalesce(before, TIMESTAMP '0001-01-01'), t) AS before, arg_max(coalesce(after, TIMESTAMP '9999-01-01'), t) AS after
      FROM g WHERE out GROUP BY shop, product, run),
p AS (SELECT shop, product,
             coalesce((SELECT max(ts) FROM s WHERE s.shop = r.shop AND s.product = r.product AND ts <= first_at AND ts > before), first_at) AS out_from,
             CASE WHEN after > TIMESTAMP '9000-01-01' THEN (SELECT max(exported_at) FROM stock WHERE stock.shop = r.shop) ELSE after END AS out_to,
             after > TIMESTAMP '9000-01-01' AS still_out FROM r),
f AS (SELECT *, coalesce((SELECT sum(amount) FROM s WHERE s.shop = p.shop AND s.product = p.product AND ts < out_from
                                 AND ts >= out_from - INTERVAL 90 DAY), 0) AS basis,
             coalesce((SELECT sum(amount) FROM s WHERE s.shop = p.shop AND s.product = p.product AND ts > out_from AND ts <= out_to), 0) AS sold
      FROM p)
SELECT shop, product, out_from, out_to, still_out,
       greatest(CAST(basis AS DOUBLE) / 90 * (epoch_us(out_to) - epoch_us(out_from)) / 86400000000 - CAST(sold AS DOUBLE), 0) AS lost_revenue
FROM f"""

CUSTOMER_SUGGESTIONS_SQL = W + _MERGED + """,
b AS (SELECT DISTINCT shop, customer, product FROM m WHERE qty > 0 AND customer <> '' AND product <> ''),
n AS (SELECT shop, product, count(*) AS n FROM b GROUP BY ALL),
l AS (SELECT x.shop, x.product, y.product AS other, count(*) / sqrt(any_value(nx.n) * any_value(ny.n)) AS likeness
      FROM b x JOIN b y ON x.shop = y.shop AND x.customer = y.customer AND x.product <> y.product
      JOIN n nx ON nx.shop = x.shop AND nx.product = x.product JOIN n ny ON ny.shop = y.shop AND ny.product = y.product GROUP BY ALL),
c AS (SELECT b.shop, b.customer, l.other AS product, round(sum(likeness), 6) AS score FROM b JOIN l USING (shop, product) GROUP BY ALL),
r AS (SELECT shop, customer, CAST(row_number() OVER (PARTITION BY shop, customer ORDER BY score DESC, product) AS INTEGER) AS rank, product, score
      FROM c ANTI JOIN b USING (shop, customer, product) WHERE score > 0)
SELECT * FROM r WHERE rank <= 10"""

_WORDS = "regexp_extract_all(regexp_replace(strip_accents(lower({})), '\\p{{M}}', '', 'g'), '[\\p{{L}}\\p{{Nd}}]+')"

PRODUCT_SEARCH_SQL = "WITH " + _LATEST + f""",
q AS (SELECT unnest(['capa silicone preto', 'cabo usb-c 2m', 'fone sem fio', 'pelicula', 'carregador turbo veicular']) AS search),
qw AS (SELECT DISTINCT search, unnest({_WORDS.format('search')}) AS word FROM q),
d AS (SELECT DISTINCT s.shop, product FROM stock_rows s SEMI JOIN latest USING (source) WHERE product IS NOT NULL),
w AS (SELECT *, {_WORDS.format('product')} AS words FROM d),
a AS (SELECT shop, count(*) AS names, avg(len(words)) AS mean FROM w GROUP BY shop),
f AS (SELECT shop, product, word, len(words) AS length, len(list_filter(words, lambda x: x = word)) AS times FROM w JOIN qw ON list_contains(words, word)
      GROUP BY ALL),
h AS (SELECT shop, word, count(*) AS holders FROM f GROUP BY ALL),
s AS (SELECT shop, search, product, round(sum(ln(1 + (names - holders + 0.5) / (holders + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean)), 6) AS score
      FROM f JOIN qw USING (word) JOIN h USING (shop, word) JOIN a USING (shop) GROUP BY ALL),
r AS (SELECT shop, search, CAST(row_number() OVER (PARTITION BY shop, search ORDER BY score DESC, product) AS INTEGER) AS rank, product, score FROM s WHERE score > 0)
SELECT * FROM r WHERE rank <= 10"""

# Exact counts, of which the job returns estimates.
CUSTOMER_REACH_SQL = W + _MERGED + """,
c AS (SELECT DISTINCT shop, month_key, customer FROM m WHERE month_key IS NOT NULL AND customer <> ''),
k AS (SELECT DISTINCT shop, month_key FROM c)
SELECT a.shop, a.month_key AS first_month, b.month_key AS last_month, count(DISTINCT customer) AS customers
FROM k a JOIN k b ON a.shop = b.shop AND a.month_key <= b.month_key
JOIN c ON c.shop = a.shop AND c.month_key BETWEEN a.month_key AND b.month_key GROUP BY ALL"""

REORDER_PLAN_SQL = W + _LATEST + f""",
s AS (SELECT l.shop, {normal_sql('product')} AS product, sum(qty) AS units_sold FROM sales JOIN latest l USING (source)
      WHERE ts > as_of - INTERVAL 90 DAY AND ts <= as_of GROUP BY ALL),
k AS (SELECT l.shop, {normal_sql('product')} AS product, greatest(sum(on_hand), 0) AS on_hand,
             max(CASE WHEN avg_unit_cost > 0 THEN avg_unit_cost END) AS usual FROM stock JOIN latest l USING (source) GROUP BY ALL),
p AS (SELECT l.shop, {normal_sql('product')} AS product, arg_max(unit_cost, (ts, row_id)) AS last_cost FROM purchases JOIN latest l USING (source)
      WHERE ts <= as_of AND unit_cost > 0 GROUP BY ALL),
o AS (SELECT shop, product, CAST(units_sold AS BIGINT) AS units_sold, CAST(coalesce(on_hand, 0) AS BIGINT) AS on_hand,
             CAST(ceil(units_sold / 3) - coalesce(on_hand, 0) AS BIGINT) AS order_units, coalesce(last_cost, usual) AS unit_cost
      FROM s LEFT JOIN k USING (shop, product) LEFT JOIN p USING (shop, product) WHERE product <> '')
SELECT *, CAST(order_units * unit_cost AS DECIMAL(38,6)) AS order_cost FROM o WHERE order_units > 0"""

STOCK_AGE_SQL = W + """
k AS (SELECT source, product, exported_at, sum(on_hand) AS on_hand, max(avg_unit_cost) AS usual FROM stock WHERE product IS NOT NULL
      GROUP BY ALL HAVING sum(on_hand) > 0),
b AS (SELECT k.*, p.row_id, p.ts, p.qty, p.unit_cost,
             coalesce(sum(p.qty) OVER (PARTITION BY k.source, k.product ORDER BY p.ts DESC, p.row_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
      FROM k JOIN purchases p ON p.source = k.source AND p.product = k.product AND p.qty > 0 AND p.ts <= k.exported_at),
u AS (SELECT *, least(qty, on_hand - newer) AS units FROM b WHERE newer < on_hand),
t AS (SELECT source, product, sum(units) AS known FROM u GROUP BY ALL)
SELECT source, product, row_id, ts AS bought_at, CAST(floor((epoch_us(exported_at) - epoch_us(ts)) / 86400000000) AS BIGINT) AS age_days,
       CAST(units AS BIGINT) AS units, CAST(units * unit_cost AS DECIMAL(38,6)) AS value FROM u
UNION ALL
SELECT source, product, NULL, NULL, NULL, CAST(on_hand - coalesce(known, 0) AS BIGINT), CAST((on_hand - coalesce(known, 0)) * usual AS DECIMAL(38,6))
FROM k LEFT JOIN t USING (source, product) WHERE on_hand > coalesce(known, 0)"""
