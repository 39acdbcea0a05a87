"""Approximate answers with bounded memory per group, and random audit samples.

* distinct customers use HyperLogLog sketches (``hll_sketch_agg``),
* price quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``),
* heavy product names use exact map-side sums per name, which are small
  after aggregation, then keep names at or above a share of all units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.measures import known_products, zsum
from shelfwise.operators.sales import by_customer

# Size of the distinct-count sketch as a power of two: errors stay under 1%, and
# small groups are counted exactly.
DISTINCT_BITS = 14
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(merged_with_customer: DataFrame) -> DataFrame:
    """Estimated distinct customer names per shop and month."""
    named = (merged_with_customer.where(F.col("month_key").isNotNull())
             .withColumn("customer", F.trim("customer"))
             .where(F.col("customer").isNotNull() & (F.col("customer") != "")))
    return named.groupBy("shop", "month_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer", DISTINCT_BITS)).cast("double").alias("customers_estimate"))


def monthly_customers(merged_with_customer: DataFrame) -> DataFrame:
    """A sketch of the customers of each shop and month (``shop, month_key, customers``), from which spans are answered."""
    named = by_customer(merged_with_customer.where("month_key IS NOT NULL"))
    return named.groupBy("shop", "month_key").agg(F.hll_sketch_agg("customer", DISTINCT_BITS).alias("customers"))


def customer_reach(monthly: DataFrame) -> DataFrame:
    """Estimated distinct customers of each shop over every span between two of its months.

    ``monthly`` is the result of :func:`monthly_customers`. The spans that
    begin with one month are answered by adding the following sketches one by
    one. A shop has one row for each month, so they fit together in a row.
    """
    months = monthly.groupBy("shop").agg(F.array_sort(F.collect_list(F.struct("month_key", "customers"))).alias("months"))
    spans = F.expr("""
        flatten(transform(sequence(1, size(months)), first -> aggregate(
            slice(months, first, size(months)),
            named_struct('all', CAST(NULL AS binary), 'spans', CAST(array() AS array<struct<first_month: string, last_month: string, customers_estimate: double>>)),
            (known, month) -> named_struct(
                'all', coalesce(hll_union(known.all, month.customers), month.customers),
                'spans', concat(known.spans, array(named_struct(
                    'first_month', months[first - 1].month_key, 'last_month', month.month_key, 'customers_estimate',
                    CAST(hll_sketch_estimate(coalesce(hll_union(known.all, month.customers), month.customers)) AS double))))),
            known -> known.spans)))""")
    return months.select("shop", F.inline(spans))


def approx_price_quantiles(merged: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile selling price per shop and product."""
    priced = known_products(merged).where(F.col("unit_price").isNotNull())
    q = F.percentile_approx(F.col("unit_price").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (priced.groupBy("shop", "product").agg(q.alias("_q"))
            .select("shop", "product", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_products(latest_sales: DataFrame, share: float = 0.001) -> DataFrame:
    """Product names holding at least ``share`` of all units sold across shops.

    Units are summed per name with map-side aggregation; the total is one
    more aggregate of those sums, attached as a single-row broadcast.
    """
    per_name = known_products(latest_sales).groupBy("product").agg(
        zsum("qty", "bigint").alias("units"))
    total = per_name.groupBy(F.lit(0).alias("_k")).agg(zsum("units", "bigint").alias("_total"))
    joined = per_name.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return (joined.where(F.col("units") >= F.col("_total") * F.lit(share))
            .select("product", F.col("units").cast("double").alias("units_estimate"),
                    (F.col("units") / F.col("_total")).cast("double").alias("share")))


def sample_lines(merged: DataFrame, fraction: float = 0.01, seed: int = 20240611) -> DataFrame:
    """Each line kept independently with probability ``fraction`` (Bernoulli sample)."""
    return merged.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "shop", "row_id", "source", "ts", "product", "qty", "unit_price", "line_total")
