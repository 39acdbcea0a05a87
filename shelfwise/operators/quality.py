"""Data quality checks on the raw sheet rows.

Every check is a native expression over one row, so validation runs in the
same scan as cleaning and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import has_text, money, quantity, sheet_timestamp
from shelfwise.operators.cleaning import one_copy

ISSUE_CODES = ["no_date", "bad_date", "future_date", "no_product", "bad_qty", "bad_price",
               "total_mismatch"]


def sale_issue_flags(raw_sales: DataFrame) -> dict[str, Column]:
    """One boolean column expression per issue code, over a raw sales row."""
    ts = sheet_timestamp("sold_on")
    qty = F.coalesce(quantity("qty"), F.lit(0))
    price = money("unit_price")
    total = money("line_total")
    off = F.abs(total - (price * qty).cast("decimal(38,6)"))
    return {
        "no_date": ~has_text("sold_on"),
        "bad_date": has_text("sold_on") & ts.isNull(),
        "future_date": F.coalesce(ts > F.col("exported_at"), F.lit(False)),
        "no_product": ~has_text("product"),
        "bad_qty": has_text("qty") & quantity("qty").isNull(),
        "bad_price": has_text("unit_price") & price.isNull(),
        "total_mismatch": F.coalesce(off > F.lit(0.01), F.lit(False)),
    }


def with_sale_issues(raw_sales: DataFrame) -> DataFrame:
    """One copy of each raw sales row with its list of issue codes (possibly empty)."""
    flags = sale_issue_flags(raw_sales)
    issues = F.array_compact(F.array(*[F.when(flags[c], F.lit(c)) for c in ISSUE_CODES]))
    return one_copy(raw_sales).withColumn("issues", issues)


def sale_row_issues(raw_sales: DataFrame) -> DataFrame:
    """Raw sales rows with at least one issue, naming each issue in a fixed order."""
    return (with_sale_issues(raw_sales).where(F.size("issues") > 0)
            .select("source", "row_id", "shop", "issues"))


def source_quality_summary(raw_sales: DataFrame) -> DataFrame:
    """Per export: line count and how many lines carry each issue."""
    rows = with_sale_issues(raw_sales)
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.array_contains("issues", c), 1)).alias(c) for c in ISSUE_CODES],
    )


def purchase_total_mismatch(raw_purchases: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Purchase lines whose typed total is off quantity x unit cost by more than a cent."""
    qty = F.coalesce(quantity("quantity"), F.lit(0))
    cost = F.coalesce(money("unit_cost"), F.lit(0).cast("decimal(18,6)"))
    computed = (qty * cost).cast("decimal(38,6)")
    recorded = money("total_cost")
    rows = one_copy(raw_purchases).select(
        "source", "row_id", "shop", "product",
        recorded.alias("recorded_total"), computed.alias("computed_total"))
    diff = (F.col("recorded_total") - F.col("computed_total")).cast("decimal(38,6)")
    return (rows.where(F.col("recorded_total").isNotNull())
            .withColumn("difference", diff)
            .where(F.abs("difference") > F.lit(tolerance)))
