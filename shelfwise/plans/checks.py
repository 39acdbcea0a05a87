"""Data quality, name hygiene, approximate and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import approx, exports, names, planning, quality, sales
from shelfwise.operators.cleaning import clean_sales
from shelfwise.session import table_tag, work_dir
from shelfwise.sources.tables import read_purchase_rows, read_sale_rows, read_stock_rows


def sale_row_issues(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales rows with data problems, each problem named; also kept in a quarantine table in the shared folder."""
    table = quarantine_sale_rows(spark, root, f"{work_dir(spark)}/quarantine/{table_tag(root)}")
    return table.select("source", "row_id", "shop", "issues")


def quarantine_sale_rows(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write flagged sales lines with their raw texts to a quarantine table at ``out``.

    The table is replaced on every run, so a rerun after a stop leaves it as
    one clean run would. Returns the written table.
    """
    flagged = quality.with_sale_issues(read_sale_rows(spark, root)).where("size(issues) > 0")
    flagged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def source_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per export, how many sales lines carry each problem."""
    return quality.source_quality_summary(read_sale_rows(spark, root))


def purchase_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines whose typed total disagrees with quantity x unit cost."""
    return quality.purchase_total_mismatch(read_purchase_rows(spark, root))


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return names.product_texts(
        stock_rows=read_stock_rows(spark, root),
        sale_rows=read_sale_rows(spark, root),
        purchase_rows=read_purchase_rows(spark, root),
    )


def product_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Names of a shop that differ only in case or white space."""
    return names.product_name_variants(_texts(spark, root))


def product_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of near-identical product names per shop."""
    return names.product_name_clusters(_texts(spark, root))


def _merged(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    return exports.current_sales_merge(read_sale_rows(spark, root), extra)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per shop and month."""
    return approx.approx_distinct_customers(_merged(spark, root, ["customer"]))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile price per shop and product."""
    return approx.approx_price_quantiles(_merged(spark, root))


def approx_chain_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Product names holding at least 0.1% of all units across shops' latest exports."""
    return approx.heavy_products(clean_sales(exports.latest_lines(read_sale_rows(spark, root))))


def sample_sales_audit(spark: SparkSession, root: str) -> DataFrame:
    """A one-percent random sample of each shop's merged sales lines."""
    return approx.sample_lines(_merged(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Merged sales lines priced far from the product's median price in the shop."""
    return sales.price_outliers(_merged(spark, root))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a product's selling price within a shop, in time order."""
    return sales.product_price_history(_merged(spark, root))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return exports.latest_export_per_shop(read_sale_rows(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed, seasonal units per shop and product for the four weeks after the latest export."""
    return planning.demand_forecast(_merged(spark, root), _latest(spark, root))


def product_segments(spark: SparkSession, root: str) -> DataFrame:
    """Products of each shop clustered by revenue, units, margin and recency."""
    return planning.product_segments(_merged(spark, root), _latest(spark, root))
