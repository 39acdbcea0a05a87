"""Periods in which products were out of stock, and the revenue that they cost.

Stock sheets are snapshots. Each sale is first dealt to the snapshot that
follows it, so a product's timeline has a row for each snapshot of its shop,
however many lines it sold; runs of empty snapshots are found on that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import z
from shelfwise.operators.names import by_normal_name

BASIS_DAYS = 90
_PRODUCT = ["shop", "product"]


def _timeline(stock: DataFrame, sold: DataFrame, times: DataFrame) -> DataFrame:
    """A row for each snapshot of a product: ``at, stock``, and the last sale and revenue since the one before.

    Sales after the product's last snapshot, up to the shop's, have a row with a null ``at``.
    """
    counted = by_normal_name(stock).groupBy(*_PRODUCT, "exported_at").agg(F.sum("on_hand").alias("stock"))
    next_snapshot = F.array_min(F.filter("times", lambda t: t >= F.col("ts")))
    dealt = (sold.join(times, "shop").withColumn("exported_at", next_snapshot).where("exported_at IS NOT NULL")
             .groupBy(*_PRODUCT, "exported_at").agg(F.max("ts").alias("last_sale"), F.sum("revenue").alias("revenue")))
    before = Window.partitionBy(*_PRODUCT).orderBy("exported_at").rowsBetween(Window.unboundedPreceding, -1)
    return (counted.join(dealt, [*_PRODUCT, "exported_at"], "full").withColumn("place", F.count("stock").over(before))
            .groupBy(*_PRODUCT, "place").agg(
                F.max(F.when(F.col("stock").isNotNull(), F.col("exported_at"))).alias("at"), F.max("stock").alias("stock"),
                F.max("last_sale").alias("last_sale"), F.sum("revenue").alias("revenue")))


def _bin(ts: Column) -> Column:
    return F.floor(F.unix_date(ts.cast("date")) / BASIS_DAYS)


def stockout_losses(stock: DataFrame, merged: DataFrame) -> DataFrame:
    """Every unbroken run of a product's snapshots without units in stock, with the revenue it cost.

    A run starts at the product's last sale before it, if one lies after the
    snapshot before; else at its first snapshot. It ends at the product's next
    snapshot, or is still open at the shop's last one. The loss is what the
    product earned a day in the ``BASIS_DAYS`` days before, times the days
    without stock, less what it sold in them nevertheless.

    ``stock`` is typed stock of all exports, ``merged`` the shops' merged
    sales lines. Product names are compared in normal form.
    """
    sold = by_normal_name(merged.where("qty > 0 AND ts IS NOT NULL")).select(*_PRODUCT, "ts", z("line_total").alias("revenue"))
    times = stock.groupBy("shop").agg(F.array_sort(F.collect_set("exported_at")).alias("times"))

    line = Window.partitionBy(*_PRODUCT).orderBy("place")
    empty = F.coalesce(F.col("stock") <= 0, F.lit(False))
    marked = _timeline(stock, sold, times).withColumn("empty", empty).withColumn("follows", F.coalesce(F.lag("empty").over(line), F.lit(False)))
    starts = F.col("empty") & ~F.col("follows")
    # The row after a run closes it: its snapshot ends the run, and its sales were still made without stock.
    runs = (marked.withColumn("run", F.count_if(starts).over(line)).where("empty OR follows")
            .groupBy(*_PRODUCT, "run").agg(
                F.min("at").alias("first_at"), F.max(F.when(starts, F.col("last_sale"))).alias("last_sale"),
                F.max(F.when(~F.col("empty"), F.col("at"))).alias("next_at"), F.sum(F.when(~starts, F.col("revenue"))).alias("sold")))
    periods = runs.join(times, "shop").select(
        *_PRODUCT, F.coalesce("last_sale", "first_at").alias("out_from"), F.coalesce("next_at", F.element_at("times", -1)).alias("out_to"),
        F.col("next_at").isNull().alias("still_out"), "sold")

    # A sale meets the periods whose basis touches its bin of days, not all periods of its product.
    basis_from = F.col("out_from") - F.expr(f"INTERVAL {BASIS_DAYS} DAYS")
    basis = (periods.select(*_PRODUCT, "out_from", F.explode(F.sequence(_bin(basis_from), _bin(F.col("out_from")))).alias("bin"))
             .join(sold.withColumn("bin", _bin(F.col("ts"))), [*_PRODUCT, "bin"])
             .where((F.col("ts") >= basis_from) & (F.col("ts") < F.col("out_from")))
             .groupBy(*_PRODUCT, "out_from").agg(F.sum("revenue").alias("basis")))
    days = F.timestamp_diff("MICROSECOND", F.col("out_from"), F.col("out_to")) / 86_400_000_000
    lost = z("basis").cast("double") / BASIS_DAYS * days - z("sold").cast("double")
    return periods.join(basis, [*_PRODUCT, "out_from"], "left").select(
        *_PRODUCT, "out_from", "out_to", "still_out", F.greatest(lost, F.lit(0.0)).alias("lost_revenue"))
