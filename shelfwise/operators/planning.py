"""Planning views: a demand forecast and product segments per shop.

Both read each shop's merged sales lines and summarize them per (shop,
product) with map-side aggregation, so no task sees all lines of a shop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import whole_days
from shelfwise.operators.cleaning import z
from shelfwise.operators.measures import known_products, line_margin, zsum
from shelfwise.session import stored

FORECAST_WEEKS = 4
SMOOTHING = 0.025
SEGMENTS = 4
ROUNDS = 10
MEASURES = ["revenue", "units", "margin", "recency"]


def month_seasons(dated: DataFrame) -> DataFrame:
    """How much each calendar month (``month``, 1 to 12) sells against the year around it, over all shops.

    Only months with half a year of sales on both sides tell; so a short history has no rows.
    """
    months = dated.groupBy(F.trunc("ts", "month").alias("first")).agg(F.sum("qty").alias("units"))
    daily = months.withColumn("daily", F.col("units") / F.dayofmonth(F.last_day("first")))
    # One row for each month of the chain's history.
    around = Window.orderBy("first").rowsBetween(-6, 6)
    ratio = F.when(F.count("*").over(around) == 13, F.col("daily") / F.avg("daily").over(around))
    return daily.select(F.month("first").alias("month"), ratio.alias("ratio")).where("ratio > 0").groupBy("month").agg(F.avg("ratio").alias("season"))


def demand_forecast(merged: DataFrame, latest: DataFrame, smoothing: float = SMOOTHING, horizon: int = FORECAST_WEEKS) -> DataFrame:
    """Units per shop and product for each of the ``horizon`` weeks after the latest export.

    Weekly units are smoothed exponentially: each week back counts for
    ``smoothing`` less than the one after it, and weeks without sales count as
    zero. A shop with a short history is averaged over its own weeks. The
    season of the month is taken out of the history and put into the forecast.
    Every product that the shop ever sold has a forecast, never below zero.
    ``latest`` is ``latest_export_per_shop``.
    """
    lines = known_products(merged).join(latest.select("shop", F.col("exported_at").alias("_asof")), "shop")
    dated = lines.where(F.col("ts") <= F.col("_asof"))
    # Twelve rows at most.
    seasons = F.broadcast(stored(month_seasons(dated), "seasons"))
    back = F.floor(whole_days("ts", "_asof") / 7)
    history = dated.groupBy("shop").agg((F.max(back) + 1).alias("weeks"))
    calm = dated.withColumn("month", F.month("ts")).join(seasons, "month", "left")
    weight = F.lit(smoothing) * F.pow(F.lit(1 - smoothing), back)
    levels = calm.groupBy("shop", "product").agg(F.sum(F.col("qty") / F.coalesce("season", F.lit(1.0)) * weight).alias("level"))
    ahead = (lines.select("shop", "product", "_asof").distinct().join(levels, ["shop", "product"], "left").join(history, "shop", "left")
             .withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("week_start", F.date_add(F.to_date("_asof"), (F.col("week") - 1) * 7 + 1)).withColumn("month", F.month("week_start")))
    known = 1 - F.pow(F.lit(1 - smoothing), F.col("weeks"))
    units = F.coalesce(F.col("level") / known, F.lit(0.0)) * F.coalesce("season", F.lit(1.0))
    return ahead.join(seasons, "month", "left").select("shop", "product", "week", "week_start", F.greatest(units, F.lit(0.0)).alias("forecast_units"))


def _standardized(products: DataFrame) -> DataFrame:
    """Add ``x``: the measures on a log scale, each with mean 0 and deviation 1 within the shop."""
    def scale(name: str) -> Column:
        value = F.coalesce("recency_days", F.lit(10_000)) if name == "recency" else F.col(name)
        level = F.signum(value.cast("double")) * F.log1p(F.abs(value.cast("double")))
        return -level if name == "recency" else level

    scaled = products.withColumn("raw", F.array(*map(scale, MEASURES)))
    shops = scaled.groupBy("shop").agg(*(f(F.col("raw")[at]).alias(f"{name}_{at}") for at in range(len(MEASURES))
                                         for name, f in (("mean", F.avg), ("spread", F.stddev_pop))))
    parts = [F.coalesce(F.try_divide(F.col("raw")[at] - F.col(f"mean_{at}"), F.col(f"spread_{at}")), F.lit(0.0)) for at in range(len(MEASURES))]
    return scaled.join(shops, "shop").select(*products.columns, F.array(*parts).alias("x"))


def _with_nearest(points: DataFrame, placed: DataFrame) -> DataFrame:
    """Put each point in the cluster of ``placed`` with the nearest mean; ``center`` is that mean."""
    means = placed.groupBy("shop", "cluster").agg(F.array(*(F.avg(F.col("x")[at]) for at in range(len(MEASURES)))).alias("center"))
    # A shop has SEGMENTS means, so they fit in a row.
    centers = means.groupBy("shop").agg(F.collect_list(F.struct("cluster", "center")).alias("centers"))
    nearest = F.expr("""array_min(transform(centers, c -> struct(
        round(aggregate(zip_with(x, c.center, (a, b) -> (a - b) * (a - b)), 0D, (total, part) -> total + part), 9) AS distance, c.cluster, c.center)))""")
    return points.join(centers, "shop").withColumn("nearest", nearest).select(*points.columns, "nearest.cluster", "nearest.center")


def product_segments(merged: DataFrame, latest: DataFrame) -> DataFrame:
    """Cluster the products of each shop by revenue, units, margin and recency.

    The measures are scaled within the shop. Products start in ``SEGMENTS``
    clusters by the mean of their measures, and then move ``ROUNDS`` times to
    the cluster with the nearest mean (k-means), so reruns agree. A cluster is
    named after its mean: ``champion`` (revenue above the shop's average, sold
    recently), ``at_risk`` (above average, not recently), ``rising`` (recently,
    below average) or ``dormant``; several can have one name.
    """
    asof = latest.select("shop", F.col("exported_at").alias("_asof"))
    per = known_products(merged).groupBy("shop", "product").agg(
        zsum(z("line_total")).alias("revenue"), zsum("qty", "bigint").alias("units"),
        zsum(line_margin()).alias("margin"), F.max("ts").alias("_last")).join(asof, "shop")
    products = per.select("shop", "product", "revenue", "units", "margin", whole_days("_last", "_asof").alias("recency_days"))
    points = stored(_standardized(products), "products")

    mean = F.aggregate("x", F.lit(0.0), lambda total, value: total + value)
    cuts = points.groupBy("shop").agg(F.percentile_approx(mean, [at / SEGMENTS for at in range(1, SEGMENTS)]).alias("cuts"))
    placed = points.join(cuts, "shop").withColumn("cluster", F.size(F.filter("cuts", lambda cut: mean > cut)))
    for _ in range(ROUNDS):
        placed = _with_nearest(points, placed)
    rich, recent = F.col("center")[0] >= 0, F.col("center")[3] >= 0
    segment = F.when(rich & recent, "champion").when(rich, "at_risk").when(recent, "rising").otherwise("dormant")
    return placed.select(*products.columns, "cluster", segment.alias("segment"))
