"""Learn which products in stock will go sixty days without a sale.

An export shows a shop as it stood then: what was in stock and what had been
sold and bought so far. Later exports tell whether a product sold within the
next sixty days. Exports old enough for that are the examples from which a
logistic regression learns; it is fitted across the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import whole_days
from shelfwise.operators.cleaning import Store
from shelfwise.operators.names import by_normal_name

HORIZON_DAYS = 60
PACE_DAYS, YEAR_DAYS = 90, 365
NEVER_DAYS = 1000
FEATURES = ["idle", "lines", "pace"]
_KEY = ["shop", "source", "exported_at", "product"]


def stock_snapshots(store: Store) -> DataFrame:
    """A row for each product in stock of each export, described by what the export itself knows.

    Only lines dated up to the export count; products are compared in normal
    form. ``idle_days`` is null if the product was never sold. The features,
    all as logarithms, are the days since the last sale (else purchase), the
    product's sales lines in a year, and how fast the export's whole stock
    moves: the mean of the lines of its products in ``PACE_DAYS`` days.
    """
    held = by_normal_name(store.stock).groupBy(*_KEY).agg(F.sum("on_hand").alias("on_hand")).where("on_hand > 0")
    past = by_normal_name(store.sales.where("ts <= exported_at AND qty > 0")).withColumn("days", whole_days("ts", "exported_at"))
    sold = past.groupBy(*_KEY).agg(F.min("days").alias("idle_days"), F.count_if(F.col("days") < PACE_DAYS).alias("_recent"),
                                   F.count_if(F.col("days") < YEAR_DAYS).alias("_lines"))
    bought = by_normal_name(store.purchases.where("ts <= exported_at AND qty > 0")).groupBy(*_KEY).agg(
        F.min(whole_days("ts", "exported_at")).alias("_bought"))
    rows = held.join(sold, _KEY, "left").join(bought, _KEY, "left")
    pace = rows.groupBy("source").agg(F.avg(F.coalesce("_recent", F.lit(0))).alias("_pace"))
    return rows.join(pace, "source").select(
        *_KEY, "on_hand", "idle_days", F.log1p(F.coalesce("idle_days", "_bought", F.lit(NEVER_DAYS)).cast("double")).alias("idle"),
        F.log1p(F.coalesce("_lines", F.lit(0)).cast("double")).alias("lines"), F.log1p("_pace").alias("pace"))


def with_outcome(snapshots: DataFrame, merged: DataFrame, latest: DataFrame) -> DataFrame:
    """The ``snapshots`` whose next ``HORIZON_DAYS`` days later exports cover, with ``stale``: 1 if nothing was sold in them.

    ``merged`` holds the shops' merged sales lines, ``latest`` is
    ``latest_export_per_shop``.
    """
    end = F.col("exported_at") + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    covered = snapshots.join(latest.select("shop", F.col("exported_at").alias("_last")), "shop").where(end <= F.col("_last")).drop("_last")
    exports = covered.select("shop", "source", "exported_at").distinct()
    # Later sales are reduced to one row for each export and product.
    later = by_normal_name(merged.where("qty > 0").select("shop", "ts", "product")).join(exports, "shop").where(
        (F.col("ts") > F.col("exported_at")) & (F.col("ts") <= end)).select("source", "product").distinct().withColumn("_sold", F.lit(True))
    return covered.join(later, ["source", "product"], "left").withColumn("stale", F.col("_sold").isNull().cast("double")).drop("_sold")


def fit(examples: DataFrame) -> PipelineModel | None:
    """Learn from snapshots with an outcome; None if they don't show both outcomes."""
    if examples.select("stale").distinct().count() < 2:
        return None
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="_raw"), StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
             LogisticRegression(featuresCol="_features", labelCol="stale", probabilityCol="_chances", regParam=0.03)]
    return Pipeline(stages=steps).fit(examples)


def with_risk(snapshots: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``risk``, the chance of ``HORIZON_DAYS`` days without a sale; null without a model."""
    if model is None:
        return snapshots.withColumn("risk", F.lit(None).cast("double"))
    return model.transform(snapshots).withColumn("risk", vector_to_array("_chances")[1]).select(*snapshots.columns, "risk")
