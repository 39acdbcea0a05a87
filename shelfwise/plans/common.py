"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cleaning import Store, clean_store
from shelfwise.session import table_tag, work_dir
from shelfwise.sources.tables import read_raw_sheets


def load_store(spark: SparkSession, root: str) -> Store:
    """Typed stock, sales and purchases of every export under ``root``."""
    return clean_store(read_raw_sheets(spark, root))


def written(table: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``table`` to the shared folder, under ``name`` and the folder that it was made from, and return it.

    A rerun replaces the table, so after a stop it is as one clean run would
    leave it.
    """
    path = f"{work_dir(table.sparkSession)}/tables/{name}/{table_tag(root)}"
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
