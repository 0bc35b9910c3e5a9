"""Written intermediate tables, so that a stage runs once and survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxlake.session import ship_package, work_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder in the shared checkpoint folder and read it back.

    Later plans start from the files: nothing before them is computed again,
    and a lost executor costs only its own running tasks.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark a written table for broadcasting if it has at most this many rows; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= rows else df


def arrow_stage(df: DataFrame, function, schema: str) -> DataFrame:
    """mapInArrow with this package available to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def documents_table(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One of the text tables of a folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")
