"""Intermediate tables of multi-step jobs, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.plans.storage import scratch_path
from trackfold.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A corpus table with the columns it has."""
    return spark.read.parquet(table_path(base_dir, table))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table, so that later readers share the work and a lost executor costs nothing."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose ``key`` is in ``dropped``; rows without a key stay."""
    return docs.join(dropped.select(key).distinct(), key, "left_anti").select(docs.columns)
