"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wagerwise.workspace import output_path


def fresh_path(spark: SparkSession, name: str) -> str:
    """An unused folder under the cluster's shared folder."""
    return output_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and return it read back.

    Later jobs start from the files: nothing upstream is computed twice, and a
    lost executor costs a reread only.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
