"""Keyed upserts into Parquet tables, rewriting only what a batch touches.

A keyed table is stored partitioned by ``bucket = pmod(xxhash64(key), n)``.
Merging a batch reads only the buckets whose keys occur in the batch
(partition pruning), keeps the newest version per key, and replaces just
those bucket folders (dynamic partition overwrite).  Spark writes the merged
rows beside the table and moves them in when all are there, so a bucket is never
overwritten while it is being read.
Reapplying a batch yields the same table, so retries are safe.

The customer feature table instead uses *refresh partitions*: a refresh
appends the new rows of the customers it touches under ``refresh=<n>`` and
readers keep the newest row per customer.  Untouched customers are never
rewritten; ``compact_refreshes`` folds the partitions back into one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerwise.operators.ledger import latest_version
from wagerwise.workspace import cut_lineage

DEFAULT_BUCKETS = 64


def bucket_of(key: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, path: str, key: str, sort_by: Sequence[str] = ()) -> None:
    """Write rows with a ``bucket`` column as bucket folders.

    Rows are range-partitioned on (bucket, key), so a large bucket is written
    by many tasks in parallel (one sorted file each) and a small one by one;
    no bucket is ever funnelled through a single task.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartitionByRange(parts, "bucket", key).sortWithinPartitions("bucket", *sort_by, key)
    out.write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Only a table that does not exist yet counts as empty.
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str,
    version: str,
    buckets: int = DEFAULT_BUCKETS,
    sort_by: Sequence[str] = (),
    landed: bool = False,
) -> int:
    """Merge ``batch`` into the keyed table at ``path``; returns buckets rewritten.

    Per key the row with the greatest ``version`` wins, whether it is stored
    or new; an older delivery never replaces a newer one.  ``landed`` says that
    the batch is read from files as it is, so reading it twice costs less than
    keeping a copy.
    """
    cols = batch.columns
    incoming = batch.withColumn("bucket", bucket_of(F.col(key), buckets))
    if not landed:
        incoming = cut_lineage(incoming)
    touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return 0
    stored = read_keyed(spark, path)
    both = incoming.select(*cols, "bucket")
    if stored is not None:
        both = stored.where(F.col("bucket").isin(touched)).select(*cols, "bucket").unionByName(both)
    # Slices of a bucket are merged, sorted and written where one shuffle has put them.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(F.lit("slice"), key), F.lit(math.ceil(2 * parts / buckets)))
    slices = both.withColumn("_slice", part).repartition(parts, "bucket", "_slice")
    newest = F.row_number().over(Window.partitionBy("bucket", "_slice", key).orderBy(F.col(version).desc()))
    merged = slices.withColumn("_latest", newest).where("_latest = 1").select(*cols, "bucket")
    # Spark puts the new bucket folders in place once all of them are written.
    writer = merged.sortWithinPartitions("bucket", *sort_by, key).write.mode("overwrite").partitionBy("bucket")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    return len(touched)


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table without its bucket column."""
    return spark.read.parquet(path).drop("bucket")


# Merge-on-read refreshes ------------------------------------------------------


def write_refresh(df: DataFrame, path: str, refresh: int) -> None:
    """Append rows as refresh partition ``refresh`` (0 is the full build)."""
    mode = "overwrite" if refresh == 0 else "append"
    df.withColumn("refresh", F.lit(refresh)).write.mode(mode).partitionBy("refresh").parquet(path)


def latest_refresh(spark: SparkSession, path: str) -> int:
    stored = read_keyed(spark, path)
    if stored is None:
        return -1
    return stored.agg(F.max("refresh")).first()[0]


def read_refreshed(spark: SparkSession, path: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Current rows of a refresh-partitioned table: the newest refresh per key."""
    stored = spark.read.parquet(path)
    return latest_version(stored.select(*columns, "refresh"), key, "refresh").select(*columns)


def compact_refreshes(spark: SparkSession, path: str, key: str, columns: Sequence[str]) -> None:
    """Fold all refresh partitions of the table into one full build."""
    current = cut_lineage(read_refreshed(spark, path, key, columns))
    write_refresh(current, path, 0)
