"""Distributed running sums, carried values and ranks without a single-partition window.

A window ordered over a whole group (all rows of a class, all scores of a
model) sends that group to one task.  Here every group is first cut into
ordered buckets (the caller gives a bucket expression that is monotone in the
sort order), each bucket runs its own small window, and the totals of all
earlier buckets come from a tiny per-(group, bucket) aggregate.  The result is
exactly the global running sum, computed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerwise.workspace import cut_lineage


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    value_cols: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``prefix + v`` = inclusive running sum of each ``v`` in ``order``.

    ``bucket`` must not decrease along ``order`` within a group.
    """
    group_cols = list(group_cols)
    # Read twice (bucket totals and bucket windows): materialise once.
    with_bucket = cut_lineage(df.withColumn("_bucket", bucket))
    totals = with_bucket.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in value_cols]
    )
    before = (
        Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
    )
    within = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = with_bucket.select(
        "*", *[F.sum(v).over(within).alias(f"_r_{v}") for v in value_cols]
    )
    joined = running.join(offsets, [*group_cols, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.col(f"_r_{v}")).alias(prefix + v) for v in value_cols],
    )


def last_values(
    df: DataFrame, group_cols: Sequence[str], bucket: Column, order: Sequence[str], value: str
) -> DataFrame:
    """Replace ``value`` by its latest non-null value up to and including each row.

    Rows of a group follow one another by the ``order`` columns, ascending, and
    ``bucket`` must not decrease along them.  A bucket without a value takes the
    last one of the buckets before it, so a group of any size is shared by many
    tasks.  This joins streams of different rhythm in time: union them, leave
    ``value`` null on the rows that ask, and keep those rows afterwards.
    """
    # Read twice (last value per bucket, and the buckets themselves): materialise once.
    rows = cut_lineage(df.withColumn("_bucket", bucket))
    known = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = rows.groupBy(*group_cols, "_bucket").agg(F.max_by(value, known).alias("_end"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*group_cols, "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    within = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = rows.withColumn(value, F.last(value, ignorenulls=True).over(within))
    return (
        found.join(before, [*group_cols, "_bucket"])
        .withColumn(value, F.coalesce(value, "_before"))
        .select(*df.columns)
    )


def global_ranks(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows from 1 in ``order``, without gaps and without a one-task window.

    ``order`` must tell all rows apart.  Rows are dealt into ordered ranges, each
    range numbers its own rows, and the sizes of the ranges before it are added.
    """
    # The range of a row is written down, so that both reads see the same ranges.
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranged.withColumn("_own", own)
        .join(offsets, "_range")
        .select((F.col("_offset") + F.col("_own")).cast("bigint").alias(name), *df.columns)
    )


def hash_bucket(h: Column, bits: int = 10) -> Column:
    """Bucket of a signed 64-bit hash that is monotone in the hash value."""
    return F.shiftright(h, 64 - bits)
