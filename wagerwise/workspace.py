"""Where jobs keep the tables they write and the lineage cuts they make.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can read what another one wrote, and so that a lost
executor never takes a materialised intermediate with it.  Only a local-mode
session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session (stable across sessions).

    Published tables go under it; lineage checkpoints go to Spark's own
    per-application subfolder of it.  Only a local-mode session without the
    setting gets a private scratch folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF, None)
    current = sc.getCheckpointDir()
    if not configured and current:
        # Set through SparkContext.setCheckpointDir: Spark appends a
        # per-application folder; the folder the user named is its parent.
        configured = current.rstrip("/").rsplit("/", 1)[0]
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF} is not set; a cluster run needs a shared folder for job outputs"
            )
        configured = tempfile.mkdtemp(prefix="wagerwise-")
        spark.conf.set(_CONF, configured)
    if not current:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's written tables under the shared folder."""
    return "/".join([shared_dir(spark), "wagerwise", *parts])


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of a job over one data folder.

    Outputs are kept apart per data folder, so upserts over one folder never
    merge into the tables of another.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, tag, *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (to the shared folder) and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
