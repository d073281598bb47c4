"""Batch entry point and CSV hand-offs.

``retention_batch_run`` runs the data stage (odds ingest and the feature
table), the model stage (training, evaluation, scoring) or both, in order.
The model stage reads only the written feature table.  Run it from a shell:

    python -m wagerwise.plans.batch --data-dir <folder> [--as-of <time>] [--data-only | --model-only]
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wagerwise.functions.constants import AS_OF
from wagerwise.plans import model_jobs as MJ
from wagerwise.plans.common import features, ledger, profiles
from wagerwise.plans.odds_jobs import odds_ingest
from wagerwise.sources.csv_files import read_csv, write_csv
from wagerwise.workspace import job_path, write_table


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hand-off datasets as CSV (header, no index); rows written per dataset."""
    root = job_path(spark, data_dir, "csv_export")
    events = write_table(_odds_events(spark, data_dir), f"{root}/_events")
    datasets = {
        "customers": profiles(spark, data_dir).drop("updated_at"),
        "transactions": ledger(spark, data_dir),
        "customer_features": MJ.written_features(spark, data_dir),
        "holdout_predictions": MJ.holdout_predictions(spark, data_dir),
        "full_predictions": MJ.full_predictions(spark, data_dir),
    }
    counts = []
    if events.take(1):
        counts.append(("events", write_csv(events, f"{root}/events")))
    for name, df in datasets.items():
        counts.append((name, write_csv(df, f"{root}/{name}")))
    return spark.createDataFrame(counts, "dataset string, rows bigint")


def _odds_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from wagerwise.plans.odds_jobs import odds_events

    return odds_events(spark, data_dir)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported feature CSV back with the declared 31-column schema."""
    path = job_path(spark, data_dir, "csv_scan", "customer_features")
    feats = MJ.written_features(spark, data_dir)
    write_csv(feats, path)
    return read_csv(spark, path, feats.schema)


def write_feature_table(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Data stage: (re)write the feature table the model stage reads, with recency measured at ``as_of``."""
    path = MJ._root(spark, data_dir, "customer_features")
    key, state = (spark.sparkContext.applicationId, data_dir), MJ.input_state(spark, data_dir)
    MJ.forget(spark, data_dir)
    written = write_table(features(spark, data_dir, as_of), path)
    MJ._WRITTEN[key] = state
    return written


def retention_batch_run(
    spark: SparkSession,
    data_dir: str,
    data_only: bool = False,
    model_only: bool = False,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Run the data stage, the model stage or both; rows per written table.

    When both flags are given the model stage alone runs.  Recency features are
    measured at ``as_of``; the model stage alone rewrites the feature table first
    if that is not the default time.
    """
    run_data = not model_only
    run_model = model_only or not data_only
    counts = []
    if run_data:
        counts.append(("odds_events", odds_ingest(spark, data_dir).count()))
        counts.append(("customer_features", write_feature_table(spark, data_dir, as_of).count()))
    elif as_of != AS_OF:
        write_feature_table(spark, data_dir, as_of)
    if run_model:
        metrics = MJ.churn_model_training(spark, data_dir)
        counts.append(("model_metrics", metrics.count()))
        counts.append(("holdout_predictions", MJ.holdout_predictions(spark, data_dir).count()))
        counts.append(("full_predictions", MJ.full_predictions(spark, data_dir).count()))
    if as_of != AS_OF:
        MJ.forget(spark, data_dir)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the retention data and model stages.")
    parser.add_argument("--data-dir", required=True, help="folder with the landed Parquet tables")
    parser.add_argument("--data-only", action="store_true", help="run only the data stage")
    parser.add_argument("--model-only", action="store_true", help="run only the model stage")
    parser.add_argument(
        "--as-of", type=dt.datetime.fromisoformat, default=AS_OF, help="reporting time that recency is measured at"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("wagerwise-retention").getOrCreate()
    retention_batch_run(spark, args.data_dir, args.data_only, args.model_only, args.as_of).show(truncate=False)


if __name__ == "__main__":
    main()
