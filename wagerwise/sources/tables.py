"""Declared schemas of the landed betting tables and a reader for them.

Tables are Parquet files named ``<table>.parquet`` in a data folder.  Reading
with a declared schema means a drifting upstream type fails loudly at the
boundary instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_ODDS = T.DecimalType(6, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "wagers": _schema(
        ("transaction_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("bet_date", _TS),
        ("sport", T.StringType()),
        ("event_id", T.StringType()),
        ("side", T.StringType()),
        ("stake", _MONEY),
        ("odds", _ODDS),
        ("won", T.IntegerType()),
        ("pnl", _MONEY),
        ("balance_after", _MONEY),
        ("loaded_at", _TS),
    ),
    "bettors": _schema(
        ("customer_id", T.LongType()),
        ("signup_date", T.DateType()),
        ("tenure_days", T.IntegerType()),
        ("age", T.IntegerType()),
        ("gender", T.StringType()),
        ("state", T.StringType()),
        ("preferred_sport", T.StringType()),
        ("bet_type_preference", T.StringType()),
        ("deposit_method", T.StringType()),
        ("used_signup_bonus", T.IntegerType()),
        ("updated_at", _TS),
    ),
    "bettor_attributes": _schema(
        ("customer_id", T.LongType()),
        ("support_tickets", T.IntegerType()),
        ("promo_bets_pct", T.DoubleType()),
        ("responsible_gambling_flags", T.IntegerType()),
    ),
    "churn_labels": _schema(
        ("customer_id", T.LongType()),
        ("churned", T.IntegerType()),
    ),
    "cash_movements": _schema(
        ("movement_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("ts", _TS),
        ("kind", T.StringType()),
        ("amount", _MONEY),
        ("method", T.StringType()),
    ),
    "odds_responses": _schema(
        ("response_id", T.LongType()),
        ("sport_requested", T.StringType()),
        ("requested_at", _TS),
        ("status_code", T.IntegerType()),
        ("quota_remaining", T.IntegerType()),
        ("payload", T.StringType()),
    ),
    "sport_catalog": _schema(
        ("sport_key", T.StringType()),
        ("sport_code", T.StringType()),
        ("title", T.StringType()),
        ("has_draw", T.IntegerType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
