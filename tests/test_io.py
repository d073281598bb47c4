"""Round trips of the file hand-offs: JSON Lines archive and CSV exports."""

import datetime as dt
import os
import tempfile
from decimal import Decimal
from wagerwise.sources.csv_files import read_csv, read_text, write_csv


def test_csv_round_trip_keeps_nulls_blanks_padding_and_microseconds(spark):
    # Made-up rows for the test: padded and empty text, nulls, micro-second times.
    rows = [
        (1, " NY", "", None, Decimal("12.34"), dt.datetime(2026, 1, 2, 3, 4, 5, 678901), dt.date(2025, 1, 1), 1.5),
        (2, None, 'a "quoted", text', "x", None, None, None, None),
    ]
    schema = "id bigint, s1 string, s2 string, s3 string, d decimal(10,2), t timestamp_ntz, day date, x double"
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-")
    assert write_csv(df, path) == 2
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    text = read_text(spark, path, df.columns)
    assert all(isinstance(v, (str, type(None))) for r in text.collect() for v in r)
