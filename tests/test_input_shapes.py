"""Odd but possible inputs: response bodies, exported texts and other band edges."""

import datetime as dt

import pytest

from wagerwise.operators.dashboard import churn_by_driver_band, tenure_activity_matrix
from wagerwise.sources.csv_files import read_csv, write_csv

# Response bodies made up for the test, with the reason for which they give no events.
BODIES = [
    ('[{"id": "a"}]', None, 1),
    ('\n\t [{"id": "a"}, {"id": "b"}]\n', None, 2),
    ('[{"id": "a"}] x', "malformed", 0),
    ('[{"id": "a"}]]', "malformed", 0),
    ('[{"id": "a"}], [{"id": "b"}]', "malformed", 0),
    ('[{"id": "a"', "malformed", 0),
    ('[{"id": "a', "malformed", 0),
    ('{"id": "a"}', "malformed", 0),
    ("[1, 2]", None, 0),
    ("[]", "no_events", 0),
    (" \t\n", "empty_body", 0),
    (None, "empty_body", 0),
]


def test_csv_keeps_line_breaks_and_backslashes(spark, tmp_path):
    texts = ["two\nlines", "a\r\nb", "C:\\new\\road\\s", "\\", "\\\n", 'a "quoted", part', "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert write_csv(rows, str(tmp_path / "csv")) == len(texts)
    back = read_csv(spark, str(tmp_path / "csv"), rows.schema)
    assert [r["text"] for r in back.orderBy("id").collect()] == texts


@pytest.mark.parametrize("edges, want", [((2, 5), {"0-1", "2-4", "5+"}), ((1, 2, 3), {"0", "1", "2", "3+"})])
def test_band_labels_follow_the_edges(spark, edges, want):
    columns = "tenure_days int, total_bets long, support_tickets int, days_since_last_bet long, total_pnl double, bet_frequency double, churned int"
    customers = spark.createDataFrame([(10, n, n, 1, 0.0, 1.0, 0) for n in range(7)], columns)
    bands = churn_by_driver_band(customers, ticket_edges=edges).where("driver = 'support_tickets'")
    assert {r["band"] for r in bands.collect()} == want
    assert {r["activity_band"] for r in tenure_activity_matrix(customers, activity_edges=edges).collect()} == want
