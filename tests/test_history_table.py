"""The stored history: what a merge writes, and what a failed one leaves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from billmesh.operators.conform import conform_payments
from billmesh.plans import feed
from billmesh.schemas import HISTORY_COLUMNS
from billmesh.sources import tables
from billmesh.storage import new_workspace
from tests.builders import feed_rows, history_rows

AS_OF = dt.datetime(2026, 10, 1)


def rows(df, cols=HISTORY_COLUMNS):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def small_history(spark):
    return history_rows(spark, [
        (1, "p1", "2026-03-01", "N001", "pending", "5.00", "U1", "2026-03-01", "2026-03-01", "2026-03-02", "2026-03-05", False),
        (2, "p1", "2026-03-01", "N001", "paid", "5.00", "U1", "2026-03-01", "2026-03-04", "2026-03-05", None, True),
        (3, "p2", None, "N001", "paid", "7.00", None, "2026-03-01", "2026-03-01", "2026-03-02", None, True),
    ])


def small_batch(spark):
    return conform_payments(feed_rows(spark, [
        ("p1", "2026-03-01T00:00:00", "N001", "refunded", "5", "U1", "2026-03-01T00:00:00", "2026-09-30T10:00:00"),
        ("p2", None, "N001", " paid ", "7.0", None, "2026-03-01T00:00:00", "2026-09-30T10:00:00"),
        ("p3", None, "N002", "paid", "1", "U3", "2026-09-30T00:00:00", "2026-09-30T10:00:00"),
    ]))


def test_stored_merge_equals_the_pure_one(spark, sf0001):
    got = feed.history_compaction(spark, sf0001).cache()
    expected = feed.scd2_merge(spark, sf0001)
    assert rows(got, HISTORY_COLUMNS[1:]) == rows(expected, HISTORY_COLUMNS[1:])
    assert got.select("id").distinct().count() == got.count()
    history = tables.payment_history(spark, sf0001).select("id", F.col("is_current").alias("was_current"), F.lit(True).alias("old"))
    marked = got.join(history, "id", "left")
    assert marked.where("NOT was_current AND written").isEmpty()
    assert marked.where("NOT written AND (old IS NULL OR (was_current AND NOT is_current))").isEmpty()
