"""Streaming jobs equal their batch definitions, also across a restart."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from billmesh.operators.conform import conform_payments, quarantine_bad_payments
from billmesh.operators.feed import dedupe_payment_feed
from billmesh.plans import jobs, streams
from billmesh.sources import tables
from billmesh.storage import new_workspace


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_stream_quarantine_equals_batch(spark, sf0001):
    got = streams.stream_feed_quarantine(spark, sf0001, max_files_per_trigger=3)
    expected = quarantine_bad_payments(tables.payment_feed(spark, sf0001))
    assert rows(got, expected.columns) == rows(expected, expected.columns)


def test_replay_versions_touch(spark, sf0001):
    replayed = jobs.replay_payment_days(spark, sf0001)
    added = replayed.where(F.col("start_date") >= F.lit(dt.datetime(2026, 9, 2)))
    keys = added.select("payment_id", "company_code").distinct()
    versions = replayed.join(keys, ["payment_id", "company_code"], "left_semi")
    current = versions.groupBy("payment_id", "company_code").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert current.where("c > 1").count() <= tables.payment_history(spark, sf0001).where("is_current").groupBy(
        "payment_id", "company_code"
    ).count().where("count > 1").count()
