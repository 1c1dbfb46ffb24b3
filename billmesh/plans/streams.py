"""Streaming plans over the given tables.

The feed is first landed by update date, as the daily landing job lays it out;
the streaming job then consumes those files. ``max_files_per_trigger`` sets the
micro-batch size. Results depend neither on it nor on the order of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billmesh.history_table import HistoryTable
from billmesh.sources import landing, tables
from billmesh.storage import new_workspace
from billmesh.streaming import feed_stream


def land_feed(spark: SparkSession, data_dir: str, root: str) -> None:
    """Land the whole raw feed by update date, in one pass over it."""
    landing.land_by_date(tables.payment_feed(spark, data_dir), root)


def stream_feed_quarantine(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 4) -> DataFrame:
    """Quarantined rows after streaming the whole landed feed."""
    work = new_workspace(spark, "stream_quarantine")
    land_feed(spark, data_dir, f"{work}/landing")
    feed_stream.run_feed_quarantine(spark, f"{work}/landing", f"{work}/out", max_files_per_trigger)
    return spark.read.parquet(f"{work}/out/quarantine")


def stream_company_daily_totals(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 4) -> DataFrame:
    """Daily totals per company code over the latest version of each payment."""
    work = new_workspace(spark, "stream_totals")
    land_feed(spark, data_dir, f"{work}/landing")
    feed_stream.run_company_daily_totals(spark, f"{work}/landing", f"{work}/out", max_files_per_trigger)
    return feed_stream.latest_totals(spark, f"{work}/out")


def ingest_payments_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 4) -> DataFrame:
    """The history after streaming every landed date into it."""
    work = new_workspace(spark, "stream_ingest")
    land_feed(spark, data_dir, f"{work}/landing")
    history = HistoryTable(spark, f"{work}/payment_history")
    history.publish(tables.payment_history(spark, data_dir))
    feed_stream.run_ingest_stream(spark, f"{work}/landing", history, f"{work}/stream", max_files_per_trigger)
    return feed_stream.final_history(history)
