"""Ledger plans: the newest load per service, the next fetch window, the gate, the upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from billmesh.operators import ledger as led
from billmesh.plans.defaults import (
    FIRST_LOOKBACK_DAYS,
    LEDGER_AT,
    LEDGER_ENTRIES,
    OVERLAP_DAYS,
    REQUIRED_SERVICES,
    RESUME_SERVICES,
    RUN_DAY,
)
from billmesh.sources import tables
from billmesh.storage import VersionedTable, new_workspace


def latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest ledger row of each service."""
    return led.latest_load(tables.load_ledger(spark, data_dir))


def resume_window(
    spark: SparkSession,
    data_dir: str,
    services: list[str] = RESUME_SERVICES,
    today: dt.date = RUN_DAY,
    overlap_days: int = OVERLAP_DAYS,
) -> DataFrame:
    """Lower bound of the next incremental fetch for each requested service."""
    return led.resume_window(
        spark, tables.load_ledger(spark, data_dir), services, today, overlap_days, FIRST_LOOKBACK_DAYS
    )


def prerequisite_gate(spark: SparkSession, data_dir: str, required: list[str] = REQUIRED_SERVICES) -> DataFrame:
    """Required services with no ledger row; a payment run stops if any is returned."""
    return led.prerequisite_gate(spark, tables.load_ledger(spark, data_dir), required)


def ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    entries: list[tuple[str, dt.date | None]] = LEDGER_ENTRIES,
    at: dt.datetime = LEDGER_AT,
    run_day: dt.date = RUN_DAY,
) -> DataFrame:
    """The ledger after recording the entries, written as a new ledger version."""
    new = led.ledger_entries(spark, entries, run_day)
    updated = led.ledger_upsert(tables.load_ledger(spark, data_dir), new, at)
    table = VersionedTable(spark, new_workspace(spark, "ledger") + "/load_ledger")
    return spark.read.parquet(table.publish(updated))


LATEST_LOAD_SQL = """
SELECT * FROM load_ledger l WHERE last_date_update = (SELECT max(last_date_update) FROM load_ledger m
                                                      WHERE m.service_name = l.service_name)
"""

RESUME_WINDOW_SQL = """
WITH s(service_name) AS (VALUES ('payments'), ('companies'), ('new_service')),
l AS (SELECT service_name, max(last_date_update) AS last FROM load_ledger GROUP BY 1)
SELECT s.service_name,
  CASE WHEN last IS NULL THEN DATE '2026-10-01' - INTERVAL 30 DAY
       WHEN last < DATE '2026-10-01' THEN last + INTERVAL 1 DAY - INTERVAL 1 DAY
       ELSE DATE '2026-10-01' END::DATE AS lower_bound,
  DATE '2026-10-01' AS process_date
FROM s LEFT JOIN l USING (service_name)
"""

PREREQUISITE_GATE_SQL = """
SELECT 'companies' AS service_name WHERE NOT EXISTS (SELECT 1 FROM load_ledger WHERE service_name = 'companies')
"""

LEDGER_UPSERT_SQL = """
WITH e(service_name, last_date_update) AS (VALUES ('payments', DATE '2026-10-01'), ('companies', DATE '2026-08-30')),
n AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM load_ledger l
        WHERE l.service_name = e.service_name AND l.last_date_update = e.last_date_update))
SELECT id, service_name, last_date_update, created_at,
  CASE WHEN EXISTS (SELECT 1 FROM e WHERE e.service_name = l.service_name AND e.last_date_update = l.last_date_update)
       THEN TIMESTAMP '2026-10-01 03:00:00' ELSE updated_at END AS updated_at
FROM load_ledger l
UNION ALL
SELECT (SELECT max(id) FROM load_ledger) + row_number() OVER (ORDER BY service_name, last_date_update),
  service_name, last_date_update, TIMESTAMP '2026-10-01 03:00:00', TIMESTAMP '2026-10-01 03:00:00' FROM n
"""
