"""History plans: current rows, time travel, change logs and integrity reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billmesh.history_table import HistoryTable
from billmesh.operators import history as hist
from billmesh.plans import sql_parts as q
from billmesh.plans.defaults import AS_OF_INSTANT
from billmesh.sources import tables
from billmesh.storage import new_workspace


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.payment_history(spark, data_dir)


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open version of every payment; keys with several current rows yield all."""
    return hist.current_payments(_history(spark, data_dir))


def payments_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """Every version valid at ``instant`` (half-open intervals)."""
    return hist.payments_as_of(_history(spark, data_dir), instant)


def payment_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version change per key, flagging the tracked fields that changed."""
    return hist.payment_change_log(_history(spark, data_dir))


def repair_stored_history(table: HistoryTable, quarantine: str) -> DataFrame:
    """Repair the stored history in a new version; removed rows go to ``quarantine``, unchanged."""
    repaired, removed = hist.repaired_history(table.read())
    removed.write.parquet(quarantine)
    gone = removed.withColumns({"replaces": F.col("is_current"), "is_current": F.lit(None).cast("boolean")})
    table.change(repaired.withColumnRenamed("was_current", "replaces").unionByName(gone))
    return table.read()


def repair_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after its faulty keys were given one current version and touching intervals."""
    work = new_workspace(spark, "repair")
    table = HistoryTable(spark, f"{work}/payment_history")
    table.publish(_history(spark, data_dir))
    return repair_stored_history(table, f"{work}/quarantine")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of normalised status pairs over consecutive versions."""
    return hist.status_transitions(_history(spark, data_dir))


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with other than one current row, overlapping intervals or bad flags."""
    return hist.history_integrity_check(_history(spark, data_dir))


def client_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client over current history: payments, codes paid, total and last payment."""
    return hist.client_activity_summary(_history(spark, data_dir))


def client_payment_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: payments and mean whole-day gap between its consecutive payments."""
    from billmesh.operators.features import client_payment_frequency as frequency

    return frequency(_history(spark, data_dir))


def distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying clients per company code, exact for small codes."""
    return hist.distinct_clients_approx(_history(spark, data_dir))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per company code."""
    return hist.amount_quantiles_approx(_history(spark, data_dir))


CURRENT_PAYMENTS_SQL = "SELECT * FROM payment_history WHERE is_current"

PAYMENTS_AS_OF_SQL = """
SELECT * FROM payment_history
WHERE start_date <= TIMESTAMP '2026-06-15 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2026-06-15 00:00:00' < end_date)
"""

_PAIRS = """
(SELECT *, lag(id) OVER w AS prev_id, lag(payment_at) OVER w AS prev_payment_at, lag(status) OVER w AS prev_status,
        lag(amount) OVER w AS prev_amount, lag(external_client_id) OVER w AS prev_client,
        row_number() OVER w AS version_no
 FROM payment_history WINDOW w AS (PARTITION BY payment_id, company_code ORDER BY start_date, id))
"""

PAYMENT_CHANGE_LOG_SQL = f"""
SELECT payment_id, company_code, prev_id AS from_id, id AS to_id, start_date AS changed_at,
  payment_at IS DISTINCT FROM prev_payment_at AS payment_at_changed,
  {q.strip('status')} IS DISTINCT FROM {q.strip('prev_status')} AS status_changed,
  amount IS DISTINCT FROM prev_amount AS amount_changed,
  {q.strip('external_client_id')} IS DISTINCT FROM {q.strip('prev_client')} AS client_changed
FROM {_PAIRS} WHERE version_no > 1
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT lower({q.strip('prev_status')}) AS from_status, lower({q.strip('status')}) AS to_status, count(*) AS transitions
FROM {_PAIRS} WHERE version_no > 1 GROUP BY ALL
"""

HISTORY_INTEGRITY_CHECK_SQL = """
WITH h AS (SELECT *, coalesce(end_date, TIMESTAMP '9999-12-31') AS end_at FROM payment_history),
k AS (SELECT payment_id, company_code,
        count(*) FILTER (WHERE is_current) AS current_rows,
        count(*) FILTER (WHERE is_current <> (end_date IS NULL) OR (end_date IS NOT NULL AND end_date <= start_date)) AS bad_flags
      FROM h GROUP BY ALL),
o AS (SELECT a.payment_id, a.company_code, count(*) AS "overlaps"
      FROM h a JOIN h b ON a.payment_id = b.payment_id AND a.company_code = b.company_code AND a.id < b.id
      WHERE a.start_date < b.end_at AND b.start_date < a.end_at
        AND a.end_at > a.start_date AND b.end_at > b.start_date
      GROUP BY ALL)
SELECT k.payment_id, k.company_code, current_rows, coalesce("overlaps", 0)::BIGINT AS "overlaps", bad_flags
FROM k LEFT JOIN o USING (payment_id, company_code)
WHERE current_rows <> 1 OR coalesce("overlaps", 0) > 0 OR bad_flags > 0
"""

CLIENT_ACTIVITY_SUMMARY_SQL = """
SELECT external_client_id, count(*) AS payments, count(DISTINCT company_code) AS companies,
  CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, max(payment_at) AS last_payment_at
FROM payment_history WHERE is_current AND external_client_id IS NOT NULL GROUP BY 1
"""

CLIENT_PAYMENT_FREQUENCY_SQL = """
SELECT external_client_id, count(*) AS payments, coalesce(avg(gap)::DOUBLE, 0.0) AS average_frequency,
  min(payment_at) AS first_payment_at, max(payment_at) AS last_payment_at
FROM (SELECT external_client_id, payment_at,
        (epoch_us(payment_at) - epoch_us(lag(payment_at) OVER (PARTITION BY external_client_id
           ORDER BY payment_at, payment_id, company_code))) // 86400000000 AS gap
      FROM payment_history WHERE is_current AND external_client_id IS NOT NULL AND payment_at IS NOT NULL)
GROUP BY 1
"""
