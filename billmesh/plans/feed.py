"""Feed plans: validation, conformance, deduplication, quality reports, landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billmesh.history_table import HistoryTable
from billmesh.operators import conform
from billmesh.operators import feed as feed_ops
from billmesh.operators import scd2
from billmesh.operators.history import current_payments
from billmesh.plans import sql_parts as q
from billmesh.plans.defaults import LANDED_DATES, LATE_AFTER_DAYS, PAGED_SCAN_BOUND, RUN_AS_OF, SCAN_BOUND
from billmesh.schemas import FEED_COLUMNS, HISTORY_COLUMNS
from billmesh.sources import landing, paged_api, tables
from billmesh.storage import new_workspace


def conform_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed rows typed to the history's columns; raw text kept where stored raw."""
    return conform.conform_payments(tables.payment_feed(spark, data_dir))


def quarantine_bad_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed rows with the first failed rule, written to a quarantine folder."""
    bad = conform.quarantine_bad_payments(tables.payment_feed(spark, data_dir))
    path = new_workspace(spark, "quarantine") + "/quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedupe_payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version per payment key: the latest update, ties by the fixed rule."""
    return feed_ops.dedupe_payment_feed(conform_payments(spark, data_dir))


def change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """new / changed / unchanged per deduplicated feed key against the stored history."""
    return scd2.change_classification(conform_payments(spark, data_dir), tables.payment_history(spark, data_dir))


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids the feed sends in several distinct versions or under several codes."""
    return feed_ops.feed_key_conflicts(conform_payments(spark, data_dir))


def daily_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per update date: rows received, valid rows, distinct keys, unknown-company rows."""
    return feed_ops.daily_update_counts(tables.payment_feed(spark, data_dir), tables.company_feed(spark, data_dir))


def late_corrections_report(spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per update date and code: latest versions updated over N days after creation."""
    return feed_ops.late_corrections_report(dedupe_payment_feed(spark, data_dir), late_after_days)


def unknown_company_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current history rows and latest feed versions whose company code has no company."""
    codes = tables.company_feed(spark, data_dir).select("company_code").where(F.col("company_code").isNotNull())
    history = current_payments(tables.payment_history(spark, data_dir)).select(
        F.lit("history").alias("source"), "company_code", "amount"
    )
    latest = dedupe_payment_feed(spark, data_dir).select(F.lit("feed").alias("source"), "company_code", "amount")
    return (
        history.unionByName(latest)
        .join(codes, "company_code", "left_anti")
        .groupBy("source", "company_code")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast("decimal(25,2)").alias("amount"),
        )
    )


def incremental_payment_scan(spark: SparkSession, data_dir: str, bound: dt.date | None = SCAN_BOUND) -> DataFrame:
    """Raw feed records updated on or after the inclusive bound, as received."""
    return landing.incremental_scan(tables.payment_feed(spark, data_dir), bound)


def paged_payment_scan(spark: SparkSession, data_dir: str, bound: dt.date | None = PAGED_SCAN_BOUND) -> DataFrame:
    """All records in the saved API answers to requests for updates since ``bound``, as received."""
    answers = paged_api.latest_answers(tables.read_table(spark, data_dir, "payment_pages"), bound)
    return paged_api.scan_pages(answers, FEED_COLUMNS)


def land_payments_by_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the raw feed partitioned by update date; return the manifest of dates written."""
    root = root or new_workspace(spark, "landing") + "/payments"
    manifest = landing.land_by_date(tables.payment_feed(spark, data_dir), root)
    return manifest.select("update_date", F.col("rows").cast("bigint"))


def read_landed_dates(
    spark: SparkSession, data_dir: str, dates: list[dt.date] = LANDED_DATES, root: str | None = None
) -> DataFrame:
    """Land the feed, then read back only the listed update dates."""
    root = root or new_workspace(spark, "landing") + "/payments"
    landing.land_by_date(tables.payment_feed(spark, data_dir), root)
    return landing.read_landed(spark, root, dates)


def conform_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension from the snapshot; fails on a record without id, code or name."""
    return conform.conform_companies(tables.company_feed(spark, data_dir))


def duplicate_company_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes held by two or more distinct company ids in the snapshot."""
    ids = tables.company_feed(spark, data_dir).select("company_code", F.col("id").cast("string").alias("id")).distinct()
    return (
        ids.groupBy("company_code")
        .agg(F.count("id").alias("companies"), F.array_sort(F.collect_list("id")).alias("company_ids"))
        .where(F.col("companies") >= 2)
    )


def scd2_merge(spark: SparkSession, data_dir: str, as_of: dt.datetime = RUN_AS_OF) -> DataFrame:
    """The history after merging the whole valid feed at ``as_of``, written as a new version."""
    from billmesh.storage import VersionedTable

    merged = scd2.scd2_merge(tables.payment_history(spark, data_dir), conform_payments(spark, data_dir), as_of)
    table = VersionedTable(spark, new_workspace(spark, "history") + "/payment_history")
    return spark.read.parquet(table.publish(merged))


def history_compaction(spark: SparkSession, data_dir: str, as_of: dt.datetime = RUN_AS_OF) -> DataFrame:
    """The stored history after merging the whole valid feed, with ``written``: whether the merge wrote the row."""
    table = HistoryTable(spark, new_workspace(spark, "history") + "/payment_history")
    table.publish(tables.payment_history(spark, data_dir))
    before = [row.part for row in table.read(with_part=True).select("part").distinct().collect()]
    scd2.merge_into(table, conform_payments(spark, data_dir), as_of)
    rows = table.read(with_part=True)
    return rows.select(*HISTORY_COLUMNS, (~F.col("part").isin(before)).alias("written"))


CONFORM_PAYMENTS_SQL = f"SELECT * FROM {q.conformed()}"

QUARANTINE_BAD_PAYMENTS_SQL = f"""
SELECT * FROM (SELECT *, {q.reason()} AS reason FROM payment_feed) WHERE reason IS NOT NULL
"""

DEDUPE_PAYMENT_FEED_SQL = f"SELECT * FROM {q.deduped()}"

CHANGE_CLASSIFICATION_SQL = f"""
WITH b AS {q.deduped()},
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id, company_code
        ORDER BY start_date DESC, id DESC) AS rn FROM payment_history WHERE is_current) WHERE rn = 1)
SELECT b.payment_id, b.company_code,
  CASE WHEN s.id IS NULL THEN 'new'
       WHEN b.payment_at IS DISTINCT FROM s.payment_at
         OR {q.strip('b.status')} IS DISTINCT FROM {q.strip('s.status')}
         OR b.amount IS DISTINCT FROM s.amount
         OR {q.strip('b.external_client_id')} IS DISTINCT FROM {q.strip('s.external_client_id')}
       THEN 'changed' ELSE 'unchanged' END AS action
FROM b LEFT JOIN s ON b.payment_id = s.payment_id AND b.company_code = s.company_code
"""

FEED_KEY_CONFLICTS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM {q.conformed()}),
t AS (SELECT payment_id, company_code, updated_at, count(*) AS n FROM v GROUP BY ALL)
SELECT payment_id, sum(n)::BIGINT AS versions, count(DISTINCT company_code) AS company_codes,
       max(n > 1) AS same_time_conflict
FROM t GROUP BY payment_id HAVING sum(n) > 1
"""

DAILY_UPDATE_COUNTS_SQL = f"""
WITH f AS (SELECT *, TRY_CAST(split_part(updated_at, 'T', 1) AS DATE) AS update_date,
                  ({q.reason()}) IS NULL AS valid FROM payment_feed)
SELECT update_date, count(*) AS rows, count(*) FILTER (WHERE valid) AS valid_rows,
  count(DISTINCT (id, company_code)) FILTER (WHERE valid) AS distinct_keys,
  count(*) FILTER (WHERE valid AND company_code NOT IN
      (SELECT company_code FROM company_feed WHERE company_code IS NOT NULL)) AS unknown_company_rows
FROM f GROUP BY update_date
"""

LATE_CORRECTIONS_REPORT_SQL = f"""
SELECT CAST(updated_at AS DATE) AS update_date, company_code, count(*) AS late_rows,
  max((epoch_us(updated_at) - epoch_us(created_at)) // 86400000000)::BIGINT AS max_lag_days
FROM {q.deduped()} WHERE updated_at > created_at + INTERVAL 7 DAY GROUP BY ALL
"""

UNKNOWN_COMPANY_PAYMENTS_SQL = f"""
WITH p AS (SELECT 'history' AS source, company_code, amount FROM payment_history WHERE is_current
           UNION ALL SELECT 'feed', company_code, amount FROM {q.deduped()})
SELECT source, company_code, count(*) AS payments, CAST(sum(amount) AS DECIMAL(25,2)) AS amount
FROM p WHERE NOT EXISTS (SELECT 1 FROM company_feed c WHERE c.company_code = p.company_code)
GROUP BY ALL
"""

INCREMENTAL_PAYMENT_SCAN_SQL = """
SELECT * FROM payment_feed WHERE TRY_CAST(split_part(updated_at, 'T', 1) AS DATE) >= DATE '2026-09-15'
"""

CONFORM_COMPANIES_SQL = f"SELECT * FROM {q.dimension()}"

DUPLICATE_COMPANY_CODES_SQL = """
SELECT company_code, count(DISTINCT id) AS companies, list_sort(list(DISTINCT CAST(id AS VARCHAR))) AS company_ids
FROM company_feed GROUP BY company_code HAVING count(DISTINCT id) >= 2
"""

LAND_PAYMENTS_BY_DATE_SQL = """
SELECT CAST(split_part(updated_at, 'T', 1) AS DATE) AS update_date, count(*) AS rows FROM payment_feed GROUP BY 1
"""

READ_LANDED_DATES_SQL = """
SELECT *, CAST(split_part(updated_at, 'T', 1) AS DATE) AS update_date FROM payment_feed
WHERE CAST(split_part(updated_at, 'T', 1) AS DATE) IN (DATE '2026-09-03', DATE '2026-09-04', DATE '2026-10-20')
"""
