"""Operators over the payment feed: deduplication and feed quality reports.

Deduplication is a grouped ``max`` over a struct whose field order is the tie
rule. It runs as a partial aggregate before the shuffle, so a key or a company
with a third of all rows never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billmesh.functions.text import normalized_status
from billmesh.functions.times import text_date, whole_days
from billmesh.operators.conform import with_rejection_reason
from billmesh.schemas import CONFORMED_COLUMNS

PAYMENT_KEY = ["payment_id", "company_code"]

# Tie rule for versions of one key: latest update first, then the greatest
# payment time, status, amount, client and creation time (nulls lowest).
_VERSION_ORDER = ["updated_at", "payment_at", "status", "amount", "external_client_id", "created_at"]


def dedupe_payment_feed(conformed: DataFrame, *within: str) -> DataFrame:
    """One row per (payment_id, company_code): the latest version by the tie rule.

    With further columns named in ``within``, one for each of their values.
    """
    latest = conformed.groupBy(*PAYMENT_KEY, *within).agg(F.max(F.struct(*_VERSION_ORDER)).alias("v"))
    return latest.select(*PAYMENT_KEY, *within, "v.*").select(*CONFORMED_COLUMNS, *within)


def feed_key_conflicts(conformed: DataFrame) -> DataFrame:
    """Payment ids sent in several distinct versions, with their code counts.

    ``same_time_conflict`` marks two distinct versions of one key that share
    ``updated_at``, which only the tie rule can order.
    """
    versions = conformed.select(*CONFORMED_COLUMNS).distinct()
    per_time = versions.groupBy("payment_id", "company_code", "updated_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = per_time.groupBy("payment_id").agg(
        F.sum("n").cast("bigint").alias("versions"),
        F.count_distinct("company_code").alias("company_codes"),
        F.max(F.col("n") > 1).alias("same_time_conflict"),
    )
    return per_id.where(F.col("versions") > 1).select(
        "payment_id", "versions", "company_codes", "same_time_conflict"
    )


def daily_update_counts(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Per update date: rows, valid rows, distinct valid keys and unknown-company rows."""
    codes = companies.select("company_code").where(F.col("company_code").isNotNull()).distinct()
    tagged = with_rejection_reason(feed).select(
        text_date(F.col("updated_at")).alias("update_date"),
        "id",
        "company_code",
        F.col("reason").isNull().alias("valid"),
    )
    known = tagged.join(
        codes.withColumn("known", F.lit(True)), "company_code", "left"
    )
    valid = F.col("valid")
    return known.groupBy("update_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.struct("id", "company_code"))).alias("distinct_keys"),
        F.count(F.when(valid & F.col("known").isNull(), 1)).alias("unknown_company_rows"),
    )


def late_corrections_report(deduped: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per update date and company code: versions updated more than N days after creation."""
    lag_days = whole_days(F.col("created_at"), F.col("updated_at"))
    late = deduped.where(
        F.col("updated_at") > F.col("created_at") + F.make_dt_interval(F.lit(late_after_days))
    )
    return late.groupBy(F.to_date("updated_at").alias("update_date"), "company_code").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(lag_days).cast("bigint").alias("max_lag_days"),
    )


def paid_status_count(status_col="status"):
    """Count of rows whose status, stripped and lower-cased, is 'paid'."""
    return F.count(F.when(normalized_status(F.col(status_col)) == "paid", 1))
