"""Validate and type the raw feeds.

``conform_payments`` and ``quarantine_bad_payments`` share one rule column, so
every feed row lands in exactly one of them. Raw text is kept where the
history stores it raw (status, company code, client id); only times and
amounts are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billmesh.functions.amounts import parse_amount
from billmesh.functions.text import is_blank
from billmesh.functions.times import parse_wall_clock
from billmesh.schemas import CONFORMED_COLUMNS, DIMENSION_COLUMNS, FEED_COLUMNS

# Validation rules for a payment record, in the order they are reported.
PAYMENT_RULES = [
    "missing_id",
    "missing_company_code",
    "missing_status",
    "bad_amount",
    "bad_created_at",
    "bad_updated_at",
    "bad_payment_at",
]


_PARSED = {
    "_amount": lambda: parse_amount(F.col("amount")),
    "_created_at": lambda: parse_wall_clock(F.col("created_at")),
    "_updated_at": lambda: parse_wall_clock(F.col("updated_at")),
    "_payment_at": lambda: parse_wall_clock(F.col("payment_at")),
}


def _with_parsed(feed: DataFrame) -> DataFrame:
    """Feed rows plus each parsed value, computed once per row."""
    return feed.select(*FEED_COLUMNS, *[make().alias(name) for name, make in _PARSED.items()])


def _reason_of_parsed() -> Column:
    failures = [
        ("missing_id", is_blank(F.col("id"))),
        ("missing_company_code", is_blank(F.col("company_code"))),
        ("missing_status", F.col("status").isNull()),
        ("bad_amount", F.col("_amount").isNull()),
        ("bad_created_at", F.col("_created_at").isNull()),
        ("bad_updated_at", F.col("_updated_at").isNull()),
        ("bad_payment_at", F.col("payment_at").isNotNull() & F.col("_payment_at").isNull()),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(failures):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def with_rejection_reason(feed: DataFrame) -> DataFrame:
    """Feed rows with parsed values and ``reason``, the first failed rule (null if valid)."""
    return _with_parsed(feed).withColumn("reason", _reason_of_parsed())


def _typed(checked: DataFrame) -> DataFrame:
    return checked.select(
        F.col("id").alias("payment_id"),
        F.col("_payment_at").alias("payment_at"),
        F.col("company_code"),
        F.col("status"),
        F.col("_amount").alias("amount"),
        F.col("external_client_id"),
        F.col("_created_at").alias("created_at"),
        F.col("_updated_at").alias("updated_at"),
    )


def conform_payments(feed: DataFrame) -> DataFrame:
    """Valid feed rows typed to the history's eight payment columns; repeats kept."""
    checked = with_rejection_reason(feed)
    return _typed(checked.where(F.col("reason").isNull())).select(*CONFORMED_COLUMNS)


def quarantine_bad_payments(feed: DataFrame) -> DataFrame:
    """Feed rows that fail validation, unchanged, with the first failed rule."""
    return with_rejection_reason(feed).where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conformed valid rows, quarantined rows), sharing one rule evaluation."""
    checked = with_rejection_reason(feed)
    good = _typed(checked.where(F.col("reason").isNull())).select(*CONFORMED_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")
    return good, bad


def company_dimension(snapshot: DataFrame) -> DataFrame:
    """Distinct snapshot records as the dimension's six columns, without validation."""
    return (
        snapshot.select(
            F.col("id").cast("string").alias("company_id"),
            "company_code",
            "company_name",
            F.col("category_id").cast("int"),
            "category_name",
            F.coalesce(F.col("is_top_biller"), F.lit(False)).alias("is_top_biller"),
        )
        .distinct()
        .select(*DIMENSION_COLUMNS)
    )


def invalid_company_records(snapshot: DataFrame) -> DataFrame:
    """Snapshot records lacking an id, a code or a name (null or blank)."""
    return snapshot.where(
        is_blank(F.col("id")) | is_blank(F.col("company_code")) | is_blank(F.col("company_name"))
    )


def conform_companies(snapshot: DataFrame) -> DataFrame:
    """The company dimension; evaluating it fails if any record lacks id, code or name.

    The check is a scalar subquery over the whole snapshot, so filters that a
    later join pushes into the scan cannot hide an invalid record from it.
    """
    invalid = invalid_company_records(snapshot).select(F.count(F.lit(1)))
    guarded = snapshot.withColumn(
        "id",
        F.when(
            invalid.scalar() > 0,
            F.raise_error(F.lit("company snapshot has a record without id, company_code or company_name")),
        ).otherwise(F.col("id")),
    )
    return company_dimension(guarded)
