"""Read-side operators over the type-2 payment history.

The history has one row per version of a payment key (payment_id,
company_code), valid over the half-open interval [start_date, end_date).
Every operator here is a filter, a grouped aggregate or a window over one key;
keys are single payments, so no window group grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billmesh.functions.text import normalized_status, strip_space
from billmesh.schemas import HISTORY_COLUMNS

PAYMENT_KEY = ["payment_id", "company_code"]


def current_payments(history: DataFrame) -> DataFrame:
    """The open version of every payment; a key with several current rows yields all."""
    return history.where(F.col("is_current"))


def training_window(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Current versions created strictly after ``cutoff`` that have a payment time.

    Status is deliberately not filtered and there is no upper bound.
    """
    return current_payments(history).where(
        (F.col("created_at") > F.lit(cutoff).cast("timestamp_ntz")) & F.col("payment_at").isNotNull()
    )


def payments_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Every version valid at ``instant``: start_date <= t < end_date (null end is open)."""
    t = F.lit(instant).cast("timestamp_ntz")
    return history.where(
        (F.col("start_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date")))
    )


def tracked_changes(prev_prefix: str = "prev_") -> dict[str, Column]:
    """Null-safe change flags between a version and the one before it.

    Status and client are compared after stripping Unicode white space at both
    ends (case kept); amounts compare as decimals; created_at and updated_at
    never count as a change.
    """

    def differs(a: Column, b: Column) -> Column:
        return ~a.eqNullSafe(b)

    p = prev_prefix
    return {
        "payment_at_changed": differs(F.col("payment_at"), F.col(p + "payment_at")),
        "status_changed": differs(strip_space(F.col("status")), strip_space(F.col(p + "status"))),
        "amount_changed": differs(F.col("amount"), F.col(p + "amount")),
        "client_changed": differs(
            strip_space(F.col("external_client_id")), strip_space(F.col(p + "external_client_id"))
        ),
    }


def version_pairs(history: DataFrame) -> DataFrame:
    """Each history row with its predecessor in the key, ordered by start_date then id."""
    w = Window.partitionBy(*PAYMENT_KEY).orderBy("start_date", "id")
    prev_cols = ["id", "payment_at", "status", "amount", "external_client_id"]
    with_prev = history.select(
        *HISTORY_COLUMNS, *[F.lag(c).over(w).alias("prev_" + c) for c in prev_cols],
        F.row_number().over(w).alias("version_no"),
    )
    return with_prev.where(F.col("version_no") > 1)


def payment_change_log(history: DataFrame) -> DataFrame:
    """One row per version that has a predecessor, flagging the tracked fields that changed."""
    flags = tracked_changes()
    return version_pairs(history).select(
        "payment_id",
        "company_code",
        F.col("prev_id").alias("from_id"),
        F.col("id").alias("to_id"),
        F.col("start_date").alias("changed_at"),
        *[expr.alias(name) for name, expr in flags.items()],
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) over consecutive versions, unchanged pairs included."""
    pairs = version_pairs(history)
    return pairs.groupBy(
        normalized_status(F.col("prev_status")).alias("from_status"),
        normalized_status(F.col("status")).alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def history_integrity_check(history: DataFrame) -> DataFrame:
    """Keys with other than one current row, overlapping intervals, or inconsistent flags.

    Overlaps are counted with a sweep instead of pairing rows: each non-empty
    interval adds +1 at its start and -1 at its end (ends first on equal
    times, as intervals are half-open). The number of intervals open just
    before a start is the number of earlier intervals overlapping it, and the
    sum over starts is the number of overlapping pairs. Keys are single
    payments, so the window groups stay small.
    """
    far_future = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz")
    end_at = F.coalesce(F.col("end_date"), far_future)
    bad_flag = (F.col("is_current") != F.col("end_date").isNull()) | (
        F.col("end_date").isNotNull() & (F.col("end_date") <= F.col("start_date"))
    )
    flags = history.groupBy(*PAYMENT_KEY).agg(
        F.count(F.when(F.col("is_current"), 1)).alias("current_rows"),
        F.count(F.when(bad_flag, 1)).alias("bad_flags"),
    )
    intervals = history.where(end_at > F.col("start_date")).select(
        *PAYMENT_KEY, "id", F.col("start_date"), end_at.alias("end_at")
    )
    events = intervals.select(
        *PAYMENT_KEY,
        F.explode(
            F.array(
                F.struct(F.col("start_date").alias("t"), F.lit(1).alias("kind"), "id", F.lit(1).alias("delta")),
                F.struct(F.col("end_at").alias("t"), F.lit(0).alias("kind"), "id", F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select(*PAYMENT_KEY, "e.*")
    w = (
        Window.partitionBy(*PAYMENT_KEY)
        .orderBy("t", "kind", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_before = F.coalesce(F.sum("delta").over(w), F.lit(0))
    overlaps = (
        events.select(*PAYMENT_KEY, "kind", open_before.alias("open_before"))
        .where(F.col("kind") == 1)
        .groupBy(*PAYMENT_KEY)
        .agg(F.sum("open_before").cast("bigint").alias("overlaps"))
    )
    report = flags.join(overlaps, PAYMENT_KEY, "left").select(
        *PAYMENT_KEY,
        "current_rows",
        F.coalesce(F.col("overlaps"), F.lit(0)).cast("bigint").alias("overlaps"),
        "bad_flags",
    )
    return report.where(
        (F.col("current_rows") != 1) | (F.col("overlaps") > 0) | (F.col("bad_flags") > 0)
    )


def repaired_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the keys that ``history_integrity_check`` lists: (their rows after it, with ``was_current``; the rows removed).

    The current row with the latest start stays current, or the last row of all if
    none is current. Rows that start no earlier leave the history, and so do all but
    the greatest id among earlier ones that start together. The others end where
    the next one starts.
    """
    listed = history.join(history_integrity_check(history).select(*PAYMENT_KEY), PAYMENT_KEY, "left_semi")
    place = F.struct("start_date", "id")
    key = Window.partitionBy(*PAYMENT_KEY)
    last_to_start = F.col("id") == F.max("id").over(Window.partitionBy(*PAYMENT_KEY, "start_date"))
    marked = (
        listed.withColumn("_last", F.coalesce(F.max(F.when(F.col("is_current"), place)).over(key), F.max(place).over(key)))
        .withColumn("_stays", (F.col("id") == F.col("_last.id")) | ((F.col("start_date") < F.col("_last.start_date")) & last_to_start))
    )
    end = F.lead("start_date").over(key.orderBy("start_date"))
    marked = marked.withColumn("was_current", F.col("is_current"))
    repaired = marked.where("_stays").withColumn("end_date", end).withColumn("is_current", F.col("end_date").isNull())
    return repaired.select(*HISTORY_COLUMNS, "was_current"), marked.where("NOT _stays").select(*HISTORY_COLUMNS)


def client_activity_summary(history: DataFrame) -> DataFrame:
    """Per client over current history: payments, distinct codes, total and last payment."""
    return (
        current_payments(history)
        .where(F.col("external_client_id").isNotNull())
        .groupBy("external_client_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("company_code").alias("companies"),
            F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
            F.max("payment_at").alias("last_payment_at"),
        )
    )


def distinct_clients_approx(history: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct paying clients per company code.

    One pass of theta sketches of ``2**log_entries`` entries: exact below that
    many clients, and off by about 1 % (one standard deviation) above.
    """
    return (
        current_payments(history)
        .where(F.col("external_client_id").isNotNull())
        .groupBy("company_code")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("external_client_id", log_entries)).alias("clients"))
        .select("company_code", F.col("clients").cast("bigint"))
    )


def amount_quantiles_approx(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per company code.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most 1/accuracy of the row count; it merges partial sketches, so
    a hot code does not gather its rows in one task.
    """
    return (
        current_payments(history)
        .groupBy("company_code")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "company_code",
            "payments",
            F.col("q")[0].cast("decimal(15,2)").alias("p50"),
            F.col("q")[1].cast("decimal(15,2)").alias("p90"),
        )
    )
