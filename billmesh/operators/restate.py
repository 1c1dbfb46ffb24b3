"""Validity intervals of payment versions, rebuilt from all updates of a key at once.

Daily merges keep an update only if it differs from the version before it. Whether
it does is a matter of its neighbour in time alone, so one ordered pass over a
key's updates gives the versions that merging date by date would have left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billmesh.functions.text import strip_space
from billmesh.operators.feed import PAYMENT_KEY, dedupe_payment_feed
from billmesh.schemas import CONFORMED_COLUMNS, HISTORY_COLUMNS


def restated_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The versions of each key after merging ``updates`` date by date onto ``stored``.

    ``stored``: versions that stay whatever the updates say (HISTORY_COLUMNS and
    ``merged``, true for those that earlier dates of the same feed added); their
    end is worked out anew. ``updates``: conformed rows with ``update_day``. New
    versions start at the midnight after their date and have no id yet.
    """
    days = dedupe_payment_feed(updates, "update_day")
    added = days.select(
        F.lit(None).cast("long").alias("id"), *CONFORMED_COLUMNS,
        F.date_add("update_day", 1).cast("timestamp_ntz").alias("start_date"), F.lit(True).alias("merged"))
    seen = F.struct("payment_at", strip_space(F.col("status")), "amount", strip_space(F.col("external_client_id")))
    in_order = Window.partitionBy(*PAYMENT_KEY).orderBy("merged", "start_date", "id")
    versions = (
        stored.select(*added.columns).unionByName(added)
        .withColumn("seen", seen)
        .withColumn("previous", F.lag("seen").over(in_order))
        .where("id IS NOT NULL OR previous IS NULL OR NOT seen <=> previous")
    )
    following = in_order.rowsBetween(1, Window.unboundedFollowing)
    return (
        versions.withColumn("end_date", F.min(F.when(F.col("merged"), F.col("start_date"))).over(following))
        .withColumn("is_current", F.col("end_date").isNull())
        .select(*HISTORY_COLUMNS, "merged")
    )
