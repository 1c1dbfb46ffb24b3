"""Payment updates as they land, and the history restated for the payments they touch.

All valid updates are kept by date. When some land, the payments they belong to get
their versions worked out anew from the first date concerned on, in one pass; only
versions that come out different are written. The order of landing makes no
difference, and rows that land twice change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billmesh.history_table import HistoryTable
from billmesh.operators.conform import split_feed
from billmesh.operators.feed import PAYMENT_KEY
from billmesh.operators.restate import restated_versions
from billmesh.schemas import CONFORMED_PAYMENT, HISTORY_COLUMNS
from billmesh.storage import checkpoint_root, child_names, is_complete, write_marker

_UPDATES = T.StructType([*CONFORMED_PAYMENT.fields, T.StructField("update_day", T.DateType())])


class LandedUpdates:
    """The updates merged into ``history``, kept under ``root`` with their quarantine."""

    def __init__(self, spark: SparkSession, history: HistoryTable, root: str):
        self.spark = spark
        self.history = history
        self.root = root.rstrip("/")

    def land(self, feed: DataFrame, name: str | None = None) -> None:
        """Keep the valid rows of ``feed`` and quarantine the others.

        Landing again under the same ``name`` replaces what it held. The history
        changes only with ``restate``.
        """
        name = name or f"{len(child_names(self.spark, f'{self.root}/landed')):012d}"
        good, bad = split_feed(feed)
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/landing={name}")
        by_day = good.withColumn("update_day", F.to_date("updated_at"))
        by_day.write.mode("overwrite").partitionBy("update_day").parquet(f"{self.root}/landed/landing={name}")

    def _updates(self, landings: list[str]) -> DataFrame:
        paths = [f"{self.root}/landed/{landing}/{day}" for landing in landings
                 for day in child_names(self.spark, f"{self.root}/landed/{landing}") if day.startswith("update_day=")]
        if not paths:
            return self.spark.createDataFrame([], _UPDATES)
        reader = self.spark.read.schema(_UPDATES).option("basePath", f"{self.root}/landed")
        return reader.parquet(*paths).select(*_UPDATES.names)

    def _version_before(self) -> int:
        """The version of the history that no landed update has touched."""
        marks = child_names(self.spark, f"{self.root}/version_before")
        if not marks:
            marks = [str(self.history.versions()[-1])]
            write_marker(self.spark, f"{self.root}/version_before/{marks[0]}/_SUCCESS")
        return int(marks[0])

    def restate(self) -> None:
        """Bring the history up to date with all that has landed; after a stop, simply run it again."""
        checkpoint_root(self.spark)
        before = self.history.read(self._version_before())
        complete = [x for x in child_names(self.spark, f"{self.root}/landed") if is_complete(self.spark, f"{self.root}/landed/{x}")]
        new = [landing for landing in complete if not is_complete(self.spark, f"{self.root}/restated/{landing}")]
        late = self._updates(new).groupBy(*PAYMENT_KEY).agg(F.min("update_day").alias("first_day")).checkpoint()
        first_day = late.agg(F.min("first_day")).first()[0]
        if first_day is not None:
            self._restate_keys(late.select(*PAYMENT_KEY), first_day, before, self._updates(complete))
        for landing in new:
            write_marker(self.spark, f"{self.root}/restated/{landing}/_SUCCESS")

    def _restate_keys(self, keys: DataFrame, first_day: dt.date, before: DataFrame, updates: DataFrame) -> None:
        last_id = before.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        own = before.where("is_current").join(keys, PAYMENT_KEY, "left_semi").withColumn("merged", F.lit(False))
        stored = self.history.read().join(keys, PAYMENT_KEY, "left_semi").checkpoint()
        merged = stored.where(F.col("id") > last_id).withColumn("merged", F.lit(True))
        # Updates of a day start versions at the next midnight: those up to the first day's are settled.
        settled = merged.where(F.col("start_date") <= F.lit(first_day).cast("timestamp_ntz"))
        later = updates.where(F.col("update_day") >= F.lit(first_day)).join(keys, PAYMENT_KEY, "left_semi")
        own = own.checkpoint()
        restated = restated_versions(own.unionByName(settled), later)

        # A version is the same as before if its place in time and all its values are.
        found = stored.where(F.col("id") <= last_id).join(own.select("id"), "id", "left_semi").withColumn("merged", F.lit(False))
        place = [*PAYMENT_KEY, "start_date", "merged", F.when(~F.col("merged"), F.col("id")).alias("own_id")]
        old = found.unionByName(merged).select(*place, F.struct(*HISTORY_COLUMNS).alias("old"))
        now = restated.select(*place, F.struct(*HISTORY_COLUMNS).alias("now"))
        same_place = [*PAYMENT_KEY, "start_date", "merged"]
        values = [c for c in HISTORY_COLUMNS if c != "id"]
        differs = ~F.struct(*[F.col(f"old.{c}") for c in values]).eqNullSafe(F.struct(*[F.col(f"now.{c}") for c in values]))
        changes = (
            old.withColumn("own_id", F.coalesce("own_id", F.lit(-1)))
            .join(now.withColumn("own_id", F.coalesce("own_id", F.lit(-1))), [*same_place, "own_id"], "full")
            .where(F.col("old").isNull() | F.col("now").isNull() | differs)
            .select("old", "now").checkpoint()
        )
        if changes.isEmpty():
            return
        next_id = self.history.read().agg(F.max("id")).first()[0] or 0
        fresh = F.lit(next_id + 1) + F.monotonically_increasing_id()
        values = [F.col(f"now.{c}").alias(c) for c in values]
        self.history.change(changes.select(F.coalesce("now.id", "old.id", fresh).alias("id"), *values, F.col("old.is_current").alias("replaces")))
        self.history.fold()
