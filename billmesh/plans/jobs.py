"""End-to-end jobs. Each composes operators, writes its outputs as new table
versions under a work folder, and returns the table it is responsible for.

Order of effects follows one rule: publish the data first, then record the
load in the ledger. A job that stops half-way leaves the ledger where it was,
so a rerun fetches the same window again, and merging a batch twice changes
nothing, so the rerun is safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billmesh.functions.text import is_blank
from billmesh.history_table import HistoryTable
from billmesh.operators import conform
from billmesh.operators import features as feat
from billmesh.operators import ledger as led
from billmesh.operators import scd2
from billmesh.plans import sql_parts as q
from billmesh.plans.defaults import (
    DAILY_TRAINING_DAYS,
    FIRST_LOOKBACK_DAYS,
    MODEL_CUTOFF,
    OVERLAP_DAYS,
    PUBLISH_CUTOFF,
    REQUIRED_SERVICES,
    RUN_AS_OF,
    RUN_DAY,
)
from billmesh.functions.times import text_date
from billmesh.schemas import COMPANY_DIMENSION, CONFORMED_PAYMENT, LEDGER_COLUMNS
from billmesh.sources import landing, model_files, tables
from billmesh.sources.paged_api import PageFetcher, read_paged_api
from billmesh.storage import VersionedTable, child_names, is_complete, new_workspace, write_marker


@dataclass
class Warehouse:
    """Where the jobs keep their tables, each in versions that are never changed."""

    root: str

    def history(self, spark) -> HistoryTable:
        return HistoryTable(spark, f"{self.root}/payment_history")

    def ledger(self, spark) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/load_ledger")

    def dimension(self, spark) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/companies")

    def model(self, spark) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/model")

    @property
    def landing(self) -> str:
        return f"{self.root}/landing/payments"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/payments"

    @property
    def validation(self) -> str:
        return f"{self.root}/validation"


def seed_warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A new warehouse whose history and ledger start as copies of the given tables."""
    wh = Warehouse(new_workspace(spark, name))
    wh.history(spark).publish(tables.payment_history(spark, data_dir))
    wh.ledger(spark).publish(tables.load_ledger(spark, data_dir))
    return wh


# ---------------------------------------------------------------- companies


def refresh_companies_job(
    spark: SparkSession, snapshot: DataFrame, wh: Warehouse, run_day: dt.date, at: dt.datetime
) -> DataFrame:
    """Validate a full company snapshot, replace the dimension, then record the load.

    A record without id, code or name, or an empty snapshot, fails the job
    before anything is published.
    """
    missing = is_blank(F.col("id")) | is_blank(F.col("company_code")) | is_blank(F.col("company_name"))
    stats = snapshot.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(missing, 1)).alias("invalid")
    ).first()
    if stats["rows"] == 0:
        raise ValueError("refusing to publish an empty company snapshot")
    if stats["invalid"]:
        raise ValueError(f"company snapshot has {stats['invalid']} record(s) without id, code or name")
    dim_path = wh.dimension(spark).publish(conform.company_dimension(snapshot))
    ledger = wh.ledger(spark).read_latest(None)
    entries = led.ledger_entries(spark, [("companies", None)], run_day)
    wh.ledger(spark).publish(led.ledger_upsert(ledger, entries, at).select(*LEDGER_COLUMNS))
    return spark.read.schema(COMPANY_DIMENSION).parquet(dim_path)


def refresh_companies(
    spark: SparkSession, data_dir: str, run_day: dt.date = RUN_DAY, at: dt.datetime = RUN_AS_OF
) -> DataFrame:
    """Weekly job: read the snapshot, validate it, publish the dimension, record the load."""
    wh = Warehouse(new_workspace(spark, "refresh_companies"))
    wh.ledger(spark).publish(tables.load_ledger(spark, data_dir))
    return refresh_companies_job(spark, tables.company_feed(spark, data_dir), wh, run_day, at)


# ---------------------------------------------------------------- payments


def write_quarantine(bad: DataFrame, root: str, dates: list[dt.date]) -> None:
    """Write rejected rows partitioned by update date, replacing every one of ``dates``.

    A rerun that re-reads a date replaces that date's quarantine, also where no
    bad row is left; dates it does not read keep what earlier runs wrote.
    """
    spark = bad.sparkSession
    dated = bad.withColumn("update_date", text_date(F.col("updated_at"))).checkpoint()
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("update_date").parquet(root)
    still_bad = {r.update_date for r in dated.select("update_date").distinct().collect()}
    held = set(child_names(spark, root))
    for date in dates:
        if date not in still_bad and f"update_date={date}" in held:
            dated.drop("update_date").limit(0).write.mode("overwrite").parquet(f"{root}/update_date={date}")


def ingest_payments_job(
    spark: SparkSession,
    feed: DataFrame | Callable[[dt.date], DataFrame],
    wh: Warehouse,
    run_day: dt.date,
    as_of: dt.datetime,
    overlap_days: int = OVERLAP_DAYS,
) -> DataFrame:
    """Fetch, land, quarantine, merge and record one day's payments.

    ``feed`` is either a table of raw records, filtered here to the rows
    updated since the bound, or a function that fetches those rows given the
    bound (such as the paged API reader, which sends the bound to the
    server). The ledger is advanced only after the merged history is
    published.
    """
    ledger = wh.ledger(spark).read_latest(None)
    led.assert_prerequisites(spark, ledger, REQUIRED_SERVICES)
    window = led.resume_window(spark, ledger, ["payments"], run_day, overlap_days, FIRST_LOOKBACK_DAYS).first()
    bound = window["lower_bound"]

    scanned = feed(bound).checkpoint() if callable(feed) else landing.incremental_scan(feed, bound)
    manifest = landing.land_by_date(scanned, wh.landing)
    dates = [r.update_date for r in manifest.select("update_date").collect() if r.update_date is not None]
    landed = landing.read_landed(spark, wh.landing, dates).drop("update_date")

    good, bad = conform.split_feed(landed)
    if callable(feed):  # fetched rows without a readable update date belong to no landed date
        undated = scanned.where(text_date(F.col("updated_at")).isNull())
        bad = bad.unionByName(conform.split_feed(undated)[1])
    write_quarantine(bad, wh.quarantine, dates)

    scd2.merge_into(wh.history(spark), good, as_of)

    entries = led.ledger_entries(spark, [("payments", run_day)], run_day)
    wh.ledger(spark).publish(led.ledger_upsert(ledger, entries, as_of).select(*LEDGER_COLUMNS))
    return wh.history(spark).read()


def ingest_payments(
    spark: SparkSession,
    data_dir: str,
    run_day: dt.date = RUN_DAY,
    as_of: dt.datetime = RUN_AS_OF,
    overlap_days: int = OVERLAP_DAYS,
) -> DataFrame:
    """Daily job over the given tables; returns the merged history."""
    wh = seed_warehouse(spark, data_dir, "ingest_payments")
    return ingest_payments_job(spark, tables.payment_feed(spark, data_dir), wh, run_day, as_of, overlap_days)


def merge_dates_in_order(spark: SparkSession, conformed: DataFrame, table: HistoryTable, work_root: str) -> DataFrame:
    """Merge conformed rows one update date at a time, oldest first, each at the next midnight.

    The rows are staged once by update date, so each merge reads only its own. Every
    date merged is marked, so a run that was stopped goes on where it was.
    """
    staged = f"{work_root}/staged"
    if not is_complete(spark, staged):
        by_day = conformed.withColumn("update_day", F.to_date("updated_at"))
        by_day.write.mode("overwrite").partitionBy("update_day").parquet(staged)
    for folder in child_names(spark, staged):
        done = f"{work_root}/merged/{folder}"
        if folder.startswith("update_day=") and not is_complete(spark, done):
            day = dt.date.fromisoformat(folder.removeprefix("update_day="))
            batch = spark.read.schema(CONFORMED_PAYMENT).parquet(f"{staged}/{folder}")
            scd2.merge_into(table, batch, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
            write_marker(spark, f"{done}/_SUCCESS")
    return table.read()


def replay_payment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up job: merge the valid feed into the history one update date at a time."""
    wh = Warehouse(new_workspace(spark, "replay_payment_days"))
    table = wh.history(spark)
    table.publish(tables.payment_history(spark, data_dir))
    good = conform.conform_payments(tables.payment_feed(spark, data_dir))
    return merge_dates_in_order(spark, good, table, f"{wh.root}/replay")


# ---------------------------------------------------------------- model


def build_model_job(
    spark: SparkSession, history: DataFrame, dimension: DataFrame, cutoff: dt.datetime, wh: Warehouse
) -> str:
    """Compute features, export the feature document and write the index.

    Both artefacts go into one new model version folder, which is marked
    complete only after both are written; readers never see half a model.
    """
    training = feat.training_payments(history, dimension, cutoff)
    features = feat.company_features(training).checkpoint(eager=True)
    table = wh.model(spark)
    versions = table.versions()
    path = table.path_of((versions[-1] + 1) if versions else 1)
    model_files.write_feature_document(features, f"{path}/features")
    index = feat.vector_index(feat.company_embeddings(features))
    model_files.save_index(index, f"{path}/index")
    write_marker(spark, f"{path}/_SUCCESS")
    return path


def build_model(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Weekly model build; returns the written index."""
    wh = Warehouse(new_workspace(spark, "build_model"))
    history = tables.payment_history(spark, data_dir)
    dim = conform.conform_companies(tables.company_feed(spark, data_dir))
    path = build_model_job(spark, history, dim, cutoff, wh)
    return model_files.load_index(spark, f"{path}/index")


def export_feature_document(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Write the feature records as JSON lines and return what was written."""
    history = tables.payment_history(spark, data_dir)
    dim = conform.conform_companies(tables.company_feed(spark, data_dir))
    features = feat.company_features(feat.training_payments(history, dim, cutoff))
    path = new_workspace(spark, "features") + "/features"
    model_files.write_feature_document(features, path)
    return model_files.read_feature_lines(spark, path)


def index_from_features(records: DataFrame) -> DataFrame:
    """Rebuild the vector index from loaded feature records."""
    cols = ["company_id", "average_amount", "average_frequency", "category_id", "is_top_biller", "co_occurrence_vector"]
    return feat.vector_index(feat.company_embeddings(records.select(*cols)))


def feature_document_roundtrip(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """Export the feature document, load it back and rebuild the index from it."""
    history = tables.payment_history(spark, data_dir)
    dim = conform.conform_companies(tables.company_feed(spark, data_dir))
    features = feat.company_features(feat.training_payments(history, dim, cutoff))
    path = new_workspace(spark, "features") + "/features"
    model_files.write_feature_document(features, path)
    return index_from_features(model_files.read_feature_document(spark, path))


def index_roundtrip(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Save the index under a fixed name, replacing any earlier one, and load it."""
    history = tables.payment_history(spark, data_dir)
    dim = conform.conform_companies(tables.company_feed(spark, data_dir))
    index = feat.build_index(feat.training_payments(history, dim, cutoff))
    path = new_workspace(spark, "model") + "/company_index"
    model_files.save_index(index, path)
    return model_files.load_index(spark, path)


# ---------------------------------------------------------------- daily run


def daily_recommendations_run(
    spark: SparkSession,
    data_dir: str,
    run_day: dt.date = RUN_DAY,
    as_of: dt.datetime = RUN_AS_OF,
    overlap_days: int = OVERLAP_DAYS,
    training_days: int = DAILY_TRAINING_DAYS,
) -> DataFrame:
    """Ingest the feed, rebuild the model from the last 30 days, and validate it."""
    from billmesh.plans.recommend import validate_model_on

    wh = seed_warehouse(spark, data_dir, "daily_run")
    history = ingest_payments_job(spark, tables.payment_feed(spark, data_dir), wh, run_day, as_of, overlap_days)
    dim = conform.conform_companies(tables.company_feed(spark, data_dir))
    cutoff = dt.datetime.combine(run_day - dt.timedelta(days=training_days), dt.time())
    model_path = build_model_job(spark, history, dim, cutoff, wh)
    index = model_files.load_index(spark, f"{model_path}/index")
    rows = validate_model_on(history, dim, cutoff, index)
    out = f"{wh.validation}/run_day={run_day.isoformat()}"
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def publish_lists(published: VersionedTable, lists: DataFrame, changes_path: str) -> DataFrame:
    """Replace the published lists by ``lists`` (client_id, companies) and return what changed for whom.

    The changes are written first; the published set is replaced in one step after
    that. Publishing the same lists again gives no changes.
    """
    spark = lists.sparkSession
    before = published.read_latest().select("client_id", F.col("companies").alias("old"), F.lit(True).alias("in_old"))
    now = lists.select("client_id", "companies", F.lit(True).alias("in_new")).checkpoint()
    action = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").otherwise("changed")
    changes = (
        before.join(now, "client_id", "full")
        .where("in_old IS NULL OR in_new IS NULL OR NOT old <=> companies")
        .select("client_id", action.alias("action"), F.coalesce("companies", F.array().cast(now.schema["companies"].dataType)).alias("companies"))
    )
    changes.write.parquet(changes_path)
    published.publish(now.select("client_id", "companies"))
    return spark.read.parquet(changes_path)


def publish_recommendation_changes(
    spark: SparkSession, data_dir: str, run_day: dt.date = RUN_DAY, as_of: dt.datetime = RUN_AS_OF, cutoff: dt.datetime = PUBLISH_CUTOFF
) -> DataFrame:
    """Nightly publish: ingest, rebuild the model, and return the clients whose lists differ from those published."""
    from billmesh.operators import recommend as rec
    from billmesh.plans.recommend import model_from, recommend_all_clients

    wh = seed_warehouse(spark, data_dir, "publish")
    published = VersionedTable(spark, f"{wh.root}/recommendations")
    published.publish(recommend_all_clients(spark, data_dir))
    history = ingest_payments_job(spark, tables.payment_feed(spark, data_dir), wh, run_day, as_of)
    dim = conform.conform_companies(tables.company_feed(spark, data_dir))
    model_path = build_model_job(spark, history, dim, cutoff, wh)
    m = model_from(history, dim, cutoff, model_files.load_index(spark, f"{model_path}/index"))
    lists = rec.recommend_all_clients(m.clients, m.paid, m.vectors, m.dimension)
    return publish_lists(published, lists, f"{wh.root}/recommendation_changes/run_day={run_day}")


def api_payment_fetcher(
    spark: SparkSession, url: str, limit: int = 1000, partitions: int = 8, fetch_since: Callable[[str], PageFetcher] | None = None
) -> Callable[[dt.date], DataFrame]:
    """A fetch function for :func:`ingest_payments_job` reading the payments API page by page.

    ``fetch_since`` gives, for a bound, what takes the place of requests to ``url``.
    """

    def fetch(bound: dt.date) -> DataFrame:
        since = bound.isoformat()
        return read_paged_api(spark, url, "payments", since, limit, partitions, fetch_since and fetch_since(since))

    return fetch


def refresh_companies_from_api(
    spark: SparkSession, url: str, wh: Warehouse, run_day: dt.date, at: dt.datetime, partitions: int = 8
) -> DataFrame:
    """Weekly job reading the full company snapshot from the companies API."""
    return refresh_companies_job(spark, read_paged_api(spark, url, "companies", partitions=partitions), wh, run_day, at)


BUILD_MODEL_SQL = f"SELECT * FROM {q.index()}"

EXPORT_FEATURE_DOCUMENT_SQL = f"""
SELECT *, (len(co_occurrence_vector) + 4)::INTEGER AS vector_dimension FROM {q.features()}
"""

REFRESH_COMPANIES_SQL = f"SELECT * FROM {q.dimension()}"
