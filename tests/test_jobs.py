"""End-to-end jobs: ingest laws, ledger order, company refresh, landing and scans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from billmesh.operators.conform import conform_payments
from billmesh.plans import feed, jobs
from billmesh.schemas import HISTORY_COLUMNS
from billmesh.sources import tables

RUN_DAY = dt.date(2026, 10, 1)
AS_OF = dt.datetime(2026, 10, 1)


def rows_without_ids(df):
    cols = [c for c in HISTORY_COLUMNS if c != "id"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_ingest_fails_without_companies_and_leaves_ledger(spark, sf0001):
    wh = jobs.Warehouse(jobs.new_workspace(spark, "test_gate"))
    wh.history(spark).publish(tables.payment_history(spark, sf0001))
    ledger = tables.load_ledger(spark, sf0001).where(F.col("service_name") != "companies")
    wh.ledger(spark).publish(ledger)
    with pytest.raises(RuntimeError):
        jobs.ingest_payments_job(spark, tables.payment_feed(spark, sf0001), wh, RUN_DAY, AS_OF)
    assert wh.ledger(spark).versions() == [1] and wh.history(spark).versions() == [1]


def test_merge_keeps_one_current_row_per_merged_key(spark, sf0001):
    merged = feed.scd2_merge(spark, sf0001)
    batch_keys = feed.dedupe_payment_feed(spark, sf0001).select("payment_id", "company_code")
    per_key = merged.where("is_current").join(batch_keys, ["payment_id", "company_code"], "left_semi").groupBy(
        "payment_id", "company_code"
    ).count()
    assert per_key.where("count <> 1").count() == 0


def test_refresh_companies_twice(spark, sf0001):
    wh = jobs.Warehouse(jobs.new_workspace(spark, "test_refresh"))
    wh.ledger(spark).publish(tables.load_ledger(spark, sf0001))
    snapshot = tables.company_feed(spark, sf0001)
    one = jobs.refresh_companies_job(spark, snapshot, wh, RUN_DAY, AS_OF)
    two = jobs.refresh_companies_job(spark, snapshot, wh, RUN_DAY, AS_OF)
    assert sorted(one.collect()) == sorted(two.collect())
    assert one.count() == snapshot.distinct().count()
    ledger = wh.ledger(spark).read_latest()
    assert ledger.where((F.col("service_name") == "companies") & (F.col("last_date_update") == RUN_DAY)).count() == 1


def test_refresh_refuses_empty_snapshot(spark, sf0001):
    wh = jobs.Warehouse(jobs.new_workspace(spark, "test_refresh_empty"))
    wh.ledger(spark).publish(tables.load_ledger(spark, sf0001))
    empty = tables.company_feed(spark, sf0001).limit(0)
    with pytest.raises(ValueError):
        jobs.refresh_companies_job(spark, empty, wh, RUN_DAY, AS_OF)
    assert wh.dimension(spark).versions() == []


def test_empty_training_window_builds_an_empty_model(spark, sf0001):
    from billmesh.plans import recommend

    future = dt.datetime(2030, 1, 1)
    assert jobs.build_model(spark, sf0001, cutoff=future).count() == 0
    assert recommend.recommend_all_clients(spark, sf0001, cutoff=future).count() == 0
    lists = recommend.recommend_requested_clients(spark, sf0001, cutoff=future)
    assert lists.count() == tables.recommendation_requests(spark, sf0001).count()
    assert lists.where(F.size("companies") > 0).count() == 0
