"""Lists for chosen clients equal those computed for everyone; undatable rows are quarantined."""

import datetime as dt

from pyspark.sql import functions as F

from billmesh.operators import features as feat
from billmesh.operators import recommend as rec
from billmesh.operators.similarity import nearest_companies
from billmesh.plans import jobs, model, recommend
from billmesh.schemas import PAYMENT_FEED


def _latest_clients(training, n=5):
    rows = sorted(training.collect(), key=lambda r: (r.payment_id, r.company_code, r.company_id))
    return {r.external_client_id for r in sorted(rows, key=lambda r: r.payment_at, reverse=True)[:n]}


def _ids(rows):
    return {r.client_id: {c.company_id for c in r.companies} for r in rows}


def test_validation_lists_equal_those_for_all_clients(spark, sf0001):
    got = _ids(recommend.validate_model(spark, sf0001).collect())
    assert set(got) == _latest_clients(model.training_payments(spark, sf0001))
    everyone = _ids(recommend.recommend_all_clients(spark, sf0001, k=10).collect())
    assert got == {client: everyone.get(client, set()) for client in got}


def test_each_request_keeps_its_own_length(spark, sf0001):
    m = recommend.load_model(spark, sf0001)
    lengths = [0, 1, 32, 33, 40, None, 5]
    clients = [r[0] for r in m.profiles.select("external_client_id").orderBy("external_client_id").limit(6).collect()]
    asks = [(i, clients[i % 6], k) for i, k in enumerate(lengths)] + [(7, None, 3), (8, "nobody", 3)]
    requests = spark.createDataFrame(asks, "request_id long, client_id string, num_recommendations int")
    got = {r.request_id: {c.company_id for c in r.companies}
           for r in rec.requested_lists(requests, m.profiles, m.paid, m.index, m.dimension).collect()}
    near, paid = nearest_companies(m.profiles, m.index, 40).collect(), m.paid.collect()
    for request, client, k in asks:
        expected = {r.company_id for r in paid if r.external_client_id == client}
        expected |= {r.company_id for r in near if r.external_client_id == client and r.rank <= (5 if k is None else k)}
        assert got[request] == (expected if client in clients else set())


def test_daily_run_validates_the_clients_of_its_latest_payments(spark, sf0001):
    got = _ids(jobs.daily_recommendations_run(spark, sf0001).collect())
    history = jobs.ingest_payments(spark, sf0001)
    dimension = model.dimension(spark, sf0001)
    assert set(got) == _latest_clients(feat.training_payments(history, dimension, dt.datetime(2026, 9, 1)))
    for row in rec.paid_companies(history, dimension).collect():
        assert row.external_client_id not in got or row.company_id in got[row.external_client_id]


def test_fetched_rows_without_an_update_date_are_quarantined(spark, sf0001):
    good = ("1", None, "N001", "paid", "1.00", "U1", "2026-09-20T08:00:00", "2026-09-20T09:00:00")
    rows = [good, ("2", *good[1:7], "yesterday"), ("3", *good[1:7], None)]
    wh = jobs.seed_warehouse(spark, sf0001, "test_undated")
    fetched = spark.createDataFrame(rows, PAYMENT_FEED)
    jobs.ingest_payments_job(spark, lambda bound: fetched, wh, dt.date(2026, 10, 1), dt.datetime(2026, 10, 1))
    bad = spark.read.parquet(wh.quarantine).where(F.col("reason") == "bad_updated_at")
    assert sorted(r.id for r in bad.collect()) == ["2", "3"]
