"""Learned preferences, the popular yardstick, past models and published changes."""

import datetime as dt
import random

from pyspark.sql import functions as F

from billmesh.operators import preferences
from billmesh.plans import jobs, recommend
from billmesh.storage import VersionedTable, new_workspace

PAIRS = "external_client_id string, company_id string"


def test_clients_get_what_similar_clients_pay(spark):
    # Two groups of companies; every client misses one of its group.
    rows = [(f"{g}{n}", f"{g}-{i}", 1 + n % 3) for g in "ab" for n in range(30) for i in range(6) if i != n % 6]
    counts = spark.createDataFrame(rows, PAIRS + ", n long")
    clients, companies = preferences.numbered(counts, "external_client_id", "client"), preferences.numbered(counts, "company_id", "company")

    def lists():
        model = preferences.learn_preferences(counts, clients, companies)
        return sorted(map(tuple, preferences.preferred_companies(model, counts, clients, companies, 3).collect()))

    found = lists()
    firsts = {client: company for client, rank, company, _ in found if rank == 1}
    assert firsts == {f"{g}{n}": f"{g}-{n % 6}" for g in "ab" for n in range(30)}
    assert not {(c, i) for c, _, i, _ in found} & {(c, i) for c, i, _ in rows}
    assert found == lists()


def test_preferences_reach_popular_companies(spark, sf001):
    lists = recommend.learn_client_preferences(spark, sf001)
    ordered = lists.groupBy("external_client_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("l")).collect()
    for row in ordered:
        assert [e["rank"] for e in row.l] == list(range(1, len(row.l) + 1))
        assert [e["score"] for e in row.l] == sorted((e["score"] for e in row.l), reverse=True)
    root = spark.conf.get("spark.checkpoint.dir") + "/billmesh"
    report = spark.read.json(f"{root}/preferences-*/report").first()
    assert report.clients > 0 and report.model_hit_rate >= 0.8 * report.popular_hit_rate


def test_later_versions_do_not_change_a_past_model(spark, sf0001):
    from billmesh.plans.model import dimension
    from billmesh.sources import tables

    day, dim, history = dt.date(2026, 7, 1), dimension(spark, sf0001), tables.payment_history(spark, sf0001)
    before = recommend.backtest_on(history, dim, day, 30, 30, 5).first()
    # Made up for the test: rows loaded after the run day, about payments made before it.
    loaded_later = history.where("is_current").limit(50).withColumns({
        "id": F.col("id") + 10**9, "external_client_id": F.lit("U1"), "amount": F.lit(10**6).cast("decimal(15,2)"),
        "created_at": F.lit("2026-06-20").cast("timestamp_ntz"), "start_date": F.lit("2026-07-02").cast("timestamp_ntz")})
    assert recommend.backtest_on(history.unionByName(loaded_later), dim, day, 30, 30, 5).first() == before
    assert before.clients >= max(before.model_hits, before.popular_hits)


def test_changes_lead_from_the_old_lists_to_the_new(spark):
    kind = "client_id string, companies array<struct<company_id:string,company_name:string,company_code:string>>"
    one, two = ("1", "One", "B1"), ("2", None, "B2")
    old = {"same": [one, two], "order": [one, two], "gone": [one], "Case": [two]}
    new = {"same": [one, two], "order": [two, one], "new": [], "case": [two]}
    work = new_workspace(spark, "test_publish")
    table = VersionedTable(spark, f"{work}/lists")
    table.publish(spark.createDataFrame(list(old.items()), kind))
    lists = spark.createDataFrame(list(new.items()), kind)
    changes = {r.client_id: (r.action, [tuple(c) for c in r.companies]) for r in jobs.publish_lists(table, lists, f"{work}/1").collect()}
    assert changes == {
        "order": ("changed", [two, one]), "gone": ("removed", []), "Case": ("removed", []), "new": ("added", []), "case": ("added", [two])}
    assert {r.client_id: [tuple(c) for c in r.companies] for r in table.read_latest().collect()} == new
    assert jobs.publish_lists(table, lists, f"{work}/2").isEmpty()
