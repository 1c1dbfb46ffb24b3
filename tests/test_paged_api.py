"""Collections read page by page, from an injected fetcher and from saved answers."""

import datetime as dt
import json

import pytest

from billmesh.plans import jobs
from billmesh.schemas import FEED_COLUMNS, PAYMENT_PAGES
from billmesh.sources import tables
from billmesh.sources.paged_api import latest_answers, read_paged_api, scan_pages

BOUND = dt.date(2026, 9, 24)


def payment(i, updated="2026-09-10T10:00:00"):
    return {"id": i, "payment_at": None, "company_code": "N001", "status": "paid", "amount": "1",
            "external_client_id": f"U{i}", "created_at": updated, "updated_at": updated}


def fetcher_of(records, log=None):
    """Serves ``records`` in pages; each request leaves a line in the folder ``log``."""

    def fetch(limit, offset):
        if log:
            with open(f"{log}/requests", "a") as f:
                f.write(f"{limit} {offset}\n")
        return json.dumps(records[offset : offset + limit])

    return fetch


@pytest.mark.parametrize("n", [0, 1, 2, 3, 9])
@pytest.mark.parametrize("tasks", [1, 3])
def test_reads_every_record_once(spark, tmp_path, n, tasks):
    fetch = fetcher_of([payment(i) for i in range(n)], tmp_path)
    df = read_paged_api(spark, "", "payments", "2026-09-01", limit=2, partitions=tasks, fetch=fetch)
    assert sorted(r.id for r in df.collect()) == sorted(str(i) for i in range(n))
    requests = (tmp_path / "requests").read_text().splitlines()
    assert len(set(requests)) == len(requests)
    if n < 2:
        assert requests == ["2 0"]


def test_a_bound_is_required(spark):
    with pytest.raises(ValueError):
        read_paged_api(spark, "", "payments", fetch=fetcher_of([]))


def test_companies_need_no_bound_and_are_typed(spark):
    record = {"id": "1", "company_code": "B1", "company_name": "One", "category_id": 3, "category_name": "Gas", "is_top_biller": True}
    rows = read_paged_api(spark, "", "companies", partitions=2, fetch=fetcher_of([record, record | {"is_top_biller": None}])).collect()
    assert [(r.id, r.category_id, r.is_top_biller) for r in rows] == [("1", 3, True), ("1", 3, None)]


def test_daily_ingest_through_the_api_equals_the_table_path(spark, sf0001):
    feed = tables.payment_feed(spark, sf0001)
    records = [r.asDict() for r in feed.collect()]

    def fetch_since(bound):
        return fetcher_of([r for r in records if r["updated_at"][:10] >= bound])

    run_day, as_of = dt.date(2026, 10, 1), dt.datetime(2026, 10, 1)
    via_table = jobs.ingest_payments_job(spark, feed, jobs.seed_warehouse(spark, sf0001, "t_table"), run_day, as_of)
    fetch = jobs.api_payment_fetcher(spark, "", limit=97, partitions=3, fetch_since=fetch_since)
    via_api = jobs.ingest_payments_job(spark, fetch, jobs.seed_warehouse(spark, sf0001, "t_api"), run_day, as_of)
    cols = [c for c in via_table.columns if c != "id"]
    assert sorted(map(tuple, via_api.select(*cols).collect()), key=str) == sorted(
        map(tuple, via_table.select(*cols).collect()), key=str
    )


def pages(spark, *rows):
    """rows: (source, offset, body), two records a page; of equal requests, the later row is the later answer."""
    out = [(i, source, BOUND, 2, offset, dt.datetime(2026, 10, 1, 0, i), body) for i, (source, offset, body) in enumerate(rows)]
    return latest_answers(spark.createDataFrame(out, PAYMENT_PAGES), BOUND)


def test_saved_pages_keep_values_as_written(spark):
    found = scan_pages(pages(
        spark,
        ("a", 0, '[{"id": 12.30, "amount": "12.30", "channel": 1}]'),  # cut off, answered again below
        ("a", 2, '[{"id": 3, "status": " Paid\\u00a0", "amount": null}]'),
        ("a", 0, '[{"id": 12.30, "amount": "12.30", "channel": 1}, {"id": 1e5}]'),
        ("a", 4, "after the end"),
        ("b", 0, '[{"id": 7}, {"id": 7}]'), ("b", 2, "[]"),
        ("c", 0, " []"),
    ), ["id", "status", "amount"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("12.30", None, "12.30"), ("1e5", None, None), ("3", " Paid ", None), ("7", None, None), ("7", None, None)], key=str)


@pytest.mark.parametrize("rows", [
    [("a", 0, '[{"id": 1}, {"id": 2}]')],
    [("a", 2, "[]")],
    [("a", 0, '[{"id": 1}, {"id": 2}]'), ("a", 4, "[]")],
    [("a", 0, '{"id": 1}')],
    [("a", 0, '[{"id": 1}, 2]'), ("a", 2, "[]")],
    [("a", 0, '[{"id": 1}'), ("a", 2, "[]")],
    [("b", 0, "[]"), ("a", 0, '[{"id": 1}] x')],
])
def test_a_gap_or_a_bad_page_fails_the_scan(spark, rows):
    with pytest.raises(ValueError, match="from a"):
        scan_pages(pages(spark, *rows), FEED_COLUMNS)


def test_saved_answers_need_a_bound(spark):
    with pytest.raises(ValueError):
        latest_answers(spark.createDataFrame([], PAYMENT_PAGES), None)
