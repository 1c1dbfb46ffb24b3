"""The day-by-day replay equals a plain-Python simulation of daily merges."""

import datetime as dt
from collections import defaultdict

from billmesh.functions.text import UNICODE_SPACE
from billmesh.operators.conform import conform_payments
from billmesh.plans import jobs
from billmesh.sources import tables

ORDER = ["updated_at", "payment_at", "status", "amount", "external_client_id", "created_at"]


def null_lowest(row):
    return tuple((0,) if row[c] is None else (1, row[c]) for c in ORDER)


def strip(v):
    return None if v is None else v.strip(UNICODE_SPACE)


def tracked(row):
    return (row["payment_at"], strip(row["status"]), row["amount"], strip(row["external_client_id"]))


def simulate(history, feed_rows):
    rows = [dict(r) for r in history]
    by_day = defaultdict(list)
    for r in feed_rows:
        by_day[r["updated_at"].date()].append(r)
    for day in sorted(by_day):
        as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        latest = {}
        for r in by_day[day]:
            key = (r["payment_id"], r["company_code"])
            if key not in latest or null_lowest(r) > null_lowest(latest[key]):
                latest[key] = r
        current = defaultdict(list)
        for r in rows:
            if r["is_current"]:
                current[(r["payment_id"], r["company_code"])].append(r)
        for key, r in latest.items():
            stored = current.get(key)
            if stored:
                top = max(stored, key=lambda s: (s["start_date"], s["id"]))
                if tracked(top) == tracked(r):
                    continue
                for s in stored:
                    s["end_date"], s["is_current"] = as_of, False
            rows.append({**r, "id": None, "start_date": as_of, "end_date": None, "is_current": True})
    return rows


def test_replay_matches_simulation(spark, sf0001):
    history = [r.asDict() for r in tables.payment_history(spark, sf0001).collect()]
    feed_rows = [r.asDict() for r in conform_payments(tables.payment_feed(spark, sf0001)).collect()]
    expected = simulate(history, feed_rows)
    got = [r.asDict() for r in jobs.replay_payment_days(spark, sf0001).collect()]
    cols = [c for c in got[0] if c != "id"]

    def canon(rows):
        return sorted((tuple(r[c] for c in cols) for r in rows), key=str)

    assert canon(got) == canon(expected)
