"""Validation and typing of raw feed rows, including malformed ones."""

import datetime as dt
from decimal import Decimal

import pytest

from billmesh.operators.conform import conform_companies, conform_payments, quarantine_bad_payments
from billmesh.operators.feed import dedupe_payment_feed
from tests.builders import feed_rows

GOOD = ("1", "2026-09-01T10:00:00", "N001", "paid", "12.30", "U1", "2026-09-01T10:00:00", "2026-09-02T10:00:00")


def with_(**changes):
    cols = ["id", "payment_at", "company_code", "status", "amount", "external_client_id", "created_at", "updated_at"]
    row = dict(zip(cols, GOOD))
    row.update(changes)
    return tuple(row[c] for c in cols)


@pytest.mark.parametrize(
    "row,reason",
    [
        (with_(id=None), "missing_id"),
        (with_(company_code="  "), "missing_company_code"),
        (with_(company_code=None), "missing_company_code"),
        (with_(status=None), "missing_status"),
        (with_(amount="12,50"), "bad_amount"),
        (with_(amount="N/A"), "bad_amount"),
        (with_(amount="12.30\n"), "bad_amount"),
        (with_(amount=""), "bad_amount"),
        (with_(amount=None), "bad_amount"),
        (with_(amount="1.2.3"), "bad_amount"),
        (with_(created_at="yesterday"), "bad_created_at"),
        (with_(created_at=None), "bad_created_at"),
        (with_(payment_at="soon"), "bad_payment_at"),
        (with_(id=None, amount="x"), "missing_id"),
    ],
)
def test_first_failed_rule(spark, row, reason):
    bad = quarantine_bad_payments(feed_rows(spark, [row])).collect()
    assert [r.reason for r in bad] == [reason]
    assert conform_payments(feed_rows(spark, [row])).count() == 0


def test_typing_keeps_raw_text_and_wall_clock(spark):
    row = with_(payment_at="2026-08-31T22:11:49-03:00", status=" Paid\t", amount="2.675",
                external_client_id="U1 ", created_at="2026-07-31T20:20:03.000Z")
    out = conform_payments(feed_rows(spark, [row])).first()
    assert out.payment_at == dt.datetime(2026, 8, 31, 22, 11, 49)
    assert out.created_at == dt.datetime(2026, 7, 31, 20, 20, 3)
    assert out.status == " Paid\t" and out.external_client_id == "U1 "
    assert out.amount == Decimal("2.68")


def test_null_payment_time_is_valid(spark):
    assert conform_payments(feed_rows(spark, [with_(payment_at=None)])).count() == 1


def test_every_row_lands_once(spark):
    rows = [GOOD, GOOD, with_(amount="bad"), with_(id=None), with_(payment_at=None)]
    feed = feed_rows(spark, rows)
    assert conform_payments(feed).count() + quarantine_bad_payments(feed).count() == len(rows)


def test_dedupe_latest_then_tie_rule(spark):
    rows = [
        with_(amount="1", updated_at="2026-09-02T10:00:00"),
        with_(amount="2", updated_at="2026-09-03T10:00:00"),
        with_(amount="3", status="pending", updated_at="2026-09-03T10:00:00"),
        with_(amount="3", status="pending", updated_at="2026-09-03T10:00:00"),
    ]
    out = dedupe_payment_feed(conform_payments(feed_rows(spark, rows))).collect()
    assert len(out) == 1 and out[0].status == "pending" and out[0].amount == Decimal("3.00")


def test_company_snapshot_with_blank_name_fails(spark):
    snapshot = spark.createDataFrame(
        [("1", "B1", "Name", 1, "c", None), ("2", "B2", "  ", None, None, True)],
        "id string, company_code string, company_name string, category_id int, category_name string, is_top_biller boolean",
    )
    with pytest.raises(Exception):
        conform_companies(snapshot).collect()


def test_company_defaults_and_repeats(spark):
    snapshot = spark.createDataFrame(
        [("1", "B1", "Name", None, None, None), ("1", "B1", "Name", None, None, None), ("2", "B1", "Other", 3, "x", True)],
        "id string, company_code string, company_name string, category_id int, category_name string, is_top_biller boolean",
    )
    out = sorted(conform_companies(snapshot).collect())
    assert [(r.company_id, r.is_top_biller) for r in out] == [("1", False), ("2", True)]


@pytest.mark.parametrize("text", ["2026-09-01T10:00:00PST", "2026-09-01T10:00:00 Europe/Paris", "2026-09-01T10:00:00 "])
def test_other_suffixes_are_no_iso_times(spark, text):
    df = feed_rows(spark, [with_(created_at=text)])
    assert conform_payments(df).count() == 0
    assert quarantine_bad_payments(df).count() == 1


def test_whole_days_ignore_the_session_zone(spark):
    from billmesh.functions.times import whole_days

    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("SELECT timestamp_ntz'2026-03-28 12:00:00' AS a, timestamp_ntz'2026-03-29 11:30:00' AS b")
    try:
        for name in ("UTC", "Europe/Berlin"):  # the clocks go forward in Berlin that night
            spark.conf.set("spark.sql.session.timeZone", name)
            assert times.select(whole_days(times.a, times.b)).first()[0] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
