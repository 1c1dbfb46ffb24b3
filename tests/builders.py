"""Small tables built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from billmesh.schemas import COMPANY_DIMENSION, PAYMENT_FEED, PAYMENT_HISTORY


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def history_rows(spark, rows):
    """rows: (id, payment_id, payment_at, company_code, status, amount, client, created_at,
    updated_at, start_date, end_date, is_current) with ISO text times."""
    out = []
    for r in rows:
        (i, pid, pay, code, status, amount, client, created, updated, start, end, cur) = r
        out.append(
            (i, pid, ts(pay), code, status, None if amount is None else Decimal(amount), client,
             ts(created), ts(updated), ts(start), ts(end), cur)
        )
    return spark.createDataFrame(out, PAYMENT_HISTORY)


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_FEED)


def dimension_rows(spark, rows):
    return spark.createDataFrame(rows, COMPANY_DIMENSION)
