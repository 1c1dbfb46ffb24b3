"""Payment gaps and mean vectors against plain loops, with everything in one group or cut small."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from billmesh.operators import features as feat
from billmesh.operators import recommend as rec
from billmesh.operators.ranking import in_ranges
from billmesh.operators.similarity import mean_vectors

START = dt.datetime(2024, 1, 1)


@pytest.fixture
def uncoalesced(spark):
    """Small tables keep all their ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def payments(uncoalesced):
    """Half of the payments of company 1 fall on one instant; company 3 has a single one."""
    pick = random.Random(5)
    rows = [("1", START + dt.timedelta(days=9)) for _ in range(300)]
    rows += [(pick.choice("12"), START + dt.timedelta(hours=pick.randrange(2000))) for _ in range(300)]
    rows = [(f"p{i:04d}", "C" + c, c, at) for i, (c, at) in enumerate([*rows, ("3", START)])]
    schema = "payment_id string, company_code string, company_id string, payment_at timestamp_ntz"
    return rows, uncoalesced.createDataFrame(rows, schema)


def gaps_by_loop(rows):
    gaps, last = {}, {}
    for payment, _, company, at in sorted(rows, key=lambda r: (r[3], r[0])):
        gaps[payment] = (at - last[company]).days if company in last else None
        last[company] = at
    return gaps


def test_gaps_across_ranges(payments):
    rows, table = payments
    got = {r.payment_id: r.days_since_last_payment for r in feat.payment_gaps(table).collect()}
    assert got == gaps_by_loop(rows)


def test_one_instant_spreads_over_ranges(payments):
    _, table = payments
    one = table.where(F.col("payment_at") == START + dt.timedelta(days=9)).where("company_id = '1'")
    order = [F.col(c) for c in ["company_id", *feat.PAYMENT_ORDER]]
    assert in_ranges(one, order).select("_part").distinct().count() > 4


def test_mean_gaps_equal_those_of_single_payments(payments):
    rows, table = payments
    gaps = gaps_by_loop(rows)
    for r in feat.average_frequency(table).collect():
        own = [gaps[p] for p, _, company, _ in rows if company == r.company_id and gaps[p] is not None]
        assert r.average_frequency == pytest.approx(sum(own) / len(own) if own else 0.0)


@pytest.mark.parametrize("sizes", [{}, {"slice_bytes": 400, "broadcast_bytes": 0, "block_pairs": 7}])
def test_mean_vectors(spark, sizes):
    pick = random.Random(2)
    vectors = {str(c): [pick.random() for _ in range(9)] for c in range(12)}
    members = [(f"u{pick.randrange(15)}", str(pick.randrange(14))) for _ in range(60)] + [("lost", "13"), (None, "1")]
    index = spark.createDataFrame(
        [(c, v, 1.0, 9) for c, v in vectors.items()],
        "company_id string, embedding array<double>, norm double, vector_dimension int",
    )
    paid = spark.createDataFrame(members, "query_id string, company_id string")
    want = {}
    for query, company in set(members):
        if query and company in vectors:
            want.setdefault(query, []).append(vectors[company])
    got = {r.query_id: r.vector for r in mean_vectors(paid, index, **sizes).collect()}
    assert got.keys() == want.keys()
    for query, held in want.items():
        assert got[query] == pytest.approx([sum(x) / len(held) for x in zip(*held)])
    assert mean_vectors(paid, index.limit(0), **sizes).count() == 0


def test_a_long_top_list_is_ranked_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(rec, "_ONE_TASK_ROWS", 2)
    rows = [(f"p{i}", "C1", START + dt.timedelta(days=i), None, "u", "1", 7, True) for i in range(9)]
    training = spark.createDataFrame(
        rows,
        "payment_id string, company_code string, payment_at timestamp_ntz, amount decimal(15,2), "
        "external_client_id string, company_id string, category_id int, is_top_biller boolean",
    )
    got = [(r["rank"], r.payment_id) for r in rec.latest_payments(training, 4).orderBy("rank").collect()]
    assert got == [(1, "p8"), (2, "p7"), (3, "p6"), (4, "p5")]
