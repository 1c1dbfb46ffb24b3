"""A three-company example whose features and neighbours are worked out by hand.

Company ids '1', '10' and '2' sort as text, so the co-occurrence slots are in
that order and the embedding width is 3 + 4 = 7.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from billmesh.operators import features as feat
from billmesh.operators import recommend as rec
from billmesh.operators import similarity as sim
from tests.builders import dimension_rows, history_rows

CUTOFF = dt.datetime(2024, 9, 15)


@pytest.fixture(scope="module")
def case(spark):
    dim = dimension_rows(
        spark,
        [
            ("1", "C1", "One", 1, "cat1", True),
            ("2", "C2", "Two", 2, "cat2", False),
            ("10", "C10", "Ten", 3, "cat3", False),
        ],
    )
    rows = [
        # payment_at, code, amount, client, created
        ("2024-10-01T23:00:00", "C1", "10", "u1", "2024-10-01T00:00:00"),
        ("2024-10-02T01:00:00", "C1", "20", "u1", "2024-10-02T00:00:00"),
        ("2024-10-05T13:00:00", "C1", "30", "u2", "2024-10-05T00:00:00"),
        ("2024-10-03T00:00:00", "C2", "4", "u1", "2024-10-03T00:00:00"),
        ("2024-10-07T00:00:00", "C2", "6", "u3", "2024-10-07T00:00:00"),
        ("2024-10-04T00:00:00", "C10", "2", "u2", "2024-10-04T00:00:00"),
        ("2024-08-01T00:00:00", "C10", "50", "u4", "2024-08-01T00:00:00"),
        (None, "C2", "7", "u5", "2024-10-08T00:00:00"),
    ]
    history = history_rows(
        spark,
        [
            (i + 1, f"p{i + 1}", pay, code, "paid", amount, client, created, created, created, None, True)
            for i, (pay, code, amount, client, created) in enumerate(rows)
        ],
    )
    training = feat.training_payments(history, dim, CUTOFF)
    index = feat.build_index(training)
    paid = rec.paid_companies(history, dim)
    profiles = rec.client_profiles(paid, index)
    return dict(dim=dim, history=history, training=training, index=index, paid=paid, profiles=profiles)


def by_company(df, col):
    return {r["company_id"]: r[col] for r in df.collect()}


def test_training_rows_exclude_old_and_untimed(case):
    assert case["training"].count() == 6


def test_gaps_floor_whole_days_across_clients(case):
    gaps = feat.payment_gaps(case["training"])
    got = sorted(((r.company_id, r.days_since_last_payment) for r in gaps.collect()), key=str)
    assert got == sorted([("1", None), ("1", 0), ("1", 3), ("2", None), ("2", 4), ("10", None)], key=str)


def test_features(case):
    features = feat.company_features(case["training"])
    assert by_company(features, "average_amount") == {"1": 20.0, "10": 2.0, "2": 5.0}
    assert by_company(features, "average_frequency") == {"1": 1.5, "10": 0.0, "2": 4.0}
    assert by_company(features, "co_occurrence_vector") == {"1": [0, 1, 2], "10": [1, 0, 0], "2": [2, 0, 0]}


def test_co_occurrence_multiplies_counts_and_is_symmetric(case):
    pairs = feat.co_occurrence(feat.interaction_counts(case["training"]))
    got = {(r.company_id, r.other_company_id): r.weight for r in pairs.collect()}
    assert got == {("1", "2"): 2, ("2", "1"): 2, ("1", "10"): 1, ("10", "1"): 1}


def test_embeddings_and_width(case):
    emb = {r.company_id: (r.embedding, r.vector_dimension) for r in case["index"].collect()}
    assert emb["1"] == ([1.0, 0.0, 1.0, 2.0, 20.0, 1.5, 1.0], 7)
    assert emb["10"] == ([3.0, 1.0, 0.0, 0.0, 2.0, 0.0, 0.0], 7)
    assert emb["2"] == ([2.0, 2.0, 0.0, 0.0, 5.0, 4.0, 0.0], 7)


def test_neighbours_match_hand_computed_cosines(case):
    near = sim.nearest_companies(case["profiles"], case["index"], 3)
    got = {(r.external_client_id, r.rank): (r.company_id, round(r.cosine, 6)) for r in near.collect()}
    expected = {
        ("u1", 1): ("1", 0.984681), ("u1", 2): ("2", 0.863756), ("u1", 3): ("10", 0.627849),
        ("u2", 1): ("1", 0.990647), ("u2", 2): ("2", 0.797640), ("u2", 3): ("10", 0.675065),
        ("u3", 1): ("2", 1.0), ("u3", 2): ("1", 0.762661), ("u3", 3): ("10", 0.687243),
        ("u4", 1): ("10", 1.0), ("u4", 2): ("2", 0.687243), ("u4", 3): ("1", 0.568081),
        ("u5", 1): ("2", 1.0), ("u5", 2): ("1", 0.762661), ("u5", 3): ("10", 0.687243),
    }
    assert got == expected


def test_lists_union_paid_and_nearest(case, spark):
    lists = rec.recommend_all_clients(case["profiles"], case["paid"], case["index"], case["dim"], 2)
    got = {r.client_id: [c.company_id for c in r.companies] for r in lists.collect()}
    assert got == {"u1": ["1", "2"], "u2": ["1", "10", "2"], "u3": ["1", "2"], "u4": ["10", "2"], "u5": ["1", "2"]}


def test_requests_get_empty_lists_without_profile(case, spark):
    requests = spark.createDataFrame(
        [(1, "u1", 2), (2, "nobody", None), (3, None, 5), (4, "u1 ", 5), (5, "u2", 0)],
        "request_id bigint, client_id string, num_recommendations int",
    )
    lists = rec.requested_lists(requests, case["profiles"], case["paid"], case["index"], case["dim"])
    got = {r.request_id: [c.company_id for c in r.companies] for r in lists.collect()}
    assert got == {1: ["1", "2"], 2: [], 3: [], 4: [], 5: ["1", "10"]}


def test_new_company_recommendations_skip_paid(case):
    new = sim.recommend_new_companies(case["profiles"], case["index"], case["paid"], 5)
    got = sorted((r.external_client_id, r.rank, r.company_id) for r in new.collect())
    assert got == [("u1", 1, "10"), ("u2", 1, "2"), ("u3", 1, "1"), ("u3", 2, "10"),
                   ("u4", 1, "2"), ("u4", 2, "1"), ("u5", 1, "1"), ("u5", 2, "10")]


def test_similar_companies_exclude_self(case):
    similar = sim.similar_companies(case["index"], 5)
    got = {(r.company_id, r.rank): r.other_company_id for r in similar.collect()}
    assert set(got) == {(c, r) for c in ("1", "2", "10") for r in (1, 2)}
    assert all(got[(c, r)] != c for c, r in got)


@pytest.mark.parametrize("broadcast_bytes", [256 << 20, 0])
def test_scorer_matches_brute_force(spark, broadcast_bytes):
    rng = np.random.default_rng(3)
    companies = [(f"c{i}", rng.integers(0, 4, size=6).astype(float).tolist()) for i in range(40)]
    companies.append(("zero", [0.0] * 6))
    queries = [(f"q{i}", rng.integers(0, 4, size=6).astype(float).tolist()) for i in range(30)]
    index = spark.createDataFrame(companies, "company_id string, embedding array<double>").select(
        "company_id", "embedding", feat.euclidean_norm("embedding").alias("norm"), F.lit(6).alias("vector_dimension")
    )
    q = spark.createDataFrame(queries, "query_id string, vector array<double>")
    # Tiny blocks force several company blocks and query buckets.
    got = sim.top_k_cosine(
        q, index, 4, company_block_bytes=8 * 6 * 7, query_block_rows=4, broadcast_bytes=broadcast_bytes
    )
    got = {(r.query_id, r.rank): r.company_id for r in got.collect()}
    for qid, v in queries:
        v = np.array(v)
        scored = []
        for cid, e in companies:
            e = np.array(e)
            d = np.linalg.norm(v) * np.linalg.norm(e)
            scored.append((-round(float(v @ e / d) if d > 0 else 0.0, 9), cid))
        for rank, (_, cid) in enumerate(sorted(scored)[:4], start=1):
            assert got[(qid, rank)] == cid
