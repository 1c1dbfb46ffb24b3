"""Approximate search keeps exact cosines and reaches the recall it promises."""

from collections import defaultdict

from billmesh.operators import recommend as rec
from billmesh.operators import similarity as sim
from billmesh.plans import recommend


def test_recall_and_exact_scores(spark, sf001):
    m = recommend.load_model(spark, sf001)
    exact = sim.nearest_companies(m.profiles, m.index, 5, materialized=True).collect()
    approx = sim.nearest_companies_approx(m.profiles, m.index, 5).collect()
    kth = {}
    truth = defaultdict(set)
    for r in exact:
        truth[r.external_client_id].add(r.company_id)
        if r.rank == 5:
            kth[r.external_client_id] = round(r.cosine, 9)
    got = defaultdict(dict)
    for r in approx:
        got[r.external_client_id][r.company_id] = r.cosine
    recalls = []
    for client, companies in truth.items():
        returned = got.get(client, {})
        assert returned, f"client {client} got no rows"
        hits = sum(1 for c, cos in returned.items() if c in companies or round(cos, 9) >= kth.get(client, 2.0))
        recalls.append(min(1.0, hits / len(companies)))
    assert sum(recalls) / len(recalls) >= 0.9
    exact_cos = {(r.external_client_id, r.company_id): r.cosine for r in exact}
    for client, companies in got.items():
        for c, cos in companies.items():
            if (client, c) in exact_cos:
                assert abs(exact_cos[(client, c)] - cos) < 1e-9


def test_registered_search_finds_nine_in_ten(spark, sf001):
    approx = {tuple(r)[:1] + (r.company_id,) for r in recommend.nearest_companies_approx(spark, sf001).collect()}
    exact = {tuple(r)[:1] + (r.company_id,) for r in recommend.nearest_companies(spark, sf001).collect()}
    assert len(approx & exact) >= 0.9 * len(exact)
