"""Connected components run to the end, however long the chain."""

import random

from billmesh.operators.graph import company_components, component_of


def test_long_chain_is_one_component(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = {r.node: r.component for r in component_of(edges).collect()}
    assert got == {n: 0 for n in order}


def test_null_and_self_links_and_no_edges(spark):
    edges = spark.createDataFrame([(5, 5), (7, None), (None, 7), (3, 9), (9, 3)], "src long, dst long")
    assert {(r.node, r.component) for r in component_of(edges).collect()} == {(3, 3), (9, 3)}
    assert component_of(edges.limit(0)).count() == 0


def test_companies_linked_through_clients(spark):
    paid = spark.createDataFrame(
        [("a", "1"), ("a", "2"), ("b", "2"), ("b", "10"), ("c", "7")], "external_client_id string, company_id string"
    )
    companies = spark.createDataFrame([("1",), ("2",), ("10",), ("7",), ("8",)], "company_id string")
    got = {r.company_id: (r.component, r.size) for r in company_components(paid, companies).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "10": ("1", 3), "7": ("7", 1), "8": ("8", 1)}
