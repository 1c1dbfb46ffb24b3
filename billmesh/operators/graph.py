"""Connected components over Spark joins.

Alternating large-star and small-star steps turn every component into a star
around its smallest node. Each round is a grouped minimum and a join, both on
the node, so a node with very many neighbours is pre-aggregated and its join is
split by adaptive execution. The rounds needed grow with the logarithm of the
longest chain, and the loop runs until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(directed: DataFrame) -> DataFrame:
    """``directed`` (u, v) with the smallest of each u and its v's as m."""
    smallest = directed.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return directed.join(smallest, "u")


def component_of(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges``: (src, dst) in any direction, repeats and self-links allowed; rows
    with a null end are ignored. ``component`` is the smallest node reachable.
    """
    links = (
        edges.select(F.least("src", "dst").alias("v"), F.greatest("src", "dst").alias("u"), "src", "dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("u") != F.col("v")))
        .select("u", "v")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _star(large.where(F.col("u") != F.col("v")).distinct())
        links = (
            small.select("u", F.col("m").alias("v"))
            .unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where(F.col("u") != F.col("v"))
            .distinct()
            .checkpoint()
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    centres = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )


def company_components(interactions: DataFrame, companies: DataFrame) -> DataFrame:
    """(company_id, component, size): companies linked by shared clients.

    ``interactions``: (external_client_id, company_id). Each client links its companies
    to its smallest one, which connects them without listing their pairs.
    ``component`` is the smallest id, as text, of the group.
    """
    firsts = interactions.groupBy("external_client_id").agg(F.min("company_id").alias("first_id"))
    edges = interactions.join(firsts, "external_client_id").select(
        F.col("company_id").alias("src"), F.col("first_id").alias("dst")
    )
    labels = (
        companies.select("company_id").distinct()
        .join(component_of(edges).withColumnRenamed("node", "company_id"), "company_id", "left")
        .select("company_id", F.coalesce("component", "company_id").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("company_id", "component", "size")
