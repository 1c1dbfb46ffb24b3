"""Client preferences learned from payment counts.

Every client and company gets a vector of a few numbers, fitted so that their
product is high where the client pays the company, the more surely the more often
(alternating least squares on implicit feedback). Companies that similar clients pay
then score high too. The best unpaid ones are found by the blocked search for
cosines: one more number per company gives all of them the same length, which makes
the order of the cosines that of the products.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billmesh.operators.features import euclidean_norm
from billmesh.operators.ranking import global_row_number
from billmesh.operators.similarity import top_k_cosine
from billmesh.storage import checkpoint_root

# Clients pay few companies each, so the vectors are short and held back strongly:
# with less of that, they learn single payments by heart and do worse than popularity.
RANK = 8
ITERATIONS = 10
REGULARISATION = 1.0
#: How much a further payment adds to the certainty that a client wants a company.
CONFIDENCE = 0.1


def numbered(counts: DataFrame, column: str, name: str) -> DataFrame:
    """(column, name): a number for each distinct value, from 0 in its order."""
    ids = global_row_number(counts.select(column).distinct(), [F.col(column)], "_n")
    return ids.select(column, (F.col("_n") - 1).cast("int").alias(name)).checkpoint()


def learn_preferences(counts: DataFrame, clients: DataFrame, companies: DataFrame, seed: int = 7) -> ALSModel:
    """Fit the vectors to ``counts`` (external_client_id, company_id, n), numbered by ``clients`` and ``companies``."""
    checkpoint_root(counts.sparkSession)
    rated = counts.join(clients, "external_client_id").join(companies, "company_id").select("client", "company", F.col("n").cast("float"))
    # The same rows in the same places each time, so that sums are added up in the same order.
    blocks = max(1, int(rated.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rated.repartition(blocks, "client").sortWithinPartitions("client", "company").checkpoint()
    als = ALS(
        rank=RANK, maxIter=ITERATIONS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=seed,
        userCol="client", itemCol="company", ratingCol="n", numUserBlocks=blocks, numItemBlocks=blocks,
    )
    return als.fit(ordered)


def preferred_companies(model: ALSModel, counts: DataFrame, clients: DataFrame, companies: DataFrame, k: int = 5) -> DataFrame:
    """(external_client_id, rank, company_id, score): the k companies each client would like best, of those it never paid."""
    checkpoint_root(counts.sparkSession)
    vector = F.transform("features", lambda x: x.cast("double"))
    queries = model.userFactors.join(clients, F.col("id") == F.col("client")).select(
        F.col("external_client_id").alias("query_id"), F.concat(vector, F.array(F.lit(0.0))).alias("vector"))
    sized = model.itemFactors.join(companies, F.col("id") == F.col("company")).select("company_id", vector.alias("v")).withColumn("size", euclidean_norm("v"))
    longest = sized.agg(F.max("size")).first()[0] or 0.0
    filled = F.sqrt(F.greatest(F.lit(0.0), F.lit(longest * longest) - F.col("size") * F.col("size")))
    index = sized.select(
        "company_id", F.concat("v", F.array(filled)).alias("embedding"), F.lit(longest).alias("norm"),
        (F.size("v") + 1).cast("int").alias("vector_dimension"))
    found = top_k_cosine(queries, index, k, excluded=counts.select(F.col("external_client_id").alias("query_id"), "company_id"))
    return found.select(F.col("query_id").alias("external_client_id"), "rank", "company_id", F.round("cosine", 9).alias("score"))
