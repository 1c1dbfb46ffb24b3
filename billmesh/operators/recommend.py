"""Client profiles and recommendation lists, for all clients at once.

A client's profile is the element-wise mean of the embeddings of the distinct
indexed companies it paid. Its recommendation list is the set of companies
it paid (indexed or not) plus its k nearest companies, each with id, name and
code from the dimension. Every step is a join or a grouped aggregate keyed by
client, so the work spreads over all clients; the only per-client groups are
bounded by the number of companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billmesh.operators.client_search import nearest_to_clients
from billmesh.operators.history import current_payments
from billmesh.operators.ranking import global_row_number
from billmesh.operators.similarity import mean_vectors

DEFAULT_K = 5
#: Rows of a top list that one task ranks at most.
_ONE_TASK_ROWS = 10_000


def client_history(requests: DataFrame, history: DataFrame, dimension: DataFrame) -> DataFrame:
    """All current payments of the requested clients, any date, joined to the dimension."""
    clients = (
        requests.where(F.col("client_id").isNotNull())
        .select(F.col("client_id").alias("external_client_id"))
        .distinct()
    )
    rows = current_payments(history).join(clients, "external_client_id", "left_semi")
    dim = dimension.select("company_code", "company_id", "category_id", "is_top_biller")
    return rows.join(dim, "company_code").select(
        "external_client_id",
        "payment_id",
        "company_code",
        "payment_at",
        "amount",
        "company_id",
        "category_id",
        "is_top_biller",
    )


def paid_companies(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Distinct (client, company_id) over all current history; clients as exact text."""
    rows = (
        current_payments(history)
        .where(F.col("external_client_id").isNotNull())
        .select("external_client_id", "company_code")
        .distinct()
    )
    return (
        rows.join(dimension.select("company_code", "company_id"), "company_code")
        .select("external_client_id", "company_id")
        .distinct()
    )


def client_profiles(paid: DataFrame, index: DataFrame) -> DataFrame:
    """Unweighted element-wise mean of the embeddings of each client's indexed companies.

    Unindexed companies are skipped, and a client without an indexed one has no profile.
    """
    members = paid.select(F.col("external_client_id").alias("query_id"), "company_id")
    return mean_vectors(members, index).select(
        F.col("query_id").alias("external_client_id"), F.col("vector").alias("profile")
    )


def paid_plus_recommended(
    profiles: DataFrame, paid: DataFrame, nearest: DataFrame
) -> DataFrame:
    """Per client with a profile: paid companies and its nearest, as a set with flags."""
    clients = profiles.select("external_client_id")
    paid_rows = paid.join(clients, "external_client_id", "left_semi").select(
        "external_client_id", "company_id", F.lit(True).alias("already_paid"), F.lit(None).cast("int").alias("rank")
    )
    near_rows = nearest.select(
        "external_client_id", "company_id", F.lit(False).alias("already_paid"), F.col("rank")
    )
    return (
        paid_rows.unionByName(near_rows)
        .groupBy("external_client_id", "company_id")
        .agg(F.max("already_paid").alias("already_paid"), F.min("rank").cast("int").alias("rank"))
    )


def _details_list():
    """Aggregate to the sorted list of (company_id, company_name, company_code)."""
    ordered = F.array_sort(F.collect_list(F.struct("company_id", "company_code", "company_name")))
    return F.transform(
        ordered,
        lambda e: F.struct(
            e["company_id"].alias("company_id"),
            e["company_name"].alias("company_name"),
            e["company_code"].alias("company_code"),
        ),
    )


def company_lists(members: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Group (key, company_id) members into sorted detail lists.

    A company with several dimension rows yields one element per row; an id
    with no dimension row is left out.
    """
    dim = dimension.select("company_id", "company_name", "company_code")
    return members.join(dim, "company_id").groupBy(key).agg(_details_list().alias("companies"))


def recommend_all_clients(
    profiles: DataFrame,
    paid: DataFrame,
    index: DataFrame,
    dimension: DataFrame,
    k: int = DEFAULT_K,
) -> DataFrame:
    """For every client with a profile: paid companies plus its k nearest, with details.

    Of ``profiles`` only the clients are read.
    """
    nearest = nearest_to_clients(paid.join(profiles.select("external_client_id"), "external_client_id", "left_semi"), index, k)
    members = paid_plus_recommended(profiles, paid, nearest).select("external_client_id", "company_id")
    lists = company_lists(members, dimension, "external_client_id")
    return (
        profiles.select("external_client_id")
        .join(lists, "external_client_id", "left")
        .select(
            F.col("external_client_id").alias("client_id"),
            F.coalesce("companies", F.array().cast(_LIST_TYPE)).alias("companies"),
        )
    )


_LIST_TYPE = "array<struct<company_id:string,company_name:string,company_code:string>>"


def requested_lists(
    requests: DataFrame,
    profiles: DataFrame,
    paid: DataFrame,
    index: DataFrame,
    dimension: DataFrame,
    default_k: int = DEFAULT_K,
    key: str = "request_id",
) -> DataFrame:
    """One list per request with its own k (null means ``default_k``, 0 no neighbours).

    ``requests`` has ``key``, ``client_id`` and ``num_recommendations``; ``key``
    identifies a request (it may be the client id itself). Only clients that
    were asked about are scored, in bands of similar k, so that one long list
    does not lengthen the others; each request then keeps its own top k. Clients without a profile (never paid,
    unknown, padded, null, or only unindexed companies) get an empty list.
    """
    reqs = requests.select(
        key,
        F.col("client_id").alias("_client"),
        F.coalesce(F.col("num_recommendations"), F.lit(default_k)).alias("_k"),
    )
    asked = (
        reqs.where(F.col("_client").isNotNull())
        .groupBy(F.col("_client").alias("external_client_id")).agg(F.max("_k").alias("_k"))
        .withColumn("_band", F.when(F.col("_k") > 0, F.ceil(F.length(F.bin(F.col("_k") - 1)) / 5)))  # a power of 32 each
    )
    asked_profiles = profiles.select("external_client_id").join(asked, "external_client_id")
    bands = asked.where("_band IS NOT NULL").groupBy("_band").agg(F.max("_k").alias("k")).orderBy("_band").collect()
    members = paid.join(asked_profiles.select("external_client_id"), "external_client_id", "left_semi").select(
        "external_client_id", "company_id", F.lit(None).cast("int").alias("rank")
    )
    for band in bands:
        wanted = asked_profiles.where(F.col("_band") == band["_band"])
        nearest = nearest_to_clients(paid.join(wanted, "external_client_id", "left_semi"), index, band["k"])
        members = members.unionByName(nearest.select("external_client_id", "company_id", "rank"))
    per_request = (
        reqs.join(members, reqs["_client"] == members["external_client_id"])
        .where(F.col("rank").isNull() | (F.col("rank") <= F.col("_k")))
        .select(key, "company_id")
        .distinct()
    )
    lists = company_lists(per_request, dimension, key)
    out = reqs.join(lists, key, "left").select(
        key,
        F.col("_client").alias("client_id"),
        F.coalesce("companies", F.array().cast(_LIST_TYPE)).alias("companies"),
    )
    return out


def recommendation_documents(lists: DataFrame) -> DataFrame:
    """JSON response per distinct client: {client_id, recommended_companies}.

    ``lists`` has (client_id, companies) with one list per client.
    """
    doc = F.to_json(
        F.struct(F.col("client_id"), F.col("companies").alias("recommended_companies")),
        {"ignoreNullFields": "false"},
    )
    return lists.select("client_id", doc.alias("document"))


def latest_payments(training: DataFrame, limit: int | None = 5) -> DataFrame:
    """Training rows newest first with their rank; None or 0 means all rows.

    With a small limit Spark runs a distributed top-k (partial per partition, then
    merged); otherwise the rank comes from a range-partitioned sort.
    """
    order = [
        F.col("payment_at").desc(),
        F.col("payment_id"),
        F.col("company_code"),
        F.col("company_id"),
    ]
    cols = [
        "payment_id",
        "company_code",
        "payment_at",
        "amount",
        "external_client_id",
        "company_id",
        "category_id",
        "is_top_biller",
    ]
    if limit and limit <= _ONE_TASK_ROWS:
        top = training.orderBy(*order).limit(limit).select(*cols)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = global_row_number(training.select(*cols), order, "rank")
        if limit:
            ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select(F.col("rank").cast("int"), *cols)


def recommendation_coverage(index: DataFrame, nearest: DataFrame, paid: DataFrame) -> DataFrame:
    """Per indexed company: clients recommending it, ranking it first, and not having paid it."""
    flagged = nearest.join(
        paid.withColumn("_paid", F.lit(True)), ["external_client_id", "company_id"], "left"
    )
    counts = flagged.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("times_recommended"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("times_first"),
        F.count(F.when(F.col("_paid").isNull(), 1)).alias("times_new"),
    )
    return index.select("company_id").join(counts, "company_id", "left").select(
        "company_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["times_recommended", "times_first", "times_new"]],
    )
