"""Exact and approximate top-k cosine search between query vectors and the index.

Scoring every query against every company is a dense matrix product. It is
run as a blocked product: queries are hashed into blocks of about
``query_block_rows`` rows and companies into blocks of at most
``company_block_bytes`` of embeddings. Each (query block, company block) pair
is one Arrow record handed to NumPy, which multiplies the two matrices, a few
queries at a time, and keeps each query's best k candidates of that block. A window over the query
then merges the per-block candidates into the final top k. No task holds more
than one block of each side, and no (query, company) pair becomes a row.
The index is broadcast only when its measured size is under a limit;
otherwise company blocks reach the query blocks through a salted shuffle join.

Ranking rule: cosine rounded to 9 decimals, descending, then company id
ascending as text. A zero norm scores 0.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billmesh.storage import checkpoint_root

# The scoring kernel runs in Python workers; ship this module's code with the
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORED = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("cosine", T.DoubleType()),
        T.StructField("score9", T.DoubleType()),
    ]
)


def _matrix(list_of_lists: pa.Array, rows: int) -> np.ndarray:
    """A list<list<double>> Arrow array of equal-length rows as a 2-D NumPy matrix."""
    if rows == 0:
        return np.zeros((0, 0))
    flat = list_of_lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows, -1).astype(np.float64, copy=False)


def _filled_places(vector: str) -> list:
    """The places of a vector that aren't 0, and their values: much less to send than a wide, mostly empty vector."""
    places = F.filter(F.sequence(F.lit(0), F.size(vector) - 1), lambda i: F.get(F.col(vector), i) != 0)
    return [places.alias("_at"), F.filter(vector, lambda x: x != 0).alias("_values")]


def _dense(at: pa.ListArray, values: pa.ListArray, width: int) -> np.ndarray:
    """The vectors that :func:`_filled_places` describes, as the rows of a matrix."""
    matrix = np.zeros((len(at), width))
    rows = np.repeat(np.arange(len(at)), pc.list_value_length(at).to_numpy())
    matrix[rows, at.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


def _top_k_rows(key: np.ndarray, cid_rank: np.ndarray, k: int):
    """Row and column indices of each row's k smallest keys, ties by ``cid_rank``.

    ``key`` holds -round(cosine, 9), with +inf for excluded companies. Only
    entries at or below each row's k-th smallest key can qualify, so the
    exact sort runs on those few candidates (ties included) instead of on
    every entry of the block.
    """
    m = min(k, key.shape[1])
    threshold = np.partition(key, m - 1, axis=1)[:, m - 1 : m]
    rows, cols = np.nonzero(key <= threshold)
    order = np.lexsort((cid_rank[cols], key[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    position = np.arange(rows.size) - np.searchsorted(rows, rows, side="left")
    keep = (position < m) & np.isfinite(key[rows, cols])
    return rows[keep], cols[keep]


def _block_top_k(k: int, exclude_self: bool, score_bytes: int = 16 << 20):
    """Each query's best k companies of its block; at most ``score_bytes`` of cosines are worked out at once."""
    schema = pa.schema(
        [("query_id", pa.string()), ("company_id", pa.string()), ("cosine", pa.float64()), ("score9", pa.float64())]
    )

    def score(batches):
        for batch in batches:
            out_q, out_c, out_cos = [], [], []
            for i in range(batch.num_rows):
                qids = batch.column("q_ids")[i].values.to_numpy(zero_copy_only=False).astype(object)
                cids = batch.column("c_ids")[i].values.to_numpy(zero_copy_only=False).astype(object)
                if qids.size == 0 or cids.size == 0:
                    continue
                q_at, q_values = batch.column("q_at")[i].values, batch.column("q_values")[i].values
                c_at, c_values = batch.column("c_at")[i].values, batch.column("c_values")[i].values
                width = 1 + max(pc.max(at.flatten()).as_py() or 0 for at in (q_at, c_at))
                c = _dense(c_at, c_values, width)
                c_norm = batch.column("c_norms")[i].values.to_numpy(zero_copy_only=False).astype(np.float64)
                position = {cid: j for j, cid in enumerate(cids)}
                excluded = batch.column("q_excluded")[i].values
                cid_rank = np.argsort(np.argsort(cids.astype(str), kind="stable"), kind="stable")
                step = max(1, score_bytes // (8 * max(cids.size, width)))
                for first in range(0, qids.size, step):
                    some = slice(first, first + step)
                    q = _dense(q_at[some], q_values[some], width)
                    denom = np.outer(np.sqrt(np.einsum("ij,ij->i", q, q)), c_norm)
                    cos = np.divide(q @ c.T, denom, out=np.zeros_like(denom), where=denom > 0)
                    key = -np.round(cos, 9)
                    for r, ex in enumerate(excluded[some]):
                        for cid in ex.as_py() or ():
                            j = position.get(cid)
                            if j is not None:
                                key[r, j] = np.inf
                    if exclude_self:
                        for r, qid in enumerate(qids[some]):
                            j = position.get(qid)
                            if j is not None:
                                key[r, j] = np.inf
                    rows, cols = _top_k_rows(key, cid_rank, k)
                    out_q.append(qids[some][rows])
                    out_c.append(cids[cols])
                    out_cos.append(cos[rows, cols])
            q_all = np.concatenate(out_q) if out_q else np.array([], dtype=object)
            c_all = np.concatenate(out_c) if out_c else np.array([], dtype=object)
            cos_all = np.concatenate(out_cos) if out_cos else np.array([], dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(q_all, pa.string()),
                    pa.array(c_all, pa.string()),
                    pa.array(cos_all, pa.float64()),
                    pa.array(np.round(cos_all, 9), pa.float64()),
                ],
                schema=schema,
            )

    return score


def _count_and_width(index: DataFrame) -> tuple[int, int]:
    stats = index.agg(F.count(F.lit(1)).alias("c"), F.max("vector_dimension").alias("d")).first()
    return int(stats["c"] or 0), int(stats["d"] or 0)


def _query_buckets(spark, n_query_rows: int, query_block_rows: int) -> int:
    parallelism = spark.sparkContext.defaultParallelism
    return max(1, min(max(parallelism, math.ceil(n_query_rows / query_block_rows)), max(1, n_query_rows)))


def _score_blocks(
    visits: DataFrame,
    blocked_index: DataFrame,
    k: int,
    exclude_self: bool,
    query_buckets: int,
    n_blocks: int,
    index_bytes: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Score each query against the company blocks it visits; keep its top k overall.

    ``visits``: (query_id, _at, _values, _excluded, c_block). ``blocked_index``:
    (company_id, embedding, norm, c_block). When the index, measured as rows x
    width x 8 bytes, is at most ``broadcast_bytes`` it is broadcast and each
    query block is scored where it sits. A larger index is joined by
    (block, salt): every company block is copied to a few salt groups so the
    join runs in more tasks than there are company blocks.
    """
    spark = visits.sparkSession
    # A fixed partition count keeps one (block, bucket) group per scoring task;
    # the grouping below reuses this partitioning without another exchange.
    q_groups = (
        visits.withColumn("q_bucket", F.pmod(F.xxhash64("query_id"), F.lit(query_buckets)))
        .repartition(max(1, query_buckets * n_blocks), "c_block", "q_bucket")
        .groupBy("c_block", "q_bucket")
        .agg(F.collect_list(F.struct("query_id", "_at", "_values", "_excluded")).alias("_q"))
        .select(
            "c_block",
            "q_bucket",
            F.col("_q.query_id").alias("q_ids"),
            F.col("_q._at").alias("q_at"),
            F.col("_q._values").alias("q_values"),
            F.col("_q._excluded").alias("q_excluded"),
        )
    )
    c_groups = (
        blocked_index.select("c_block", "company_id", "norm", *_filled_places("embedding"))
        .groupBy("c_block")
        .agg(F.collect_list(F.struct("company_id", "_at", "_values", "norm")).alias("_c"))
        .select(
            "c_block",
            F.col("_c.company_id").alias("c_ids"),
            F.col("_c._at").alias("c_at"),
            F.col("_c._values").alias("c_values"),
            F.col("_c.norm").alias("c_norms"),
        )
    )
    if index_bytes <= broadcast_bytes:
        pairs = q_groups.join(F.broadcast(c_groups), "c_block")
    else:
        salts = max(1, math.ceil(spark.sparkContext.defaultParallelism / n_blocks))
        pairs = q_groups.withColumn("_salt", F.pmod(F.col("q_bucket"), F.lit(salts))).join(
            c_groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))),
            ["c_block", "_salt"],
        )
    candidates = pairs.select("q_ids", "q_at", "q_values", "q_excluded", "c_ids", "c_at", "c_values", "c_norms").mapInArrow(
        _block_top_k(k, exclude_self), _SCORED
    )
    w = Window.partitionBy("query_id").orderBy(F.col("score9").desc(), F.col("company_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "company_id", "cosine")
    )


def _mean_slices(batch_bytes: int):
    """Means of a slice of the embeddings, for the (query, company) pairs of one block."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                companies = batch.column("c_ids")[i].values.to_numpy(zero_copy_only=False).astype(object)
                by_id = np.argsort(companies)
                companies = companies[by_id]
                vectors = _matrix(batch.column("c_vecs")[i].values, companies.size)[by_id]
                members = batch.column("m_ids")[i].values.to_numpy(zero_copy_only=False).astype(object)
                at = np.minimum(np.searchsorted(companies, members), companies.size - 1)
                indexed = companies[at] == members
                ids = batch.column("q_ids")[i].values.to_numpy(zero_copy_only=False).astype(object)[indexed]
                queries, codes = np.unique(ids, return_inverse=True)
                pairs = np.unique(codes * companies.size + at[indexed])
                codes, at = np.divmod(pairs, companies.size)
                bounds = np.searchsorted(codes, np.arange(queries.size + 1))
                step = max(1, batch_bytes // (8 * vectors.shape[1]))
                for first in range(0, queries.size, step):
                    some = range(first, min(first + step, queries.size))
                    means = [vectors[at[bounds[q] : bounds[q + 1]]].sum(axis=0) / (bounds[q + 1] - bounds[q]) for q in some]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(queries[some.start : some.stop], pa.string()),
                            pa.array(np.full(len(some), batch.column("slice")[i].as_py()), pa.int32()),
                            pa.array(means, pa.list_(pa.float64())),
                        ],
                        names=["query_id", "slice", "vector"],
                    )

    return run


def mean_vectors(
    members: DataFrame,
    index: DataFrame,
    block_pairs: int = 100_000,
    slice_bytes: int = 32 << 20,
    broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """(query_id, vector): the mean embedding of the distinct indexed companies of each query.

    ``members``: (query_id, company_id). Only these ids are shuffled by query.
    The embeddings are cut by position into slices that hold every company in
    at most ``slice_bytes``, so each block of pairs can finish a slice of its
    means by itself, and no row ever holds more than one vector of a query.
    Companies are added in the order of their ids, whatever the partitioning.
    """
    spark = members.sparkSession
    n_companies, dim = _count_and_width(index)
    width = max(1, min(dim, slice_bytes // (8 * max(1, n_companies))))
    n_slices = max(1, math.ceil(dim / width))
    every_slice = F.sequence(F.lit(0), F.lit(n_slices - 1))
    buckets = _query_buckets(spark, members.count(), block_pairs)
    blocks = (
        members.where("query_id IS NOT NULL AND company_id IS NOT NULL")
        .withColumn("q_bucket", F.pmod(F.xxhash64("query_id"), F.lit(buckets)))
        .groupBy("q_bucket")
        .agg(F.collect_list(F.struct("query_id", "company_id")).alias("_m"))
        .select(
            "q_bucket", F.col("_m.query_id").alias("q_ids"), F.col("_m.company_id").alias("m_ids"),
            F.explode(every_slice).alias("slice"),
        )
    )
    slices = (
        index.select("company_id", "embedding", F.explode(every_slice).alias("slice"))
        .withColumn("piece", F.slice("embedding", F.col("slice") * width + 1, F.lit(width)))
        .groupBy("slice")
        .agg(F.collect_list(F.struct("company_id", "piece")).alias("_c"))
        .select("slice", F.col("_c.company_id").alias("c_ids"), F.col("_c.piece").alias("c_vecs"))
    )
    if n_companies * max(1, dim) * 8 <= broadcast_bytes:
        met = blocks.join(F.broadcast(slices), "slice")
    else:
        salts = max(1, math.ceil(spark.sparkContext.defaultParallelism / n_slices))
        met = blocks.withColumn("_salt", F.pmod("q_bucket", F.lit(salts))).join(
            slices.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))), ["slice", "_salt"]
        )
    means = met.select("slice", "q_ids", "m_ids", "c_ids", "c_vecs").mapInArrow(
        _mean_slices(slice_bytes), "query_id string, slice int, vector array<double>"
    )
    if n_slices == 1:
        return means.select("query_id", "vector")
    pieces = F.array_sort(F.collect_list(F.struct("slice", "vector")))
    return means.groupBy("query_id").agg(F.flatten(pieces["vector"]).alias("vector"))


def _with_exclusions(queries: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """(query_id, _at, _values, _excluded): each query's vector by its filled places, and the companies left out."""
    queries = queries.select("query_id", *_filled_places("vector"))
    if excluded is None:
        return queries.withColumn("_excluded", F.lit(None).cast("array<string>"))
    ex = excluded.groupBy("query_id").agg(F.collect_set("company_id").alias("_excluded"))
    return queries.join(ex, "query_id", "left")


def top_k_cosine(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    exclude_self: bool = False,
    query_block_rows: int = 2048,
    company_block_bytes: int = 32 << 20,
    materialized: bool = False,
    broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Exact top-k companies per query by cosine.

    ``queries``: (query_id string, vector array<double>). ``index``:
    (company_id, embedding, norm, vector_dimension). ``excluded``: optional
    (query_id, company_id) pairs removed before ranking. Returns
    (query_id, rank, company_id, cosine). Inputs are checkpointed once, as
    both are read for sizing and for scoring, unless ``materialized`` says
    the caller already did.
    """
    spark = queries.sparkSession
    if not materialized:
        checkpoint_root(spark)
        queries = queries.checkpoint(eager=True)
        index = index.checkpoint(eager=True)
    n_companies, dim = _count_and_width(index)
    rows_per_block = max(1, company_block_bytes // max(1, 8 * dim))
    n_blocks = max(1, math.ceil(n_companies / rows_per_block))
    query_buckets = _query_buckets(spark, queries.count(), query_block_rows)
    visits = _with_exclusions(queries, excluded).withColumn(
        "c_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    blocked = index.withColumn("c_block", F.pmod(F.xxhash64("company_id"), F.lit(n_blocks)).cast("int"))
    index_bytes = n_companies * max(1, dim) * 8
    return _score_blocks(visits, blocked, k, exclude_self, query_buckets, n_blocks, index_bytes, broadcast_bytes)


def approximate_top_k_cosine(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    clusters: int | None = None,
    probes: int | None = None,
    seed: int = 7,
    query_block_rows: int = 2048,
    company_block_bytes: int = 32 << 20,
    broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Approximate top-k by an inverted-file search.

    Companies are clustered by direction (k-means on unit-length embeddings,
    about sqrt(n) clusters). Each query is scored exactly, but only against
    the companies of its ``probes`` nearest clusters by centroid cosine, so
    the work per query falls from n companies to about probes x n / clusters.
    Returned cosines are exact; recall depends on ``probes``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector, vector_to_array

    spark = queries.sparkSession
    checkpoint_root(spark)
    queries = queries.checkpoint(eager=True)
    index = index.checkpoint(eager=True)
    n_companies, dim = _count_and_width(index)
    if n_companies == 0:
        return spark.createDataFrame([], "query_id string, rank int, company_id string, cosine double")
    clusters = clusters or max(1, int(round(math.sqrt(n_companies))))
    clusters = min(clusters, n_companies)
    probes = probes or max(1, math.ceil(clusters / 3))

    unit = Normalizer(inputCol="_v", outputCol="_u", p=2.0).transform(
        index.withColumn("_v", array_to_vector("embedding"))
    )
    model = KMeans(featuresCol="_u", predictionCol="cluster", k=clusters, seed=seed, maxIter=20).fit(unit)
    assigned = model.transform(unit).select("company_id", "embedding", "norm", "vector_dimension", "cluster")

    centroids = spark.createDataFrame(
        [(str(i), [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "company_id string, embedding array<double>",
    ).select(
        "company_id",
        "embedding",
        F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("norm"),
        F.size("embedding").cast("int").alias("vector_dimension"),
    )
    probed = top_k_cosine(queries, centroids, probes).select(
        "query_id", F.col("company_id").cast("int").alias("cluster")
    )

    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 1
    rows_per_block = max(1, company_block_bytes // max(1, 8 * dim))
    splits = max(1, math.ceil(largest / rows_per_block))
    blocked = assigned.withColumn(
        "c_block", (F.col("cluster") * splits + F.pmod(F.xxhash64("company_id"), F.lit(splits))).cast("int")
    ).drop("cluster")
    visits = (
        _with_exclusions(queries, None)
        .join(probed, "query_id")
        .withColumn("c_block", F.explode(F.transform(F.sequence(F.lit(0), F.lit(splits - 1)), lambda s: F.col("cluster") * splits + s)))
        .drop("cluster")
    )
    query_buckets = _query_buckets(spark, queries.count(), query_block_rows)
    index_bytes = n_companies * max(1, dim) * 8
    return _score_blocks(visits, blocked, k, False, query_buckets, clusters * splits, index_bytes, broadcast_bytes)


def nearest_companies(profiles: DataFrame, index: DataFrame, k: int = 5, **kw) -> DataFrame:
    """Exact top-k indexed companies per client profile; paid companies not excluded."""
    q = profiles.select(F.col("external_client_id").alias("query_id"), F.col("profile").alias("vector"))
    return top_k_cosine(q, index, k, **kw).select(
        F.col("query_id").alias("external_client_id"), "rank", "company_id", "cosine"
    )


def recommend_new_companies(
    profiles: DataFrame, index: DataFrame, paid: DataFrame, k: int = 5, **kw
) -> DataFrame:
    """Top-k per client among companies it never paid, ranked 1.. without gaps."""
    q = profiles.select(F.col("external_client_id").alias("query_id"), F.col("profile").alias("vector"))
    ex = paid.select(F.col("external_client_id").alias("query_id"), "company_id")
    return top_k_cosine(q, index, k, excluded=ex, **kw).select(
        F.col("query_id").alias("external_client_id"), "rank", "company_id", "cosine"
    )


def similar_companies(index: DataFrame, k: int = 5, **kw) -> DataFrame:
    """For each indexed company, the k most similar other companies."""
    if not kw.pop("materialized", False):  # the index is also the queries, so it is stored once for both
        checkpoint_root(index.sparkSession)
        index = index.checkpoint(eager=True)
    q = index.select(F.col("company_id").alias("query_id"), F.col("embedding").alias("vector"))
    return top_k_cosine(q, index, k, exclude_self=True, materialized=True, **kw).select(
        F.col("query_id").alias("company_id"), "rank", F.col("company_id").alias("other_company_id"), "cosine"
    )


def nearest_companies_approx(profiles: DataFrame, index: DataFrame, k: int = 5, **kw) -> DataFrame:
    """Approximate top-k per client profile (inverted-file search, exact cosines)."""
    q = profiles.select(F.col("external_client_id").alias("query_id"), F.col("profile").alias("vector"))
    return approximate_top_k_cosine(q, index, k, **kw).select(
        F.col("query_id").alias("external_client_id"), "rank", "company_id", "cosine"
    )
