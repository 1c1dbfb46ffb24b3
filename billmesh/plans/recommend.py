"""Recommendation plans: profiles, nearest companies and per-client lists.

Every plan here starts from the same model: the company dimension, each
client's paid companies, the vector index built from the training window,
and the client profiles. These are checkpointed once per plan, since each is
read several times (for sizing, scoring and list building).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billmesh.operators import explain
from billmesh.operators import features as feat
from billmesh.operators import recommend as rec
from billmesh.operators import similarity as sim
from billmesh.operators.client_search import nearest_to_clients
from billmesh.operators.history import current_payments, payments_as_of
from billmesh.plans.defaults import (
    BACKTEST_DAYS,
    BACKTEST_HORIZON_DAYS,
    DAILY_TRAINING_DAYS,
    DEFAULT_K,
    HOLDOUT_FROM,
    MODEL_CUTOFF,
    VALIDATION_K,
    VALIDATION_PAYMENTS,
)
from billmesh.plans import sql_parts as q
from billmesh.plans.model import dimension, training_payments
from billmesh.sources import tables
from billmesh.storage import checkpoint_root, new_workspace


@dataclass
class Model:
    """``vectors`` is the index by filled places, and ``clients`` are those with a profile.

    Whole embeddings and profiles are much larger, so they are only made when asked for.
    """

    dimension: DataFrame
    paid: DataFrame
    vectors: DataFrame
    clients: DataFrame

    @cached_property
    def index(self) -> DataFrame:
        return feat.dense_index(self.vectors).checkpoint(eager=True)

    @cached_property
    def profiles(self) -> DataFrame:
        return rec.client_profiles(self.paid, self.index).checkpoint(eager=True)

    def nearest(self, k: int, new_only: bool = False) -> DataFrame:
        """Each client's k nearest companies, or those among the companies it never paid."""
        return nearest_to_clients(self.paid, self.vectors, k, new_only)


def model_from(
    history: DataFrame,
    dim: DataFrame,
    cutoff: dt.datetime,
    index: DataFrame | None = None,
    clients: DataFrame | None = None,
) -> Model:
    """Dimension, paid companies, index and profiles, each materialised once.

    With ``clients`` (client_id) only their paid companies and profiles are computed.
    """
    checkpoint_root(history.sparkSession)
    if index is None:
        vectors = feat.sparse_index(feat.sparse_features(feat.training_payments(history, dim, cutoff)))
    else:
        vectors = feat.filled_places(index)
    vectors = vectors.checkpoint(eager=True)
    if clients is not None:
        asked = clients.select(F.col("client_id").alias("external_client_id")).distinct()
        history = history.join(asked, "external_client_id", "left_semi")
    paid = rec.paid_companies(history, dim).checkpoint(eager=True)
    indexed = paid.join(vectors.select("company_id"), "company_id", "left_semi")
    return Model(dim, paid, vectors, indexed.select("external_client_id").where("external_client_id IS NOT NULL").distinct())


def load_model(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF, clients: DataFrame | None = None
) -> Model:
    """The model built from the given tables, materialised once."""
    return model_from(
        tables.payment_history(spark, data_dir), dimension(spark, data_dir), cutoff, clients=clients
    )


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current payments of the clients named in the requests, with company attributes."""
    return rec.client_history(
        tables.recommendation_requests(spark, data_dir),
        tables.payment_history(spark, data_dir),
        dimension(spark, data_dir),
    )


def paid_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (client, company) over all current history."""
    return rec.paid_companies(tables.payment_history(spark, data_dir), dimension(spark, data_dir))


def client_profiles(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Each client's profile: mean embedding of the distinct indexed companies it paid."""
    return load_model(spark, data_dir, cutoff).profiles


def nearest_companies(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """Exact top-k companies per client profile by cosine."""
    m = load_model(spark, data_dir, cutoff)
    return m.nearest(k)


def nearest_companies_approx(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """Approximate top-k companies per client profile (inverted-file search)."""
    m = load_model(spark, data_dir, cutoff)
    return sim.nearest_companies_approx(m.profiles, m.index, k)


def recommend_new_companies(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """Top-k companies per client among those it never paid."""
    m = load_model(spark, data_dir, cutoff)
    return m.nearest(k, new_only=True)


def explain_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """Why each new company is recommended: the paid company and the features behind its cosine."""
    m = load_model(spark, data_dir, cutoff)
    recommended = m.nearest(k, new_only=True).checkpoint()
    return explain.explain_recommendations(recommended, m.profiles, m.paid, m.index)


def similar_companies(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """For each indexed company, its k most similar other companies."""
    from billmesh.plans.model import vector_index

    return sim.similar_companies(vector_index(spark, data_dir, cutoff), k)


def paid_plus_recommended(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """Per client with a profile: paid companies and its k nearest, with flags."""
    m = load_model(spark, data_dir, cutoff)
    nearest = m.nearest(k)
    return rec.paid_plus_recommended(m.clients, m.paid, nearest)


def recommend_all_clients(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """Every profiled client's paid companies plus its k nearest, with details."""
    m = load_model(spark, data_dir, cutoff)
    return rec.recommend_all_clients(m.clients, m.paid, m.vectors, m.dimension, k)


def recommend_requested_clients(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """One list per recommendation request, with the request's own k."""
    requests = tables.recommendation_requests(spark, data_dir)
    m = load_model(spark, data_dir, cutoff, requests)
    return rec.requested_lists(requests, m.clients, m.paid, m.vectors, m.dimension)


def recommendation_documents(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """JSON response per distinct requested client (null once), lists built with k."""
    clients = tables.recommendation_requests(spark, data_dir).select("client_id").distinct()
    m = load_model(spark, data_dir, cutoff, clients)
    asks = clients.select(
        F.col("client_id").alias("_key"), "client_id", F.lit(k).cast("int").alias("num_recommendations")
    )
    lists = rec.requested_lists(asks, m.clients, m.paid, m.vectors, m.dimension, key="_key").select(
        "client_id", "companies"
    )
    return rec.recommendation_documents(lists)


def recommendation_coverage(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """Per indexed company: how often it is recommended, first, and new to the client."""
    m = load_model(spark, data_dir, cutoff)
    nearest = m.nearest(k)
    return rec.recommendation_coverage(m.vectors, nearest, m.paid)


def latest_payments(
    spark: SparkSession, data_dir: str, limit: int | None = 5, cutoff: dt.datetime = MODEL_CUTOFF
) -> DataFrame:
    """Training rows newest first with their rank; None or 0 means all rows."""
    return rec.latest_payments(training_payments(spark, data_dir, cutoff), limit)


def validate_model_on(
    history: DataFrame,
    dim: DataFrame,
    cutoff: dt.datetime,
    index: DataFrame | None = None,
    k: int = VALIDATION_K,
    payments: int = VALIDATION_PAYMENTS,
) -> DataFrame:
    """Lists with k neighbours for the clients of the latest training payments; no others are scored."""
    checkpoint_root(history.sparkSession)
    latest = rec.latest_payments(feat.training_payments(history, dim, cutoff), payments)
    clients = latest.select(F.col("external_client_id").alias("client_id")).distinct().checkpoint()
    model = model_from(history, dim, cutoff, index, clients)
    asks = clients.select(
        F.col("client_id").alias("_key"), "client_id", F.lit(k).cast("int").alias("num_recommendations")
    )
    return rec.requested_lists(asks, model.clients, model.paid, model.vectors, model.dimension, key="_key").select(
        "client_id", "companies"
    )


def validate_model(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Smoke validation: ten recommendations for the clients of the five latest payments."""
    return validate_model_on(tables.payment_history(spark, data_dir), dimension(spark, data_dir), cutoff)


def holdout_hit_rate(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = MODEL_CUTOFF,
    later_from: dt.datetime = HOLDOUT_FROM,
    max_k: int = DEFAULT_K,
) -> DataFrame:
    """Share of evaluated clients who later paid one of their top-k new recommendations."""
    from billmesh.operators.conform import conform_payments
    from billmesh.operators.evaluation import holdout_hit_rate as hit_rate
    from billmesh.operators.feed import dedupe_payment_feed

    m = load_model(spark, data_dir, cutoff)
    recs = m.nearest(max_k, new_only=True)
    later = (
        dedupe_payment_feed(conform_payments(tables.payment_feed(spark, data_dir)))
        .where(F.col("created_at") >= F.lit(later_from).cast("timestamp_ntz"))
        .where(F.col("external_client_id").isNotNull())
        .join(m.dimension.select("company_code", "company_id"), "company_code")
        .select("external_client_id", "company_id")
    )
    return hit_rate(recs, m.clients, m.paid, later, max_k)


def learn_client_preferences(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = 7) -> DataFrame:
    """The k companies that each client is most likely to pay next, learned from all payment counts.

    The model is saved next to a report that compares the lists with popular companies.
    """
    from billmesh.operators import evaluation, preferences
    from billmesh.operators.conform import conform_payments
    from billmesh.operators.feed import dedupe_payment_feed

    work = new_workspace(spark, "preferences")
    dim = dimension(spark, data_dir)
    history = current_payments(tables.payment_history(spark, data_dir))
    payments = history.select("external_client_id", "company_code").join(dim.select("company_code", "company_id"), "company_code")
    counts = feat.interaction_counts(payments).checkpoint()
    clients = preferences.numbered(counts, "external_client_id", "client")
    companies = preferences.numbered(counts, "company_id", "company")
    model = preferences.learn_preferences(counts, clients, companies, seed)
    model.save(f"{work}/model")
    preferences.preferred_companies(model, counts, clients, companies, k).write.parquet(f"{work}/lists")
    lists = spark.read.parquet(f"{work}/lists")

    later = (
        dedupe_payment_feed(conform_payments(tables.payment_feed(spark, data_dir)))
        .where(F.col("created_at") >= F.lit(HOLDOUT_FROM).cast("timestamp_ntz"))
        .join(dim.select("company_code", "company_id").join(companies, "company_id", "left_semi"), "company_code")
    )
    report = evaluation.compare_with_popular(lists, clients, counts, later, evaluation.company_popularity(counts), k)
    report.write.json(f"{work}/report")
    return lists


def backtest_on(history: DataFrame, dim: DataFrame, run_day: dt.date, training_days: int, horizon_days: int, k: int) -> DataFrame:
    """How a model built on ``run_day``, from what the history held then, did in the days after it."""
    from billmesh.operators import evaluation

    start = dt.datetime.combine(run_day, dt.time())
    known = payments_as_of(history, start).withColumn("is_current", F.lit(True)).checkpoint()
    cutoff = start - dt.timedelta(days=training_days)
    training = feat.training_payments(known, dim, cutoff)
    m = model_from(known, dim, cutoff)
    lists = m.nearest(k, new_only=True)
    created = F.col("created_at")
    ahead = (created >= F.lit(start).cast("timestamp_ntz")) & (created < F.lit(start + dt.timedelta(days=horizon_days)).cast("timestamp_ntz"))
    later = current_payments(history).where(ahead & F.col("external_client_id").isNotNull()).join(dim, "company_code")
    result = evaluation.compare_with_popular(lists, m.clients, m.paid, later, evaluation.company_popularity(training), k)
    return result.select(F.lit(run_day).alias("run_day"), "*")


def point_in_time_backtest(
    spark: SparkSession,
    data_dir: str,
    run_days: list[dt.date] = BACKTEST_DAYS,
    training_days: int = DAILY_TRAINING_DAYS,
    horizon_days: int = BACKTEST_HORIZON_DAYS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Per past run day: hit rates of the model as it would have been, and of popular companies."""
    history, dim = tables.payment_history(spark, data_dir), dimension(spark, data_dir)
    results = [backtest_on(history, dim, day, training_days, horizon_days, k) for day in run_days]
    return reduce(DataFrame.unionByName, results)


PAID_COMPANIES_SQL = f"SELECT * FROM {q.paid()}"

CLIENT_HISTORY_SQL = f"""
SELECT h.external_client_id, h.payment_id, h.company_code, h.payment_at, h.amount, d.company_id, d.category_id, d.is_top_biller
FROM payment_history h JOIN {q.dimension()} d ON h.company_code = d.company_code
WHERE h.is_current AND h.external_client_id IN (SELECT client_id FROM recommendation_requests WHERE client_id IS NOT NULL)
"""

CLIENT_PROFILES_SQL = f"SELECT * FROM {q.profiles()}"

NEAREST_COMPANIES_SQL = f"SELECT * FROM {q.scored(5)}"

RECOMMEND_NEW_COMPANIES_SQL = f"SELECT * FROM {q.scored(5, exclude_paid=True)}"

SIMILAR_COMPANIES_SQL = f"""
SELECT company_id, rank::INTEGER AS rank, other_company_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY round(cosine, 9) DESC, other_company_id) AS rank FROM (
    SELECT a.company_id, b.company_id AS other_company_id,
      CASE WHEN a.norm * b.norm > 0 THEN list_dot_product(a.embedding, b.embedding) / (a.norm * b.norm) ELSE 0.0 END AS cosine
    FROM {q.index()} a JOIN {q.index()} b ON a.company_id <> b.company_id))
WHERE rank <= 5
"""

PAID_PLUS_RECOMMENDED_SQL = f"""
WITH n AS {q.scored(5)}, p AS {q.paid()}, c AS (SELECT external_client_id FROM {q.profiles()})
SELECT external_client_id, company_id, bool_or(paid) AS already_paid, min(rank)::INTEGER AS rank FROM (
  SELECT external_client_id, company_id, true AS paid, NULL::INTEGER AS rank FROM p WHERE external_client_id IN (SELECT * FROM c)
  UNION ALL SELECT external_client_id, company_id, false, rank FROM n) GROUP BY ALL
"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH n AS {q.scored(5)}, p AS {q.paid()}
SELECT i.company_id,
  count(n.company_id) AS times_recommended,
  count(n.company_id) FILTER (WHERE n.rank = 1) AS times_first,
  count(n.company_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.external_client_id = n.external_client_id
                                                 AND p.company_id = n.company_id)) AS times_new
FROM {q.index()} i LEFT JOIN n ON n.company_id = i.company_id GROUP BY 1
"""

LATEST_PAYMENTS_SQL = f"""
SELECT rank::INTEGER AS rank, payment_id, company_code, payment_at, amount, external_client_id, company_id, category_id, is_top_biller
FROM (SELECT *, row_number() OVER (ORDER BY payment_at DESC, payment_id, company_code, company_id) AS rank FROM {q.training()})
WHERE rank <= 5
"""
