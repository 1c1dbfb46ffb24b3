"""Model plans: training rows, features, embeddings and the company index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from billmesh.operators import features as feat
from billmesh.operators import history as hist
from billmesh.operators.conform import conform_companies
from billmesh.operators.graph import company_components
from billmesh.plans import sql_parts as q
from billmesh.plans.defaults import MODEL_CUTOFF
from billmesh.sources import tables


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension from the snapshot (fails on an invalid record)."""
    return conform_companies(tables.company_feed(spark, data_dir))


def training_window(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Current versions created after the cutoff that have a payment time."""
    return hist.training_window(tables.payment_history(spark, data_dir), cutoff)


def training_payments(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Training window joined to the company dimension on company code."""
    return feat.training_payments(tables.payment_history(spark, data_dir), dimension(spark, data_dir), cutoff)


def payment_gaps(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Whole days since the previous payment to the same company."""
    return feat.payment_gaps(training_payments(spark, data_dir, cutoff))


def average_amount(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Mean payment amount per training company (exact sum over count, as double)."""
    return feat.average_amount(training_payments(spark, data_dir, cutoff))


def average_frequency(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Mean whole-day gap per training company; 0.0 with a single payment."""
    return feat.average_frequency(training_payments(spark, data_dir, cutoff))


def interaction_counts(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Training payments per (client, company), null clients excluded."""
    return feat.interaction_counts(training_payments(spark, data_dir, cutoff))


def co_occurrence(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Weighted company pairs: sum over shared clients of the product of payment counts."""
    return feat.co_occurrence(interaction_counts(spark, data_dir, cutoff))


def company_attributes(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """First non-null category and top-biller flag per company, in payment order."""
    return feat.company_attributes(training_payments(spark, data_dir, cutoff))


def co_occurrence_vectors(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Dense co-occurrence vector per company, one slot per training company."""
    training = training_payments(spark, data_dir, cutoff)
    return feat.co_occurrence_vectors(training, feat.co_occurrence(feat.interaction_counts(training)))


def company_features(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """One feature record per training company."""
    return feat.company_features(training_payments(spark, data_dir, cutoff))


def company_embeddings(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Embedding per company in fixed feature order, with the vector width."""
    return feat.company_embeddings(company_features(spark, data_dir, cutoff))


def vector_index(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """The searchable company index built from the training window."""
    return feat.build_index(training_payments(spark, data_dir, cutoff))


def company_payment_summary(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Per company: payments, total, mean, distinct clients, first and last payment."""
    return feat.company_payment_summary(training_payments(spark, data_dir, cutoff))


def top_co_paid_companies(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Per company, its ten heaviest co-occurrence partners."""
    return feat.top_co_paid_companies(co_occurrence(spark, data_dir, cutoff), 10)


def co_payment_components(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MODEL_CUTOFF) -> DataFrame:
    """Companies grouped by shared clients: connected components of co-occurrence."""
    from billmesh.storage import checkpoint_root

    checkpoint_root(spark)
    training = training_payments(spark, data_dir, cutoff)
    return company_components(feat.interaction_counts(training), feat.training_companies(training))


TRAINING_WINDOW_SQL = """
SELECT * FROM payment_history
WHERE is_current AND created_at > TIMESTAMP '2026-08-01 00:00:00' AND payment_at IS NOT NULL
"""

TRAINING_PAYMENTS_SQL = f"SELECT * FROM {q.training()}"

PAYMENT_GAPS_SQL = f"SELECT * FROM {q.gaps()}"

AVERAGE_AMOUNT_SQL = f"SELECT company_id, sum(amount)::DOUBLE / count(*) AS average_amount FROM {q.training()} GROUP BY 1"

AVERAGE_FREQUENCY_SQL = f"""
SELECT company_id, coalesce(avg(days_since_last_payment)::DOUBLE, 0.0) AS average_frequency FROM {q.gaps()} GROUP BY 1
"""

INTERACTION_COUNTS_SQL = f"SELECT * FROM {q.interactions()}"

CO_OCCURRENCE_SQL = f"SELECT * FROM {q.co_occurrence()}"

COMPANY_ATTRIBUTES_SQL = f"SELECT company_id, category_id, is_top_biller FROM {q.features()}"

CO_OCCURRENCE_VECTORS_SQL = f"SELECT * FROM {q.vectors()}"

COMPANY_FEATURES_SQL = f"SELECT * FROM {q.features()}"

COMPANY_EMBEDDINGS_SQL = f"SELECT company_id, embedding, vector_dimension FROM {q.index()}"

VECTOR_INDEX_SQL = f"SELECT * FROM {q.index()}"

COMPANY_PAYMENT_SUMMARY_SQL = f"""
SELECT company_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
  sum(amount)::DOUBLE / count(*) AS average_amount, count(DISTINCT external_client_id) AS clients,
  min(payment_at) AS first_payment_at, max(payment_at) AS last_payment_at
FROM {q.training()} GROUP BY 1
"""

TOP_CO_PAID_COMPANIES_SQL = f"""
SELECT company_id, rank::INTEGER AS rank, other_company_id, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY weight DESC, other_company_id) AS rank
  FROM {q.co_occurrence()}) WHERE rank <= 10
"""
