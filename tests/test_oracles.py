"""Each plan with DuckDB SQL returns the same rows as DuckDB on the same tables."""

import pytest

from billmesh.plans import feed, history, jobs, ledger, model, recommend
from tests.oracle import assert_same_rows

CASES = {
    "training_window": (model.training_window, model.TRAINING_WINDOW_SQL),
    "current_payments": (history.current_payments, history.CURRENT_PAYMENTS_SQL),
    "payments_as_of": (history.payments_as_of, history.PAYMENTS_AS_OF_SQL),
    "payment_change_log": (history.payment_change_log, history.PAYMENT_CHANGE_LOG_SQL),
    "status_transitions": (history.status_transitions, history.STATUS_TRANSITIONS_SQL),
    "history_integrity_check": (history.history_integrity_check, history.HISTORY_INTEGRITY_CHECK_SQL),
    "client_activity_summary": (history.client_activity_summary, history.CLIENT_ACTIVITY_SUMMARY_SQL),
    "client_payment_frequency": (history.client_payment_frequency, history.CLIENT_PAYMENT_FREQUENCY_SQL),
    "conform_payments": (feed.conform_payments, feed.CONFORM_PAYMENTS_SQL),
    "quarantine_bad_payments": (feed.quarantine_bad_payments, feed.QUARANTINE_BAD_PAYMENTS_SQL),
    "dedupe_payment_feed": (feed.dedupe_payment_feed, feed.DEDUPE_PAYMENT_FEED_SQL),
    "change_classification": (feed.change_classification, feed.CHANGE_CLASSIFICATION_SQL),
    "feed_key_conflicts": (feed.feed_key_conflicts, feed.FEED_KEY_CONFLICTS_SQL),
    "daily_update_counts": (feed.daily_update_counts, feed.DAILY_UPDATE_COUNTS_SQL),
    "late_corrections_report": (feed.late_corrections_report, feed.LATE_CORRECTIONS_REPORT_SQL),
    "unknown_company_payments": (feed.unknown_company_payments, feed.UNKNOWN_COMPANY_PAYMENTS_SQL),
    "incremental_payment_scan": (feed.incremental_payment_scan, feed.INCREMENTAL_PAYMENT_SCAN_SQL),
    "conform_companies": (feed.conform_companies, feed.CONFORM_COMPANIES_SQL),
    "duplicate_company_codes": (feed.duplicate_company_codes, feed.DUPLICATE_COMPANY_CODES_SQL),
    "land_payments_by_date": (feed.land_payments_by_date, feed.LAND_PAYMENTS_BY_DATE_SQL),
    "read_landed_dates": (feed.read_landed_dates, feed.READ_LANDED_DATES_SQL),
    "latest_load": (ledger.latest_load, ledger.LATEST_LOAD_SQL),
    "resume_window": (ledger.resume_window, ledger.RESUME_WINDOW_SQL),
    "prerequisite_gate": (ledger.prerequisite_gate, ledger.PREREQUISITE_GATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    plan, sql = CASES[name]
    assert_same_rows(plan(spark, sf001), sf001, sql)


MODEL_CASES = {
    "training_payments": (model.training_payments, model.TRAINING_PAYMENTS_SQL),
    "payment_gaps": (model.payment_gaps, model.PAYMENT_GAPS_SQL),
    "average_amount": (model.average_amount, model.AVERAGE_AMOUNT_SQL),
    "average_frequency": (model.average_frequency, model.AVERAGE_FREQUENCY_SQL),
    "interaction_counts": (model.interaction_counts, model.INTERACTION_COUNTS_SQL),
    "co_occurrence": (model.co_occurrence, model.CO_OCCURRENCE_SQL),
    "company_attributes": (model.company_attributes, model.COMPANY_ATTRIBUTES_SQL),
    "co_occurrence_vectors": (model.co_occurrence_vectors, model.CO_OCCURRENCE_VECTORS_SQL),
    "company_features": (model.company_features, model.COMPANY_FEATURES_SQL),
    "company_embeddings": (model.company_embeddings, model.COMPANY_EMBEDDINGS_SQL),
    "vector_index": (model.vector_index, model.VECTOR_INDEX_SQL),
    "company_payment_summary": (model.company_payment_summary, model.COMPANY_PAYMENT_SUMMARY_SQL),
    "top_co_paid_companies": (model.top_co_paid_companies, model.TOP_CO_PAID_COMPANIES_SQL),
    "paid_companies": (recommend.paid_companies, recommend.PAID_COMPANIES_SQL),
    "client_history": (recommend.client_history, recommend.CLIENT_HISTORY_SQL),
    "client_profiles": (recommend.client_profiles, recommend.CLIENT_PROFILES_SQL),
    "nearest_companies": (recommend.nearest_companies, recommend.NEAREST_COMPANIES_SQL),
    "recommend_new_companies": (recommend.recommend_new_companies, recommend.RECOMMEND_NEW_COMPANIES_SQL),
    "similar_companies": (recommend.similar_companies, recommend.SIMILAR_COMPANIES_SQL),
    "paid_plus_recommended": (recommend.paid_plus_recommended, recommend.PAID_PLUS_RECOMMENDED_SQL),
    "recommendation_coverage": (recommend.recommendation_coverage, recommend.RECOMMENDATION_COVERAGE_SQL),
    "latest_payments": (recommend.latest_payments, recommend.LATEST_PAYMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(MODEL_CASES))
def test_model_matches_duckdb(spark, sf001, name):
    plan, sql = MODEL_CASES[name]
    assert_same_rows(plan(spark, sf001), sf001, sql)


JOB_CASES = {
    "build_model": (jobs.build_model, jobs.BUILD_MODEL_SQL),
    "index_roundtrip": (jobs.index_roundtrip, jobs.BUILD_MODEL_SQL),
    "feature_document_roundtrip": (jobs.feature_document_roundtrip, jobs.BUILD_MODEL_SQL),
    "export_feature_document": (jobs.export_feature_document, jobs.EXPORT_FEATURE_DOCUMENT_SQL),
    "refresh_companies": (jobs.refresh_companies, jobs.REFRESH_COMPANIES_SQL),
    "ledger_upsert": (ledger.ledger_upsert, ledger.LEDGER_UPSERT_SQL),
}


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_duckdb(spark, sf001, name):
    plan, sql = JOB_CASES[name]
    assert_same_rows(plan(spark, sf001), sf001, sql)
