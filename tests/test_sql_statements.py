"""Every job that has a SQL statement of its result returns the same rows as DuckDB does."""

import pytest

from reviewlens import statements
from reviewlens.plans import (
    evaluation_jobs,
    feature_jobs,
    label_jobs,
    model_jobs,
    monitoring_jobs,
    scoring_jobs,
    text_jobs,
)
from tests.sqlcheck import compare

JOBS = {
    "select_text_label": label_jobs.select_text_label,
    "strip_html": text_jobs.strip_html,
    "letters_only": text_jobs.letters_only,
    "normalize_whitespace": text_jobs.normalize_whitespace,
    "clean_text": text_jobs.clean_text,
    "drop_neutral": label_jobs.drop_neutral,
    "binarize_sentiment": label_jobs.binarize_sentiment,
    "extract_features_labels": label_jobs.extract_features_labels,
    "raw_label_profile": label_jobs.raw_label_profile,
    "dataset_profile": label_jobs.dataset_profile,
    "cleaning_report": label_jobs.cleaning_report,
    "preprocess_reviews": label_jobs.preprocess_reviews,
    "empty_text_quarantine": label_jobs.empty_text_quarantine,
    "coefficient_stats": model_jobs.coefficient_stats,
    "top_coefficients": model_jobs.top_coefficients,
    "feature_names": feature_jobs.feature_names,
    "predict": model_jobs.predict,
    "predict_confidence": model_jobs.predict_confidence,
    "score_reviews": model_jobs.score_reviews,
    "confidence_band": model_jobs.confidence_band,
    "confusion_matrix": evaluation_jobs.confusion_matrix,
    "classification_metrics": evaluation_jobs.classification_metrics,
    "classification_report": evaluation_jobs.classification_report,
    "roc_auc": evaluation_jobs.roc_auc,
    "score_reviews_batch": scoring_jobs.score_reviews_batch,
    "confidence_band_counts": scoring_jobs.confidence_band_counts,
    "product_sentiment_summary": scoring_jobs.product_sentiment_summary,
    "tfidf_transform": feature_jobs.tfidf_transform,
    "vocabulary_drift": feature_jobs.vocabulary_drift,
    "late_submission_report": monitoring_jobs.late_submission_report,
    "reviewer_sentiment_profile": scoring_jobs.reviewer_sentiment_profile,
}

STATEMENTS = statements.statements()


def test_every_statement_has_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_statement(spark, sf001, name):
    compare(JOBS[name](spark, sf001), sf001, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, name):
    compare(JOBS[name](spark, odd_dir), odd_dir, STATEMENTS[name])
