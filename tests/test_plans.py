"""Physical plans: cleaning stays on the JVM, scoring needs no shuffle, filters reach the scan, no single-task windows."""

from reviewlens.plans import feature_jobs, label_jobs, model_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python(spark, sf001):
    assert "EvalPython" not in plan_of(label_jobs.preprocess_reviews(spark, sf001))


def test_scoring_and_weighting_have_no_shuffle(spark, sf001):
    for df in (model_jobs.predict(spark, sf001), model_jobs.score_reviews(spark, sf001), feature_jobs.tfidf_fit_transform(spark, sf001)):
        assert "Exchange hashpartitioning" not in plan_of(df)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(label_jobs.select_text_label(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "loaded_at" not in scan and "product_code" not in scan


def test_no_unpartitioned_window_over_rows(spark, sf001):
    for df in (label_jobs.stratified_split(spark, sf001), model_jobs.predict(spark, sf001)):
        for line in plan_of(df).splitlines():
            if "Window [" in line:
                assert "SinglePartition" not in line
