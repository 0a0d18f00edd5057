"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from compare import assert_same_rows, duckdb_tables
from riskbook.plans import abt, analysis, credit_history, feature_store, modelling, preparation

CASES = {
    "table_shape": (analysis.table_shape, analysis.TABLE_SHAPE_SQL),
    "type_narrowing": (analysis.type_narrowing, analysis.TYPE_NARROWING_SQL),
    "category_domain": (analysis.category_domain, analysis.CATEGORY_DOMAIN_SQL),
    "event_rate_by_vintage": (analysis.event_rate_by_vintage, analysis.EVENT_RATE_BY_VINTAGE_SQL),
    "event_rate_by_vintage_category": (analysis.event_rate_by_vintage_category, analysis.EVENT_RATE_BY_VINTAGE_CATEGORY_SQL),
    "category_volume_share": (analysis.category_volume_share, analysis.CATEGORY_VOLUME_SHARE_SQL),
    "category_combination_counts": (analysis.category_combination_counts, analysis.CATEGORY_COMBINATION_COUNTS_SQL),
    "categorical_frequencies": (analysis.categorical_frequencies, analysis.CATEGORICAL_FREQUENCIES_SQL),
    "category_target_shares": (analysis.category_target_shares, analysis.CATEGORY_TARGET_SHARES_SQL),
    "event_rate_by_value": (analysis.event_rate_by_value, analysis.EVENT_RATE_BY_VALUE_SQL),
    "confusion_metrics": (analysis.confusion_metrics, analysis.CONFUSION_METRICS_SQL),
    "roc_auc_gini": (analysis.roc_auc_gini, analysis.ROC_AUC_GINI_SQL),
    "ks_statistic": (analysis.ks_statistic, analysis.KS_STATISTIC_SQL),
    "roc_curve_points": (analysis.roc_curve_points, analysis.ROC_CURVE_POINTS_SQL),
    "precision_recall_curve": (analysis.precision_recall_curve, analysis.PRECISION_RECALL_CURVE_SQL),
    "calibration_table": (analysis.calibration_table, analysis.CALIBRATION_TABLE_SQL),
    "ks_gini_by_vintage": (analysis.ks_gini_by_vintage, analysis.KS_GINI_BY_VINTAGE_SQL),
    "regression_metrics": (analysis.regression_metrics, analysis.REGRESSION_METRICS_SQL),
    "gains_table": (analysis.gains_table, analysis.GAINS_TABLE_SQL),
    "iv_by_label": (analysis.iv_by_label, analysis.IV_BY_LABEL_SQL),
    "quantile_binning": (analysis.quantile_binning, analysis.QUANTILE_BINNING_SQL),
    "equal_width_binning": (analysis.equal_width_binning, analysis.EQUAL_WIDTH_BINNING_SQL),
    "woe_iv_per_feature": (analysis.woe_iv_per_feature, analysis.WOE_IV_PER_FEATURE_SQL),
    "iv_ranking": (analysis.iv_ranking, analysis.IV_RANKING_SQL),
    "numeric_box_stats": (analysis.numeric_box_stats, analysis.NUMERIC_BOX_STATS_SQL),
    "pos_cash_book": (feature_store.pos_cash_book, feature_store.POS_CASH_BOOK_SQL),
    "credit_card_book": (feature_store.credit_card_book, feature_store.CREDIT_CARD_BOOK_SQL),
    "installments_book": (feature_store.installments_book, feature_store.INSTALLMENTS_BOOK_SQL),
    "bureau_balance_book": (feature_store.bureau_balance_book, feature_store.BUREAU_BALANCE_BOOK_SQL),
    "bureau_book": (feature_store.bureau_book, feature_store.BUREAU_BOOK_SQL),
    "null_rate_filter": (preparation.null_rate_filter, preparation.NULL_RATE_FILTER_SQL),
    "variance_filter": (preparation.variance_filter, preparation.VARIANCE_FILTER_SQL),
    "mean_imputation": (preparation.mean_imputation, preparation.MEAN_IMPUTATION_SQL),
    "median_imputation": (preparation.median_imputation, preparation.MEDIAN_IMPUTATION_SQL),
    "standard_scaling": (preparation.standard_scaling, preparation.STANDARD_SCALING_SQL),
    "target_encoding_smoothed": (preparation.target_encoding_smoothed, preparation.TARGET_ENCODING_SMOOTHED_SQL),
    "history_audit": (credit_history.history_audit, credit_history.HISTORY_AUDIT_SQL),
    "payment_behaviour_book": (credit_history.payment_behaviour_book, credit_history.PAYMENT_BEHAVIOUR_BOOK_SQL),
    "arrears_roll_rates": (credit_history.arrears_roll_rates, credit_history.ARREARS_ROLL_RATES_SQL),
    "loan_vintage_curves": (credit_history.loan_vintage_curves, credit_history.LOAN_VINTAGE_CURVES_SQL),
    "logit_scoring": (modelling.logit_scoring, modelling.LOGIT_SCORING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf01, name):
    job, sql = CASES[name]
    got = job(spark, sf01).toPandas()
    want = duckdb_tables(sf01).sql(sql).df()
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-7)


WIDE = {
    "previous_application_book": (feature_store.previous_application_book, feature_store.PREVIOUS_APPLICATION_BOOK_SQL),
    "application_abt_train": (abt.application_abt_train, abt.APPLICATION_ABT_TRAIN_SQL),
    "application_abt_test": (abt.application_abt_test, abt.APPLICATION_ABT_TEST_SQL),
}


@pytest.mark.parametrize("name", WIDE)
def test_tables_of_hundreds_of_features_match_reference_sql(spark, sf001, name):
    job, sql = WIDE[name]
    assert_same_rows(job(spark, sf001).toPandas(), duckdb_tables(sf001).sql(sql).df(), rel=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("table, job, sql", [
    ("pos_cash_balance", feature_store.pos_cash_status_book, feature_store.pos_cash_status_book_sql),
    ("credit_card_balance", feature_store.credit_card_status_book, feature_store.credit_card_status_book_sql)])
def test_books_per_status_match_reference_sql(spark, sf001, table, job, sql):
    tables = duckdb_tables(sf001)
    statuses = sorted(r[0] for r in tables.sql(f"SELECT DISTINCT {feature_store.STATUS_SQL} FROM {table}").fetchall() if r[0])
    assert len(statuses) > 1
    assert_same_rows(job(spark, sf001).toPandas(), tables.sql(sql(statuses)).df(), rel=1e-9, abs_tol=1e-7)
