"""Feed jobs compared row for row with SQL stating their expected results, on a scale
folder and on the small folder with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from shelfline.plans import feed_jobs, feed_sql
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (feed_jobs.current_valid_listing, feed_sql.CURRENT_VALID_LISTING_SQL),
    (feed_jobs.quarantine_with_reason, feed_sql.QUARANTINE_WITH_REASON_SQL),
    (feed_jobs.annotate_errors, feed_sql.ANNOTATE_ERRORS_SQL),
    (feed_jobs.rule_allowed_channel, feed_sql.RULE_ALLOWED_CHANNEL_SQL),
    (feed_jobs.rule_nonzero_price, feed_sql.RULE_NONZERO_PRICE_SQL),
    (feed_jobs.rule_fixed_digit_id, feed_sql.RULE_FIXED_DIGIT_ID_SQL),
    (feed_jobs.rule_decimal_fit_id, feed_sql.RULE_DECIMAL_FIT_ID_SQL),
    (feed_jobs.sql_view_filter, feed_sql.SQL_VIEW_FILTER_SQL),
    (feed_jobs.union_id_rejects, feed_sql.UNION_ID_REJECTS_SQL),
    (feed_jobs.dedup_by_key, feed_sql.DEDUP_BY_KEY_SQL),
    (feed_jobs.latest_per_key, feed_sql.LATEST_PER_KEY_SQL),
    (feed_jobs.flag_to_boolean, feed_sql.FLAG_TO_BOOLEAN_SQL),
    (feed_jobs.flag_to_label, feed_sql.FLAG_TO_LABEL_SQL),
    (feed_jobs.truncate_quantity_to_int, feed_sql.TRUNCATE_QUANTITY_TO_INT_SQL),
    (feed_jobs.date_prefix, feed_sql.DATE_PREFIX_SQL),
    (feed_jobs.channel_indicators, feed_sql.CHANNEL_INDICATORS_SQL),
    (feed_jobs.stage_row_counts, feed_sql.STAGE_ROW_COUNTS_SQL),
    (feed_jobs.top_reject_values, feed_sql.TOP_REJECT_VALUES_SQL),
    (feed_jobs.duplicate_key_report, feed_sql.DUPLICATE_KEY_REPORT_SQL),
    (feed_jobs.top_products_by_rows, feed_sql.TOP_PRODUCTS_BY_ROWS_SQL),
    (feed_jobs.channel_inventory_summary, feed_sql.CHANNEL_INVENTORY_SUMMARY_SQL),
    (feed_jobs.cast_columns_typed, feed_sql.CAST_COLUMNS_TYPED_SQL),
    (feed_jobs.conflicting_channel_keys, feed_sql.CONFLICTING_CHANNEL_KEYS_SQL),
    (feed_jobs.price_changes_by_key, feed_sql.PRICE_CHANGES_BY_KEY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder))

