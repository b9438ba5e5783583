"""Metadata, audit, history and monitoring jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tidemark.plans import account_sql, accounts, lake_jobs, lake_sql, report_sql, reports

from tests.oracle import assert_same, duck

CASES = [
    (lake_jobs.latest_dfm_per_table, lake_sql.LATEST_METADATA_FILES_SQL),
    (lake_jobs.flatten_dfm_columns, lake_sql.FLAT_METADATA_COLUMNS_SQL),
    (lake_jobs.source_schema_history, lake_sql.SCHEMA_HISTORY_SQL),
    (lake_jobs.current_column_metadata, lake_sql.CURRENT_METADATA_COLUMNS_SQL),
    (lake_jobs.align_column_ordinals, lake_sql.ALIGNED_COLUMNS_SQL),
    (lake_jobs.key_bit_positions, lake_sql.KEY_POSITIONS_SQL),
    (lake_jobs.mask_width, lake_sql.MASK_WIDTHS_SQL),
    (lake_jobs.key_bit_positions_batch_relative, lake_sql.BATCH_RELATIVE_KEY_BITS_SQL),
    (lake_jobs.validate_refresh_params, lake_sql.VALIDATED_REFRESH_PARAMS_SQL),
    (lake_jobs.metadata_coverage_report, lake_sql.METADATA_COVERAGE_SQL),
    (lake_jobs.normalize_column_names, lake_sql.NORMALIZED_COLUMN_NAMES_SQL),
    (lake_jobs.detect_dropped_columns, lake_sql.DROPPED_COLUMNS_SQL),
    (reports.effective_time_of_changes, report_sql.EFFECTIVE_TIMES_SQL),
    (reports.decode_change_masks, report_sql.DECODED_MASKS_SQL),
    (reports.validate_change_log, report_sql.QUARANTINED_CHANGES_SQL),
    (reports.duplicate_change_rows, report_sql.DUPLICATED_CHANGES_SQL),
    (reports.unpaired_before_images, report_sql.UNPAIRED_HALVES_SQL),
    (reports.stale_changes_ignored, report_sql.STALE_CHANGES_SQL),
    (reports.stranded_keys_audit, report_sql.STRANDED_KEYS_SQL),
    (reports.mask_layout_disagreements, report_sql.LAYOUT_DISAGREEMENTS_SQL),
    (reports.unapplied_changes_before_watermark, report_sql.UNAPPLIED_CHANGES_SQL),
    (reports.orphan_account_holders, report_sql.ORPHAN_HOLDERS_SQL),
    (reports.accounts_with_holder, report_sql.ACCOUNTS_WITH_HOLDER_SQL),
    (reports.point_in_time_accounts, report_sql.POINT_IN_TIME_SQL),
    (reports.account_history_intervals, report_sql.HISTORY_INTERVALS_SQL),
    (reports.key_change_chains, report_sql.KEY_CHAINS_SQL),
    (reports.change_volume_by_day, report_sql.DAILY_VOLUME_SQL),
    (reports.top_changed_keys, report_sql.TOP_CHANGED_KEYS_SQL),
    (reports.column_change_frequency, report_sql.COLUMN_CHANGE_COUNTS_SQL),
    (reports.reconcile_target_with_log, report_sql.RECONCILED_KEYS_SQL),
    (reports.changed_rows_feed, report_sql.CHANGED_KEYS_SQL),
    (reports.daily_balances_by_product, report_sql.DAILY_BALANCES_SQL),
    (reports.account_changes_with_holder, report_sql.ACCOUNT_CHANGES_WITH_HOLDER_SQL),
    (reports.account_field_changes, report_sql.FIELD_CHANGES_SQL),
    (reports.repoint_renumbered_holders, report_sql.CURRENT_HOLDER_NUMBERS_SQL),
    (accounts.refresh_run_summary, report_sql.REFRESH_SUMMARY_SQL),
    (accounts.refresh_accounts_seq_tiebreak, account_sql.REFRESHED_ACCOUNTS_SEQ_TIEBREAK_SQL),
    (accounts.refresh_accounts_lookback_watermark, account_sql.REFRESHED_ACCOUNTS_LOOKBACK_SQL),
    (accounts.refresh_accounts_batch_relative, account_sql.REFRESHED_ACCOUNTS_BATCH_RELATIVE_SQL),
    (accounts.detect_key_changes_batch_relative, account_sql.KEY_CHANGES_BATCH_RELATIVE_SQL),
]


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, con, job, sql):
    assert_same(job(spark, sf01), con, sql)
