"""Account jobs against their reference SQL, run by DuckDB over the same lake."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import account_sql, accounts

from tests.oracle import assert_same, duck

CASES = [
    (accounts.refresh_accounts_ods, account_sql.REFRESHED_ACCOUNTS_SQL),
    (accounts.rerun_refresh_after_stop, account_sql.REFRESHED_ACCOUNTS_SQL),
    (accounts.bootstrap_accounts_ods, account_sql.BOOTSTRAPPED_ACCOUNTS_SQL),
    (accounts.live_accounts, account_sql.LIVE_ACCOUNTS_SQL),
    (accounts.compact_accounts_ods, account_sql.COMPACTED_ACCOUNTS_SQL),
    (accounts.high_watermark_accounts, account_sql.ACCOUNT_WATERMARK_SQL),
    (accounts.increment_since_watermark, account_sql.ACCOUNT_INCREMENT_SQL),
    (accounts.detect_key_changes, account_sql.KEY_CHANGES_SQL),
    (accounts.pair_before_images, account_sql.BEFORE_IMAGES_SQL),
    (accounts.purge_superseded_changes, account_sql.PURGED_INCREMENT_SQL),
    (accounts.latest_change_per_key, account_sql.LATEST_CHANGES_SQL),
    (accounts.earliest_before_image_per_key, account_sql.EARLIEST_BEFORE_IMAGES_SQL),
    (accounts.merge_delete_old_keys, account_sql.TARGET_AFTER_KEY_DELETES_SQL),
    (accounts.merge_update_newer, account_sql.TARGET_AFTER_UPDATES_SQL),
    (accounts.merge_insert_missing, account_sql.TARGET_AFTER_INSERTS_SQL),
    (accounts.profile_account_increment, account_sql.INCREMENT_PROFILE_SQL),
]


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, con, job, sql):
    assert_same(job(spark, sf01), con, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_odd_rows_match_reference_sql(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    if not os.path.exists(odd):
        pytest.skip("no lake with odd rows")
    # Rows there can tie on time, sequence, arrival and load yet differ in
    # payload; either may win, so compare what is fixed up to that choice.
    cols = ["branch_id", "account_no", "header__change_seq", "header__change_oper",
            "header__timestamp", "data_entrada_silver_utc"]
    assert_same(job(spark, odd), duck(odd), sql, cols)
