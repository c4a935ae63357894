"""Checks, reports and history jobs equal their reference SQL on the small
and the odd-rows data sets."""

import pytest
from reference_sql import assert_same, duck

from lakegate.jobs import quality, storage

JOBS = [(quality, n) for n in (
    "key_uniqueness_check", "not_null_check", "relationship_check", "orphan_rate_check",
    "row_count_check", "accepted_values_check", "accepted_range_check",
    "rows_conservation_check", "counts_reconcile", "payment_amount_mismatch", "orphan_rows",
    "duplicate_key_report", "hot_key_report", "orphan_rate_by_delivery",
    "volume_baseline_bounds", "late_transactions_report", "cast_failure_quarantine",
    "signup_date_quarantine", "card_orphan_rate_check")] + \
    [(storage, n) for n in ("load_history", "read_as_of", "restore_load", "version_compare",
                            "feed_export_jsonl", "incremental_silver_upsert",
                            "qc_drift")]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql_small(spark, small_root, module, name):
    df = getattr(module, name)(spark, small_root)
    assert_same(df, duck(small_root), getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql_odd_rows(spark, odd_root, module, name):
    df = getattr(module, name)(spark, odd_root)
    assert_same(df, duck(odd_root), getattr(module, name.upper() + "_SQL"))


def test_drift_is_in_date_order(spark, small_root):
    dates = [r.run_date for r in storage.qc_drift(spark, small_root).collect()]
    assert dates == sorted(dates)
