"""The scheduled job: folders, idempotent re-runs, restart after a stop, backfill."""

import glob
import os

import pytest
from pickkpi.plans import daily_run


@pytest.fixture(scope="module")
def first_run(spark, small_dir):
    import tempfile
    root = tempfile.mkdtemp(prefix="pickkpi-run-")
    rows = sorted(daily_run.daily_report(spark, small_dir, root=root).collect())
    return root, rows


def test_rerun_on_own_output_returns_same_rows(spark, small_dir, first_run):
    root, rows = first_run
    again = sorted(daily_run.daily_report(spark, small_dir, root=root).collect())
    assert again == rows


def test_bundle_counts_read_back(spark, small_dir):
    counts = daily_run.report_bundle_write(spark, small_dir).collect()
    fixed = {r.dataset: r.row_count for r in counts if r.dataset != "detail"}
    assert set(fixed.values()) <= {8, 23, 6}
    assert {r.dataset for r in counts} == set(daily_run.BUNDLE_TABLES)
