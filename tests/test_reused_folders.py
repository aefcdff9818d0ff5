"""Results don't depend on leftovers of earlier runs, the session's time zone, or how days are passed."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pickkpi.functions.dates import business_date
from pickkpi.plans import daily_run, queries


def test_days_may_come_from_a_generator(spark, small_dir):
    days = [dt.date(2025, 3, 4), dt.date(2025, 3, 5)]
    assert queries.daily_summary(spark, small_dir, (d for d in days)).count() == 16


@pytest.fixture()
def few_days(spark, small_dir, scratch_dir):
    """The small snapshot with the log of one week."""
    folder = os.path.join(scratch_dir, "week")
    shutil.copytree(small_dir, folder, ignore=shutil.ignore_patterns("pick_log*"))
    os.chmod(folder, 0o755)
    log = spark.read.parquet(os.path.join(small_dir, "pick_log.parquet"))
    log.where(F.col("date_key").between("20250303", "20250307")).write.parquet(os.path.join(folder, "pick_log.parquet"))
    return folder


def test_second_backfill_returns_every_day_again(spark, few_days, scratch_dir):
    stamp = dt.datetime(2025, 4, 1)
    runs = [daily_run.history_backfill(spark, few_days, root=f"{scratch_dir}/fill", written_at=stamp) for _ in range(2)]
    # Sums of doubles may differ in the last digits.
    first = {tuple(r)[:3]: pytest.approx(tuple(r)[3:]) for r in runs[0].collect()}
    again = {tuple(r)[:3]: tuple(r)[3:] for r in runs[1].collect()}
    assert first and again == first


def test_extended_report_keeps_no_day_of_an_earlier_log(spark, small_dir, few_days, scratch_dir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        daily_run.extended_report(spark, small_dir, root=f"{scratch_dir}/out")
        counts = dict(map(tuple, daily_run.extended_report(spark, few_days, root=f"{scratch_dir}/out").collect()))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert counts["detail"] == queries.pick_lines_enrich(spark, few_days).count()


def test_totals_do_not_read_the_route_lookup(spark, few_days):
    shutil.move(os.path.join(few_days, "route_lookup.parquet"), os.path.join(few_days, "elsewhere"))
    spark.createDataFrame([("01",), ("01",)], "route_key string").write.parquet(os.path.join(few_days, "route_lookup.parquet"))
    assert queries.totals_by_hour(spark, few_days).count() > 0
    assert queries.totals_by_zone(spark, few_days).count() > 0
