"""Every query against its reference SQL, on the smallest snapshot and on the odd rows."""

import os

import pytest

from pickkpi.plans import daily_run, queries as q
from pickkpi.plans import reference_sql as sql
from tests.frames import compare, duck_connection

ROUNDED = {**{k: 2 for k in ("volume_per_line", "picks_per_line", "lines_per_pick_list", "lines_per_stop")},
           **{k: 4 for k in ("utilisation", "unpacked_share", "key_account_share", "shuttle_share", "straggler_share")}}

APPROX = {
    "approx_daily_summary": (q.approx_daily_summary, sql.DAILY_SUMMARY_SQL, {"value": 0.03}),
    "approx_totals_by_hour": (q.approx_totals_by_hour, sql.TOTALS_BY_HOUR_SQL,
                              {"container_count": 0.03, "order_count": 0.03}),
}


def check(spark, tables_dir, job, statement, loose=None):
    got = job(spark, tables_dir).toPandas()
    want = duck_connection(tables_dir).execute(statement).df()
    problems = compare(got, want, loose=loose, rounded=ROUNDED)
    assert not problems, "\n".join(problems[:6])


@pytest.mark.parametrize("name", sorted(APPROX))
def test_approximate_counts_within_three_percent(spark, small_dir, name):
    job, statement, loose = APPROX[name]
    check(spark, small_dir, job, statement, loose)


def test_backfill_over_the_same_hourly_rows(spark, small_dir, scratch_dir):
    import datetime as dt
    from pickkpi.operators import kpis
    from pickkpi.plans.snapshot import Snapshot
    snap = Snapshot(spark, small_dir)
    hourly = kpis.hourly_matrix(snap.enriched()).toPandas()
    con = duck_connection(small_dir)
    con.register("given_hourly", hourly)
    want = con.execute(sql.backfill_sql("given_hourly")).df()
    got = daily_run.history_backfill(spark, small_dir, root=scratch_dir, written_at=dt.datetime(2026, 1, 1)).toPandas()
    problems = compare(got, want)
    assert not problems, "\n".join(problems[:6])
