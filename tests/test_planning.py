"""Site KPIs, the hourly forecast, the one-day report and repaired days."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from pickkpi.config import ReportConfig, Scope
from pickkpi.operators import kpis
from pickkpi.plans import daily_run
from pickkpi.plans import queries as q
from pickkpi.plans.snapshot import Snapshot


def test_site_kpis_equal_a_report_of_that_site_alone(spark, small_dir):
    rows = q.site_kpis_daily(spark, small_dir).toPandas()
    assert not rows.duplicated(["company", "corp_group", "site", "pick_date"]).any()
    for site in ("GSL", "EXT"):
        config = ReportConfig(scope=Scope(site=site))
        want = kpis.daily_kpis(Snapshot(spark, small_dir, config).enriched(), None, config).drop("area").toPandas()
        got = rows[(rows.company == "002") & (rows.corp_group == "999") & (rows.site == site)]
        got, want = (df[want.columns].sort_values("pick_date", ignore_index=True) for df in (got, want))
        assert len(want)
        pd.testing.assert_frame_equal(got, want)
    one = q.site_kpis_daily(spark, small_dir, [("002", "999", "EXT")]).toPandas()
    assert len(one) == len(got)


def test_forecast_beats_the_same_hour_four_weeks_earlier(spark, small_dir):
    first = dt.date(2026, 3, 4)
    rows = q.workload_forecast(spark, small_dir, first).toPandas()
    assert len(rows) == 672 and rows.predicted_lines.ge(0).all()
    earlier = q.workload_forecast(spark, small_dir, first - dt.timedelta(28)).toPandas()
    earlier["pick_date"] = earlier.pick_date.map(lambda d: d + dt.timedelta(28))
    both = rows.merge(earlier, on=["pick_date", "pick_hour"], suffixes=("", "_before"))
    assert len(both) == 672 and both.actual_lines.sum() > 0
    error = lambda guess: ((both[guess] - both.actual_lines) ** 2).sum()
    assert error("predicted_lines") < error("actual_lines_before")


def test_one_day_report_again_gives_the_same_rows(spark, small_dir, tmp_path):
    day, root = dt.date(2025, 1, 15), str(tmp_path / "run")
    runs = [daily_run.single_day_report(spark, small_dir, day, root).toPandas() for _ in range(2)]
    first, again = (r.sort_values(["section", "metric"], ignore_index=True) for r in runs)
    assert len(first) == 263 and not first.duplicated(["section", "metric"]).any()
    pd.testing.assert_frame_equal(first, again)
    summary = {r.metric: r.value for r in q.daily_summary(spark, small_dir, [day]).collect()}
    reported = first[first.section == "summary"].set_index("metric").value
    assert all(reported[m] == v or v is None for m, v in summary.items())
    closed = daily_run.single_day_report(spark, small_dir, dt.date(2030, 1, 1), str(tmp_path / "closed"))
    assert closed.count() == 263 and closed.where("value = 0").select("metric").collect() == [("line_count",)]


def test_repaired_days_stay_repaired(spark, small_dir, tmp_path):
    root = str(tmp_path / "repairs")
    first = daily_run.hourly_matrix_rerun(spark, small_dir, root).collect()
    again = daily_run.hourly_matrix_rerun(spark, small_dir, root).collect()
    # The same stamp shows that nothing was computed again.
    assert first and sorted(map(str, first)) == sorted(map(str, again))


def test_hourly_values_do_not_depend_on_the_order_of_lines(spark, small_dir):
    lines = Snapshot(spark, small_dir).enriched()
    a = kpis.hourly_matrix(lines.repartition(3, "stop_id"))
    b = kpis.hourly_matrix(lines.repartition(7, F.xxhash64("article_id", "rack")))
    assert a.exceptAll(b).count() == 0
