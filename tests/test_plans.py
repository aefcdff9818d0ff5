"""Plan shape: filters reach the scan, small sides broadcast, no Python in the plan."""

import contextlib
import io
import os

from pickkpi.plans import queries as q


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scope_filters_are_pushed_to_the_scan(spark, small_dir):
    plan = plan_text(q.filter_scope(spark, small_dir))
    for pushed in ("EqualTo(company,002)", "EqualTo(corp_group,999)", "EqualTo(site,GSL)", "EqualTo(status,OK)",
                   "IsNotNull(storage_zone)", "Not(StringStartsWith(storage_zone,V))"):
        assert pushed in plan


def test_report_day_filter_is_pushed_as_in_list(spark, small_dir):
    import datetime as dt
    plan = plan_text(q.pick_lines_extract(spark, small_dir, [dt.date(2025, 3, 4), dt.date(2025, 3, 5)]))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "In(date_key" in line]
    assert pushed and "20250304" in pushed[0] and "20250305" in pushed[0]


def test_only_needed_columns_are_read(spark, small_dir):
    plan = plan_text(q.totals_by_zone(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "pick_list_id" in line]
    assert schemas and all("pick_id" not in s and "logged_at" not in s for s in schemas)


def test_lookup_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in plan_text(q.join_route_lookup(spark, small_dir))


def test_hourly_matrix_is_one_aggregate_not_one_pass_per_hour(spark, small_dir):
    plan = plan_text(q.hourly_matrix(spark, small_dir))
    # One scan of the log: the day spine comes from the (day, hour) aggregate.
    locations = [line for line in plan.splitlines() if line.startswith("Location") and "pick_log.parquet" in line]
    assert len(locations) == 1


def test_route_metres_scan_the_log_once_and_pre_aggregate(spark, small_dir):
    plan = plan_text(q.route_metres_daily(spark, small_dir))
    locations = [line for line in plan.splitlines() if line.startswith("Location") and "pick_log.parquet" in line]
    assert len(locations) == 1
    # Both the per-route and the per-category aggregates have a partial, map-side phase.
    assert plan.count("partial_count") >= 2


def test_repartitioning_changes_nothing(spark, small_dir):
    from pickkpi.operators import kpis
    from pickkpi.plans.snapshot import Snapshot
    snap = Snapshot(spark, small_dir)
    lines = snap.enriched()
    a = sorted(kpis.daily_summary(lines).collect())
    b = sorted(kpis.daily_summary(lines.repartition(3)).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.pick_date == y.pick_date and x.metric == y.metric
        assert (x.value is None and y.value is None) or abs(x.value - y.value) <= 1e-9 * max(1.0, abs(x.value))


def test_one_day_equals_that_day_of_all_days(spark, small_dir):
    from pyspark.sql import functions as F
    from pickkpi.operators import kpis
    from pickkpi.plans.snapshot import Snapshot
    snap = Snapshot(spark, small_dir)
    day = snap.lines().agg(F.max("pick_date")).first()[0]
    single = sorted(kpis.hourly_matrix(snap.enriched([day]), [day]).collect())
    whole = sorted(kpis.hourly_matrix(snap.enriched()).where(F.col("pick_date") == day).collect())
    assert single == whole and len(single) == 23


def test_enrich_keeps_line_count(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert q.pick_lines_enrich(spark, odd).count() == q.pick_lines_extract(spark, odd).count()


def test_hot_article_is_split_when_the_master_is_shuffled(spark, data_root):
    """With a master too large to broadcast, adaptive execution splits the hot article's partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = q.pick_lines_extract(spark, os.path.join(data_root, "sf0.1"))
        df.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
