"""Unusual days and causes of KPI changes, on small cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pickkpi import schemas
from pickkpi.operators.changes import kpi_change_causes, unusual_days
from pickkpi.plans import queries as q

MONDAY = dt.date(2025, 1, 6)


def daily(spark, values):
    """Mondays with these line counts and no other KPI."""
    others = ", ".join(f"{k} double" for k in schemas.DAILY_KPIS if k != "line_count")
    rows = [(MONDAY + dt.timedelta(7 * i), v, *[None] * (len(schemas.DAILY_KPIS) - 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"pick_date date, line_count long, {others}")


def test_a_value_is_judged_by_earlier_weeks_only(spark):
    usual = [10, 12, 14, 16, 18, 20, 22, 24]
    # The median is 17 and the median distance 4, so 37 is the last usual value; a day without one is passed over.
    assert unusual_days(daily(spark, [*usual, None, 37])).count() == 0
    row, = unusual_days(daily(spark, [*usual, None, 38])).collect()
    assert (row.metric, row.value, row.usual, row.spread) == ("line_count", 38.0, 17.0, 4.0)
    assert row.pick_date == MONDAY + dt.timedelta(63)
    assert unusual_days(daily(spark, [*usual[1:], 500])).count() == 0
    # Without any spread, every other value is unusual, and later days don't change that.
    assert [r.value for r in unusual_days(daily(spark, [5] * 8 + [5, 6, 5])).collect()] == [6.0]


def test_effects_of_mix_and_rate(spark):
    rows = [(dt.date(2025, 1, 3), "A", 1.0)] * 3 + [(dt.date(2025, 1, 9), "B", 5.0)]
    rows += [(dt.date(2025, 2, 3), "A", 2.0), (dt.date(2025, 2, 4), None, 6.0), (dt.date(2025, 2, 4), "B", None)]
    rows += [(dt.date(2025, 4, 1), "A", 9.0), (None, "A", 9.0)]
    lines = spark.createDataFrame(rows, "pick_date date, storage_zone string, volume_l double").withColumns({
        "picks": F.lit(None).cast("double"), "unpacked": F.lit(None).cast("string"),
        "route_category": F.lit("P"), "article_id": F.lit("1"),
    })
    got = {r.member: (r.mix_effect, r.rate_effect) for r in kpi_change_causes(lines).where("dimension = 'storage_zone'").collect()}
    # January's mean is 2, February's 4; March has no lines, so April isn't compared.
    assert got == {"A": (0.25, 0.5), "B": (-0.75, 0.0), "": (0.0, 2.0)}


def test_effects_add_up_to_the_change(spark, small_dir):
    sums = q.kpi_change_causes(spark, small_dir).groupBy("month", "metric", "dimension").agg(
        F.sum(F.col("mix_effect") + F.col("rate_effect")).alias("change"))
    changes = {}
    for r in sums.collect():
        changes.setdefault((r.month, r.metric), []).append(r.change)
    assert changes and all(len(c) == 3 and c == pytest.approx([c[0]] * 3, abs=1e-9) for c in changes.values())
