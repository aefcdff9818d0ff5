"""What stands out in the KPIs: unusual days, and the causes of a change from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickkpi import schemas
from pickkpi.config import DEFAULT_CONFIG, ReportConfig
from pickkpi.functions.measures import exact_sum, safe_ratio

#: Values closer than this are equal.
TOLERANCE = 1e-9
CAUSE_DIMENSIONS = ("storage_zone", "route_category", "article_id")


def _median(values: Column, n: int) -> Column:
    ordered = F.array_sort(values)
    return (F.get(ordered, (n - 1) // 2) + F.get(ordered, n // 2)) / 2


def unusual_days(daily: DataFrame, weeks: int = 8, limit: float = 5.0) -> DataFrame:
    """Daily KPI values far from the last ``weeks`` values of the same weekday.

    ``daily`` has a row per day with the daily KPIs. ``usual`` is the median of
    the earlier values and ``spread`` the median of their distances from it; a
    value more than ``limit`` spreads away is unusual. Days without a value
    are passed over, and values with fewer predecessors aren't judged. Only
    earlier days count, so a day's verdict never changes later.
    """
    values = daily.where(F.col("pick_date").isNotNull()).select(
        "pick_date", *(F.col(k).cast("double") for k in schemas.DAILY_KPIS)
    ).unpivot("pick_date", list(schemas.DAILY_KPIS), "metric", "value").where(F.col("value").isNotNull())
    before = Window.partitionBy("metric", F.dayofweek("pick_date")).orderBy("pick_date").rowsBetween(-weeks, -1)
    judged = values.withColumn("earlier", F.collect_list("value").over(before)).where(F.size("earlier") == weeks)
    judged = judged.withColumn("usual", _median(F.col("earlier"), weeks))
    distances = F.transform("earlier", lambda x: F.abs(x - F.col("usual")))
    judged = judged.withColumn("spread", _median(distances, weeks))
    far = F.abs(F.col("value") - F.col("usual")) > limit * F.col("spread") + TOLERANCE
    return judged.where(far).select("pick_date", "metric", "value", "usual", "spread")


def kpi_change_causes(lines: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """How every zone, route category and article moved a monthly KPI against the month before.

    ``mix_effect`` is what a member's larger or smaller share of the lines did,
    ``rate_effect`` what its own mean did. In each month, metric and dimension
    all effects add up to the change of the metric. Lines without a value
    don't count for its metric; a missing member is ''. Months whose month
    before has no counting lines are left out.

    The log is aggregated once, to a row per month and member, and that
    small table is checkpointed.
    """
    metrics = {
        "volume_per_line": F.col("volume_l"),
        "picks_per_line": F.col("picks"),
        "unpacked_share": F.when(F.col("unpacked") == config.flag_yes, 1.0).when(F.col("unpacked") == config.flag_no, 0.0),
    }
    valued = lines.where(F.col("pick_date").isNotNull()).select(
        F.trunc("pick_date", "month").alias("month"),
        *(F.coalesce(d, F.lit("")).alias(d) for d in CAUSE_DIMENSIONS),
        *(value.cast("double").alias(name) for name, value in metrics.items()),
    )
    sums = [a for m in metrics for a in (F.count(m).alias(f"{m}_n"), exact_sum(m).alias(f"{m}_total"))]
    grouped = valued.groupingSets([["month", d] for d in CAUSE_DIMENSIONS], "month", *CAUSE_DIMENSIONS).agg(*sums)
    dimension = F.coalesce(*(F.when(F.col(d).isNotNull(), d) for d in CAUSE_DIMENSIONS))
    entries = F.array(*(
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_n").alias("n"), F.col(f"{m}_total").alias("total")) for m in metrics
    ))
    members = grouped.select("month", dimension.alias("dimension"), F.coalesce(*CAUSE_DIMENSIONS).alias("member"), F.inline(entries))

    # Every figure counts for its own month and, as the earlier one, for the next.
    group = ["month", "metric", "dimension"]
    twice = members.where("n > 0").withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
    twice = twice.withColumn("month", F.add_months("month", F.col("later")))
    both = twice.groupBy(*group, "member").agg(*(
        F.coalesce(F.max(F.when(F.col("later") == later, F.col(c))), F.lit(0)).alias(f"{c}_{when}")
        for later, when in ((0, "now"), (1, "before")) for c in ("n", "total")
    )).checkpoint(eager=True)
    whole = both.groupBy(*group).agg(
        F.sum("n_now").alias("all_now"), F.sum("n_before").alias("all_before"), exact_sum("total_before").alias("sum_before")
    ).where("all_now > 0 AND all_before > 0")

    share_now, share_before = F.col("n_now") / F.col("all_now"), F.col("n_before") / F.col("all_before")
    mean_of_all = F.col("sum_before") / F.col("all_before")
    mean_before = F.coalesce(safe_ratio("total_before", "n_before"), mean_of_all)
    mean_now = F.coalesce(safe_ratio("total_now", "n_now"), mean_before)
    return both.join(whole, group).select(
        "month", "metric", "dimension", "member",
        ((share_now - share_before) * (mean_before - mean_of_all)).alias("mix_effect"),
        (share_now * (mean_now - mean_before)).alias("rate_effect"),
    )
