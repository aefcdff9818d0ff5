"""Figures for placing articles and staff: pick frequency classes and an hourly forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def article_abc(lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Every article's lines, picks, litres, main zone and class by how often it is picked.

    ``share_before`` is the share of all lines that belong to articles picked
    more often. It is summed over the distinct line counts, of which there
    are at most about the square root of twice the lines, so the ordered sum
    stays small while the articles stay spread out. Lines of a hot article
    are counted per zone before they meet.
    """
    per_zone = lines.where(F.col("article_id") != "").groupBy("article_id", "storage_zone").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("picks").alias("_picks"), F.sum("volume_l").alias("_volume"))
    articles = per_zone.groupBy("article_id").agg(
        F.sum("_lines").alias("line_count"),
        F.coalesce(F.sum("_picks"), F.lit(0.0)).alias("total_picks"),
        F.coalesce(F.sum("_volume"), F.lit(0.0)).alias("total_volume_l"),
        F.min(F.struct((-F.col("_lines")).alias("n"), "storage_zone"))["storage_zone"].alias("main_zone"),
    )
    levels = articles.groupBy("line_count").agg(F.sum("line_count").alias("_lines"))
    to_here = Window.orderBy(F.desc("line_count")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy(F.desc("line_count")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.sum("_lines").over(to_here) - F.col("_lines")
    shares = levels.select("line_count", (before / F.sum("_lines").over(whole)).alias("share_before"))
    share = F.col("share_before")
    return articles.join(shares, "line_count").select(
        "article_id", "line_count", "total_picks", "total_volume_l", "main_zone", "share_before",
        F.when(share < a_share, "A").when(share < b_share, "B").otherwise("C").alias("abc_class"),
    )


def workload_forecast(lines: DataFrame, first_day: dt.date, days: int = 28, weeks: int = 8) -> DataFrame:
    """Actual and predicted lines of every hour of ``days`` days from ``first_day``.

    The forecast of an hour is its mean on the same weekday over the last
    ``weeks`` weeks before ``first_day``, days without lines included. Where
    the log begins later, only the weeks it covers count. Lines from
    ``first_day`` on never enter a forecast.
    """
    start, past = F.lit(first_day), first_day - dt.timedelta(weeks=weeks)
    counts = lines.where(F.col("pick_hour").isNotNull()).where(
        F.col("pick_date").between(F.lit(past), F.date_add(start, days - 1))).groupBy("pick_date", "pick_hour").count()
    # At most 24 rows a day of the span; computed once for both sides.
    counts = counts.checkpoint(eager=True)
    history = counts.where(F.col("pick_date") < start)
    covered = history.agg(F.ceil(F.datediff(start, F.min("pick_date")) / 7).alias("_weeks"))
    usual = history.groupBy(F.dayofweek("pick_date").alias("_weekday"), "pick_hour").agg(F.sum("count").alias("_lines"))
    usual = usual.join(F.broadcast(covered)).select("_weekday", "pick_hour", (F.col("_lines") / F.col("_weeks")).alias("_usual"))
    calendar = lines.sparkSession.range(days * 24).select(
        F.date_add(start, F.floor(F.col("id") / 24).cast("int")).alias("pick_date"), (F.col("id") % 24).cast("int").alias("pick_hour"))
    calendar = calendar.withColumn("_weekday", F.dayofweek("pick_date"))
    return calendar.join(counts, ["pick_date", "pick_hour"], "left").join(usual, ["_weekday", "pick_hour"], "left").select(
        "pick_date", "pick_hour",
        F.coalesce("count", F.lit(0)).cast("long").alias("actual_lines"),
        F.coalesce("_usual", F.lit(0.0)).alias("predicted_lines"),
    )
