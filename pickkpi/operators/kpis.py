"""Daily and hourly picking KPIs and production totals.

Every KPI is a ratio of additive or distinct-count aggregates over a group of
pick lines, so one hash aggregate with partial (map-side) and final phases
computes all of them for any number of days. Distinct counts run through
Spark's distinct-aggregate rewrite, which also pre-aggregates per map task,
so a hot container or stop never gathers in one task. ``approx=True`` swaps
the distinct counts for mergeable HLL sketches (Apache DataSketches, built
into Spark) for fast scans of long spans: a sketch holds at most a few
kilobytes per group whatever the group's size, and is exact while a group's
distinct values are few.

Shares divide by the lines whose flag or category is known, not by all lines;
a mean or share over nothing is NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickkpi import schemas
from pickkpi.config import DEFAULT_CONFIG, ReportConfig
from pickkpi.functions.measures import exact_sum, round_half_even, safe_ratio

# Size of the distinct-count sketches: 2**15 buckets give a relative standard
# error of about 0.6%, so estimates stay well inside 3% of the exact count.
SKETCH_LG_K = 15

ReportDates = Iterable[dt.date] | DataFrame | None


def _distinct(c: Column, approx: bool) -> Column:
    if approx:
        # The sketch skips empty text, but '' is a container or order of its
        # own; a one-character prefix keeps values distinct and non-empty.
        tagged = F.concat(F.lit("#"), c.cast("string"))
        return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(tagged, SKETCH_LG_K))).cast("long")
    return F.count_distinct(c)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def kpi_inputs(config: ReportConfig = DEFAULT_CONFIG, approx: bool = False, hourly: bool = False) -> list[Column]:
    """The aggregates every KPI is a ratio of."""
    aggs = [
        F.count(F.lit(1)).alias("line_count"),
        F.count("volume_l").alias("_volume_lines"),
        exact_sum("volume_l").alias("_volume_sum"),
        F.count("picks").alias("_pick_lines"),
        exact_sum("picks").alias("_pick_sum"),
        _distinct(F.col("container_id"), approx).alias("_containers"),
        _distinct(F.col("stop_id"), approx).alias("_stops"),
        _distinct(F.when(F.col("volume_l").isNotNull(), F.col("container_id")), approx).alias("_volume_containers"),
        _count_if(F.col("unpacked") == config.flag_yes).alias("_unpacked_yes"),
        F.count("unpacked").alias("_unpacked_known"),
    ]
    if hourly:
        aggs += [
            _distinct(F.col("pick_list_id"), approx).alias("_pick_lists"),
            _count_if(F.col("route_category") == config.key_account_category).alias("_key_account"),
            _count_if(F.col("route_category") == config.shuttle_category).alias("_shuttle"),
            _count_if(F.col("route_category") == config.straggler_category).alias("_straggler"),
            F.count("route_category").alias("_categorised"),
        ]
    return aggs


def _kpi_columns(config: ReportConfig, hourly: bool) -> dict[str, Column]:
    volume_per_container = safe_ratio("_volume_sum", "_volume_containers")
    cols = {
        "line_count": F.col("line_count"),
        "volume_per_line": safe_ratio("_volume_sum", "_volume_lines"),
        "picks_per_line": safe_ratio("_pick_sum", "_pick_lines"),
        "lines_per_container": safe_ratio("line_count", "_containers"),
        "lines_per_pick_list": safe_ratio("line_count", "_pick_lists") if hourly else None,
        "lines_per_stop": safe_ratio("line_count", "_stops"),
        "volume_per_container": volume_per_container,
        "utilisation": safe_ratio(volume_per_container, F.lit(config.container_capacity_l)),
        "unpacked_share": safe_ratio("_unpacked_yes", "_unpacked_known"),
    }
    if hourly:
        cols["key_account_share"] = safe_ratio("_key_account", "_categorised")
        cols["shuttle_share"] = safe_ratio("_shuttle", "_categorised")
        cols["straggler_share"] = safe_ratio("_straggler", "_categorised")
    return {k: v for k, v in cols.items() if v is not None}


def report_date_frame(spark: SparkSession, report_dates: Iterable[dt.date]) -> DataFrame:
    """A one-column ``report_date`` frame from a list of dates."""
    rows = [(d,) for d in sorted(set(report_dates))]
    return spark.createDataFrame(rows, T.StructType([T.StructField("report_date", T.DateType())]))


def _dates_frame(lines: DataFrame, report_dates: ReportDates, by: tuple[str, ...] = ()) -> DataFrame | None:
    if report_dates is None:
        return None
    if isinstance(report_dates, DataFrame):
        return report_dates.select("report_date", *by).distinct()
    return report_date_frame(lines.sparkSession, report_dates)


def daily_kpis(lines: DataFrame, report_dates: ReportDates = None, config: ReportConfig = DEFAULT_CONFIG,
               approx: bool = False) -> DataFrame:
    """One wide row per report date with the eight daily KPIs.

    Default dates are the days that have lines; a requested day without lines
    gets ``line_count`` 0 and NULL for the rest.
    """
    agg = lines.groupBy("pick_date").agg(*kpi_inputs(config, approx))
    kpis = _kpi_columns(config, hourly=False)
    dates = _dates_frame(lines, report_dates)
    if dates is not None:
        agg = dates.join(agg.withColumnRenamed("pick_date", "report_date"), "report_date", "left").withColumnRenamed(
            "report_date", "pick_date")
        kpis["line_count"] = F.coalesce(F.col("line_count"), F.lit(0))
    return agg.select(
        "pick_date",
        F.lit(config.area).alias("area"),
        *[kpis[k].cast("long" if k == "line_count" else "double").alias(k) for k in schemas.DAILY_KPIS],
    )


def site_kpis_daily(lines: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row of the eight daily KPIs per company, group, site and pick date."""
    keys = ["company", "corp_group", "site", "pick_date"]
    kpis = _kpi_columns(config, hourly=False)
    return lines.groupBy(*keys).agg(*kpi_inputs(config)).select(
        *keys, *[kpis[k].cast("long" if k == "line_count" else "double").alias(k) for k in schemas.DAILY_KPIS])


def unpivot_daily(wide: DataFrame) -> DataFrame:
    """Eight ``(ordinal, metric, value)`` rows per day in report order; NULL values stay."""
    args = ", ".join(f"{i}, '{k}', CAST({k} AS DOUBLE)" for i, k in enumerate(schemas.DAILY_KPIS, start=1))
    return wide.selectExpr("pick_date", "area", f"stack({len(schemas.DAILY_KPIS)}, {args}) AS (ordinal, metric, value)")


def daily_summary(lines: DataFrame, report_dates: ReportDates = None, config: ReportConfig = DEFAULT_CONFIG,
                  approx: bool = False) -> DataFrame:
    """The eight daily KPIs of each report day, unrounded, in long form."""
    return unpivot_daily(daily_kpis(lines, report_dates, config, approx))


def _hourly_aggregate(lines: DataFrame, config: ReportConfig, approx: bool, by: tuple[str, ...] = ()) -> DataFrame:
    """The KPI inputs per (day, hour) over every hour, 23 and NULL included."""
    return lines.groupBy("pick_date", *by, "pick_hour").agg(*kpi_inputs(config, approx, hourly=True))


def hourly_matrix(lines: DataFrame, report_dates: ReportDates = None, config: ReportConfig = DEFAULT_CONFIG,
                  approx: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Rounded hourly KPIs, hours ``first_hour``..``last_hour`` of every report day.

    Every report day gets all its hour rows, an hour without lines with NULL
    KPIs. The (day, hour) aggregate is folded into one row per day holding a
    map from hour to KPIs (at most 24 entries), and the hour sequence is
    exploded against it; the lines are scanned once and no join with a spine
    is needed. Default days are those with lines, hour 23 or NULL hours
    included. ``by`` names further columns to keep apart, which the result then
    has too; a frame of report dates has to hold them.
    """
    kpi_cols = _kpi_columns(config, hourly=True)
    agg = _hourly_aggregate(lines, config, approx, by)
    in_matrix = F.col("pick_hour").between(config.first_hour, config.last_hour)
    entry = F.struct(F.col("pick_hour"), F.struct(*[kpi_cols[k].cast("double").alias(k) for k in schemas.HOURLY_KPIS]))
    per_day = agg.where(F.col("pick_date").isNotNull()).groupBy("pick_date", *by).agg(
        F.map_from_entries(F.collect_list(F.when(in_matrix, entry))).alias("_hours"))
    dates = _dates_frame(lines, report_dates, by)
    if dates is not None:
        per_day = dates.withColumnRenamed("report_date", "pick_date").join(per_day, ["pick_date", *by], "left")
    hours = per_day.select(
        "pick_date", *by, "_hours",
        F.explode(F.sequence(F.lit(config.first_hour), F.lit(config.last_hour))).alias("pick_hour"),
    ).withColumn("_kpis", F.try_element_at(F.col("_hours"), F.col("pick_hour")))
    rounded = [round_half_even(f"_kpis.{k}", 2).alias(k) for k in schemas.HOURLY_VALUE_KPIS] + [
        round_half_even(f"_kpis.{k}", 4).alias(k) for k in schemas.HOURLY_RATIO_KPIS
    ]
    hour_to = F.col("pick_hour") + 1
    return hours.select(
        F.concat(F.date_format("pick_date", "yyyy-MM-dd"), F.lit(f"_{config.area}_"), F.col("pick_hour").cast("string"),
                 F.lit("_"), hour_to.cast("string")).alias("hist_id"),
        F.col("pick_hour").cast("int").alias("hour_from"),
        hour_to.cast("int").alias("hour_to"),
        *rounded,
        "pick_date",
        F.lit(config.area).alias("area"),
        *by,
    )


def totals_by_hour(lines: DataFrame, approx: bool = False) -> DataFrame:
    """Production totals per day and hour, hour 23 included."""
    return (
        lines.where(F.col("pick_date").isNotNull() & F.col("pick_hour").isNotNull())
        .groupBy("pick_date", "pick_hour")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.coalesce(exact_sum("quantity"), F.lit(0.0)).alias("total_quantity"),
            F.coalesce(exact_sum("volume_l"), F.lit(0.0)).alias("total_volume_l"),
            _distinct(F.col("container_id"), approx).cast("long").alias("container_count"),
            _distinct(F.col("order_id"), approx).cast("long").alias("order_count"),
        )
    )


def totals_by_zone(lines: DataFrame) -> DataFrame:
    """Production totals per day and storage zone."""
    return (
        lines.where(F.col("pick_date").isNotNull())
        .groupBy("pick_date", "storage_zone")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.coalesce(exact_sum("quantity"), F.lit(0.0)).alias("total_quantity"),
            F.coalesce(exact_sum("picks"), F.lit(0.0)).alias("total_picks"),
            F.coalesce(exact_sum("volume_l"), F.lit(0.0)).alias("total_volume_l"),
        )
    )


GROUP_COLUMNS = ("container_id", "stop_id", "pick_list_id")


def avg_lines_per_group(lines: DataFrame) -> DataFrame:
    """Lines, distinct groups and lines per group, per day, for containers, stops and pick lists."""
    agg = lines.groupBy("pick_date").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_distinct(c).alias(f"_{c}") for c in GROUP_COLUMNS]
    )
    args = ", ".join(f"'{c}', _{c}" for c in GROUP_COLUMNS)
    long = agg.selectExpr("pick_date", "lines", f"stack({len(GROUP_COLUMNS)}, {args}) AS (group_column, groups)")
    return long.select(
        "pick_date", "group_column", F.col("lines").cast("long").alias("lines"),
        F.col("groups").cast("long").alias("groups"),
        safe_ratio(F.col("lines").cast("double"), "groups").alias("lines_per_group"),
    )


def container_volumes(lines: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines, litres and utilisation of every container per day."""
    return (
        lines.groupBy("pick_date", "container_id")
        .agg(F.count(F.lit(1)).alias("lines"), exact_sum("volume_l").alias("volume_l"))
        .withColumn("utilisation", safe_ratio("volume_l", F.lit(config.container_capacity_l)))
    )


def route_category_shares(lines: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily shares of key-account, shuttle and straggler routes among categorised lines."""
    agg = lines.groupBy("pick_date").agg(
        F.count("route_category").alias("categorised_lines"),
        _count_if(F.col("route_category") == config.key_account_category).alias("_key_account"),
        _count_if(F.col("route_category") == config.shuttle_category).alias("_shuttle"),
        _count_if(F.col("route_category") == config.straggler_category).alias("_straggler"),
    )
    return agg.select(
        "pick_date",
        F.col("categorised_lines").cast("long").alias("categorised_lines"),
        safe_ratio("_key_account", "categorised_lines").cast("double").alias("key_account_share"),
        safe_ratio("_shuttle", "categorised_lines").cast("double").alias("shuttle_share"),
        safe_ratio("_straggler", "categorised_lines").cast("double").alias("straggler_share"),
    )


def route_metres_daily(lines: DataFrame) -> DataFrame:
    """Shelf metres walked per pick day, area and route category.

    Each route served on a day walks its lookup row's shelf metres once, however
    many lines it carries. Lines are first counted per (day, route), a partial
    aggregate that collapses a busy route map-side, and the per-route rows are
    then summed per category. Lines with an unknown category form their own
    NULL group, so no metres are lost. ``metres_per_line`` divides by the lines
    of routes whose metres are known.
    """
    per_route = (
        lines.where(F.col("pick_date").isNotNull())
        .groupBy("pick_date", "area", "route_category", "route")
        .agg(F.count(F.lit(1)).alias("_lines"), F.max("shelf_metres").alias("_metres"))
    )
    agg = per_route.groupBy("pick_date", "area", "route_category").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("_lines").alias("line_count"),
        F.sum("_metres").alias("shelf_metres"),
        F.sum(F.when(F.col("_metres").isNotNull(), F.col("_lines"))).alias("_measured"),
    )
    return agg.select(
        "pick_date", "area", "route_category",
        F.col("routes").cast("long").alias("routes"),
        F.col("line_count").cast("long").alias("line_count"),
        F.col("shelf_metres").cast("double").alias("shelf_metres"),
        safe_ratio("shelf_metres", "_measured").cast("double").alias("metres_per_line"),
    )
