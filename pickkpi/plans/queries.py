"""Read-only report queries over a snapshot folder.

Every function reads the snapshot's tables (``tables_dir``) with declared
schemas and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickkpi.functions import measures as M
from pickkpi.functions import dates as D
from pickkpi.operators import changes, history, kpis, orders, quality, storage_planning
from pickkpi.operators.enrich import add_line_measures
from pickkpi.operators.enrich import join_route_lookup as _join_route
from pickkpi.operators.extract import counted_pick_lines, extract_site_lines, first_logged_lines, join_article_master as _join_master
from pickkpi.operators.scope import filter_pick_day as _filter_pick_day
from pickkpi.operators.scope import filter_scope as _filter_scope
from pickkpi.plans.snapshot import Snapshot
from pickkpi.session import checkpoint_root
from pickkpi.sources import tables
from pickkpi.sources.route_lookup import read_route_lookup

Dates = Iterable[dt.date] | None


# Raw log filters and decoders -------------------------------------------------

def filter_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the reported company, group, site, status and zones."""
    snap = Snapshot(spark, tables_dir)
    return _filter_scope(snap.pick_log, snap.config.scope)


def decode_pick_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's packed date key and the date it decodes to."""
    log = Snapshot(spark, tables_dir).pick_log
    return log.select("pick_id", "date_key", D.decode_pick_date("date_key").alias("pick_date"))


def decode_pick_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's packed time key with its hour and minute."""
    log = Snapshot(spark, tables_dir).pick_log
    return log.select(
        "pick_id", "time_key", D.decode_pick_hour("time_key").alias("pick_hour"),
        D.decode_pick_minute("time_key").alias("pick_minute"),
    )


def source_route_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated route lookup."""
    return read_route_lookup(spark, tables.route_lookup_path(tables_dir))


# Pick lines -------------------------------------------------------------------

def join_article_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped raw rows with the master data of their exact key, copies kept."""
    snap = Snapshot(spark, tables_dir)
    joined = _join_master(_filter_scope(snap.pick_log, snap.config.scope), snap.article_master)
    return joined.select("pick_id", "article_id", "company", "corp_group", "description", "order_unit",
                         "piece_cm3", "pack_cm3", "pack_size")


def pick_lines_extract(spark: SparkSession, tables_dir: str, report_dates: Dates = None) -> DataFrame:
    """Scoped, master-joined, de-duplicated, typed pick lines."""
    return Snapshot(spark, tables_dir).lines(report_dates)


def distinct_pick_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick lines with the number of joined log rows each one stands for."""
    snap = Snapshot(spark, tables_dir)
    return counted_pick_lines(snap.pick_log, snap.article_master, snap.config.scope)


def pick_lines_enrich(spark: SparkSession, tables_dir: str, report_dates: Dates = None) -> DataFrame:
    """Pick lines with area, keys, volume, level value, picks, flag and route data."""
    return Snapshot(spark, tables_dir).enriched(report_dates)


def join_route_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route prefix, shelf metres and category of every pick line."""
    snap = Snapshot(spark, tables_dir)
    joined = join_route_lookup_lines(snap)
    return joined.select("route", "route_key", "shelf_metres", "route_category")


def join_route_lookup_lines(snap: Snapshot) -> DataFrame:
    return _join_route(snap.lines(), snap.route_lookup, snap.config, keep_route_key=True)


def pick_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container-order and stop-pick-list keys of every pick line."""
    snap = Snapshot(spark, tables_dir)
    return snap.lines().select(
        "container_id", "order_id", "stop_id", "pick_list_id",
        M.container_order_key("container_id", "order_id", snap.config.area_no).alias("container_order_key"),
        M.stop_list_key("stop_id", "pick_list_id").alias("stop_list_key"),
    )


def _measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    return add_line_measures(snap.lines(), snap.config)


def line_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Litres of every pick line."""
    return _measured(spark, tables_dir).select("quantity", "pack_size", "piece_cm3", "pack_cm3", "volume_l")


def level_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick-unit size of every pick line."""
    return _measured(spark, tables_dir).select("level_code", "level_value")


def line_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks of every pick line."""
    return _measured(spark, tables_dir).select("quantity", "pack_size", "level_value", "picks")


def unpacked_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opened-pack flag of every pick line."""
    return _measured(spark, tables_dir).select("pack_size", "level_value", "unpacked")


# Data quality -----------------------------------------------------------------

def unmatched_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles on pick lines without a master record."""
    snap = Snapshot(spark, tables_dir)
    return quality.unmatched_articles(snap.lines(), snap.article_master, snap.config.scope)


def unmatched_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route prefixes on pick lines that the lookup does not know."""
    snap = Snapshot(spark, tables_dir)
    return quality.unmatched_routes(snap.lines(), snap.route_lookup)


def level_code_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level codes whose tail is not a number."""
    return quality.level_code_rejects(Snapshot(spark, tables_dir).lines())


def article_master_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master keys held by more than one row."""
    return quality.article_master_conflicts(Snapshot(spark, tables_dir).article_master)


# KPIs -------------------------------------------------------------------------

def _as_list(report_dates: Dates) -> Dates:
    """Dates that can be read more than once, as a generator can't."""
    return report_dates if report_dates is None or isinstance(report_dates, DataFrame) else list(report_dates)


def daily_summary(spark: SparkSession, tables_dir: str, report_dates: Dates = None) -> DataFrame:
    """The eight daily KPIs per report day, in report order."""
    report_dates = _as_list(report_dates)
    snap = Snapshot(spark, tables_dir)
    return kpis.daily_summary(snap.enriched(report_dates), report_dates, snap.config)


def approx_daily_summary(spark: SparkSession, tables_dir: str, report_dates: Dates = None) -> DataFrame:
    """The daily KPIs with sketched distinct counts."""
    report_dates = _as_list(report_dates)
    snap = Snapshot(spark, tables_dir)
    return kpis.daily_summary(snap.enriched(report_dates), report_dates, snap.config, approx=True)


def kpi_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row of daily KPIs per pick day."""
    snap = Snapshot(spark, tables_dir)
    return kpis.daily_kpis(snap.enriched(), None, snap.config)


def hourly_matrix(spark: SparkSession, tables_dir: str, report_dates: Dates = None) -> DataFrame:
    """The rounded hourly matrix of every report day, with history ids."""
    report_dates = _as_list(report_dates)
    snap = Snapshot(spark, tables_dir)
    return kpis.hourly_matrix(snap.enriched(report_dates), report_dates, snap.config)


def _measured_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick lines with their measures, for totals that need no route."""
    snap = Snapshot(spark, tables_dir)
    return add_line_measures(snap.lines(), snap.config)


def totals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production totals per day and hour."""
    return kpis.totals_by_hour(_measured_lines(spark, tables_dir))


def approx_totals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production totals per day and hour with sketched distinct counts."""
    return kpis.totals_by_hour(_measured_lines(spark, tables_dir), approx=True)


def totals_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production totals per day and storage zone."""
    return kpis.totals_by_zone(_measured_lines(spark, tables_dir))


def avg_lines_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per container, stop and pick list per day."""
    return kpis.avg_lines_per_group(Snapshot(spark, tables_dir).lines())


def container_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Litres and utilisation of every container per day."""
    snap = Snapshot(spark, tables_dir)
    return kpis.container_volumes(add_line_measures(snap.lines(), snap.config), snap.config)


def route_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily route category shares."""
    snap = Snapshot(spark, tables_dir)
    return kpis.route_category_shares(snap.enriched(), snap.config)


def route_metres_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes served, lines and shelf metres walked per pick day, area and route category."""
    return kpis.route_metres_daily(Snapshot(spark, tables_dir).enriched())


def site_kpis_daily(spark: SparkSession, tables_dir: str, scopes: Iterable[tuple[str, str, str]] | None = None) -> DataFrame:
    """The daily KPIs of every company, group and site, or of the given combinations of them."""
    snap = Snapshot(spark, tables_dir)
    log = snap.pick_log
    if scopes is not None:
        one_of = [(F.col("company") == c) & (F.col("corp_group") == g) & (F.col("site") == s) for c, g, s in scopes]
        log = log.where(reduce(or_, one_of, F.lit(False)))
    lines = extract_site_lines(log, snap.article_master, snap.config.scope)
    return kpis.site_kpis_daily(add_line_measures(lines, snap.config), snap.config)


def article_abc(spark: SparkSession, tables_dir: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Articles in classes A, B and C by how often they are picked, with their main zone."""
    return storage_planning.article_abc(_measured_lines(spark, tables_dir), a_share, b_share)


def workload_forecast(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Expected and actual pick lines of every hour of the four weeks from ``first_day``."""
    checkpoint_root(spark)
    return storage_planning.workload_forecast(Snapshot(spark, tables_dir).lines(), first_day)


def unusual_days(spark: SparkSession, tables_dir: str, weeks: int = 8, limit: float = 5.0) -> DataFrame:
    """Daily KPIs far from what is usual for their weekday."""
    return changes.unusual_days(kpi_trend_daily(spark, tables_dir), weeks, limit)


def kpi_change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zones, route categories and articles that moved a KPI from one month to the next."""
    checkpoint_root(spark)
    snap = Snapshot(spark, tables_dir)
    return changes.kpi_change_causes(snap.enriched(), snap.config)


def dispatch_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders of every day that can only leave together, because they share containers."""
    return orders.dispatch_groups(Snapshot(spark, tables_dir).lines())


def articles_ordered_together(spark: SparkSession, tables_dir: str, min_orders: int = 2) -> DataFrame:
    """Articles that at least ``min_orders`` orders hold both of, as candidates for neighbouring storage places."""
    return orders.articles_ordered_together(Snapshot(spark, tables_dir).lines(), min_orders)


# History ----------------------------------------------------------------------

def history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history, latest row per hourly id."""
    return history.dedup_latest(Snapshot(spark, tables_dir).kpi_history)


def source_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history rows as read with the declared schema."""
    return Snapshot(spark, tables_dir).kpi_history


def history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily values of the five compared KPIs."""
    return history.history_daily(Snapshot(spark, tables_dir).kpi_history)


def history_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of all nine hourly KPIs."""
    return history.history_overview(Snapshot(spark, tables_dir).kpi_history)


def history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly values that differ from a recomputation."""
    snap = Snapshot(spark, tables_dir)
    recomputed = kpis.hourly_matrix(snap.enriched(), None, snap.config)
    return history.reconcile(history.dedup_latest(snap.kpi_history), recomputed)


# Report runs ------------------------------------------------------------------
