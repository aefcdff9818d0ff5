"""Pick lines: scoped, master-joined, de-duplicated, typed.

A pick line is one distinct combination of the 21 report columns (16 from the
log, 5 from the article master). Seconds, ``pick_id`` and ``logged_at`` are
dropped before de-duplication, so re-delivered rows and second scans within
the same minute collapse. NULL text becomes ``''`` only afterwards.

Plan shape. The log side is de-duplicated on its own 16 columns first: the
partial aggregate removes copies before any shuffle, and the exchange hashes
on all 16 columns, so a hot article spreads over every partition. Master
rows of the reported company and group are de-duplicated on key plus their
5 columns. Joining the two distinct sides on ``article_id`` then yields
exactly the distinct joined rows, with no aggregate after the join. The join
is left by design: Spark broadcasts the master while its statistics are
under the broadcast threshold and otherwise shuffles both sides, where
adaptive execution splits the partitions of hot articles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickkpi import schemas
from pickkpi.config import Scope
from pickkpi.functions.dates import decode_pick_date, decode_pick_hour, decode_pick_minute, is_full_date_key
from pickkpi.operators.scope import confirmed_condition, filter_pick_day, filter_scope

MASTER_VALUE_COLUMNS = ("description", "piece_cm3", "pack_cm3", "pack_size", "order_unit")
JOIN_KEYS = ("article_id", "company", "corp_group")

LOG_LINE_COLUMNS = (
    "pick_date", "pick_hour", "pick_minute", "site", "storage_zone", "rack", "slot", "level_code",
    "article_id", "quantity", "container_id", "pick_list_id", "package_id", "stop_id", "order_id", "route",
)


def scoped_log(pick_log: DataFrame, scope: Scope = Scope(),
               report_dates: Iterable[dt.date] | DataFrame | None = None) -> DataFrame:
    """Scoped rows with a full ``yyyyMMdd`` key, optionally of some report days."""
    rows = filter_scope(pick_log, scope).where(is_full_date_key("date_key"))
    if report_dates is not None:
        rows = filter_pick_day(rows, report_dates)
    return rows


def join_article_master(scoped: DataFrame, article_master: DataFrame) -> DataFrame:
    """Log rows left-joined to every master row of their exact key; copies stay."""
    return scoped.join(article_master, list(JOIN_KEYS), "left")


def log_line_projection(scoped: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 16 log-side report columns, with decoded date, hour and minute."""
    return scoped.select(
        *keep,
        decode_pick_date("date_key").alias("pick_date"),
        decode_pick_hour("time_key").alias("pick_hour"),
        decode_pick_minute("time_key").alias("pick_minute"),
        *[c for c in LOG_LINE_COLUMNS[3:]],
    )


def master_projection(article_master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Distinct master values of the reported company and group, with their multiplicity."""
    return (
        article_master.where((F.col("company") == scope.company) & (F.col("corp_group") == scope.corp_group))
        .groupBy("article_id", *MASTER_VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_master_copies"))
    )


def _finish(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report column order; NULL text becomes '' (numbers stay NULL)."""
    text = set(schemas.LINE_TEXT_COLUMNS)
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in schemas.PICK_LINE_COLUMNS]
    return lines.select(*cols, *keep)


def counted_pick_lines(pick_log: DataFrame, article_master: DataFrame, scope: Scope = Scope(),
                       report_dates: Iterable[dt.date] | DataFrame | None = None) -> DataFrame:
    """Pick lines with ``copies``: how many scoped, joined log rows each stands for."""
    log_lines = (
        log_line_projection(scoped_log(pick_log, scope, report_dates))
        .groupBy(*LOG_LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_log_copies"))
    )
    joined = log_lines.join(master_projection(article_master, scope), "article_id", "left")
    copies = (F.col("_log_copies") * F.coalesce(F.col("_master_copies"), F.lit(1))).cast("long")
    return _finish(joined.withColumn("copies", copies), keep=("copies",))


def extract_pick_lines(pick_log: DataFrame, article_master: DataFrame, scope: Scope = Scope(),
                       report_dates: Iterable[dt.date] | DataFrame | None = None) -> DataFrame:
    """The detail every report is built on: one row per distinct pick line."""
    log_lines = log_line_projection(scoped_log(pick_log, scope, report_dates)).distinct()
    master = master_projection(article_master, scope).drop("_master_copies")
    return _finish(log_lines.join(master, "article_id", "left"))


def first_logged_lines(pick_log: DataFrame, article_master: DataFrame, scope: Scope = Scope(),
                       report_dates: Iterable[dt.date] | DataFrame | None = None) -> DataFrame:
    """Pick lines with ``first_logged_at``: when the earliest of the log rows that each stands for was written."""
    rows = log_line_projection(scoped_log(pick_log, scope, report_dates), keep=("logged_at",))
    log_lines = rows.groupBy(*LOG_LINE_COLUMNS).agg(F.min("logged_at").alias("first_logged_at"))
    master = master_projection(article_master, scope).drop("_master_copies")
    return _finish(log_lines.join(master, "article_id", "left"), keep=("first_logged_at",))


def extract_site_lines(pick_log: DataFrame, article_master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """The pick lines of every company, group and site, by the status and zone rules of ``scope``.

    Adds ``company`` and ``corp_group`` to the report columns. Lines of two
    sites never count as copies of each other, and an article's values come
    from the row's own company and group.
    """
    rows = pick_log.where(confirmed_condition(scope)).where(is_full_date_key("date_key"))
    rows = rows.where("company is not null and corp_group is not null and site is not null")
    log_lines = log_line_projection(rows, keep=("company", "corp_group")).distinct()
    master = article_master.select(*JOIN_KEYS, *MASTER_VALUE_COLUMNS).distinct()
    return _finish(log_lines.join(master, list(JOIN_KEYS), "left"), keep=("company", "corp_group"))
