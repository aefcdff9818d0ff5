"""Row filters on the raw pick log.

Both filters compare raw stored text, so Spark pushes them into the scan
(``PushedFilters`` on Parquet, a ``WHERE`` clause on JDBC).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickkpi.config import Scope
from pickkpi.functions.dates import date_key_of


def scope_condition(scope: Scope = Scope()) -> Column:
    """Reported company, group, site, confirmed status, non-excluded zone.

    Comparisons are exact: ``ok`` is not ``OK`` and ``v1`` is not excluded.
    A NULL zone is dropped.
    """
    return (
        (F.col("company") == scope.company)
        & (F.col("corp_group") == scope.corp_group)
        & (F.col("site") == scope.site)
        & confirmed_condition(scope)
    )


def confirmed_condition(scope: Scope = Scope()) -> Column:
    """Confirmed status and a zone that is not excluded, at any site."""
    return (
        (F.col("status") == scope.status)
        & F.col("storage_zone").isNotNull()
        & ~F.col("storage_zone").startswith(scope.excluded_zone_prefix)
    )


def filter_scope(pick_log: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Rows of the reported scope; every stored copy is kept."""
    return pick_log.where(scope_condition(scope))


def _date_keys(days: Iterable[dt.date]) -> list[str]:
    return sorted({f"{d:%Y%m%d}" for d in days})


def filter_pick_day(pick_log: DataFrame, report_dates: Iterable[dt.date] | DataFrame) -> DataFrame:
    """Rows whose stored ``date_key`` is one of the report dates written ``yyyyMMdd``.

    A list of dates becomes an ``IN`` filter on the raw key, which reaches the
    scan. A DataFrame of dates (column ``report_date``) becomes a semi-join on
    the key; the dates are few (one per calendar day), so Spark broadcasts
    them and prunes date partitions of a partitioned log at run time.
    """
    if isinstance(report_dates, DataFrame):
        keys = report_dates.select(date_key_of("report_date").alias("date_key")).distinct()
        return pick_log.join(keys, "date_key", "left_semi").select(*pick_log.columns)
    return pick_log.where(F.col("date_key").isin(_date_keys(report_dates)))
