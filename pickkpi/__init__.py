"""Warehouse order-picking KPIs on Spark.

The package turns a raw pick log, an article master and a route lookup into
cleaned pick lines with volume and pick measures, then derives daily and
hourly KPIs, keeps an idempotent KPI history and compares each report day
with the previous day, month to date, year to date and prior year to date.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark built-ins and groups by ``(pick_date, area)``, so a single report day
and a multi-year backfill run through the same plan.
"""

from pickkpi.config import ReportConfig, Scope

__all__ = ["ReportConfig", "Scope"]
