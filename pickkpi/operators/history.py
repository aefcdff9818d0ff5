"""KPI history operators: keep-latest, upsert, daily condensing, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickkpi import schemas

HISTORY_COLUMNS = tuple(schemas.KPI_HISTORY.fieldNames())
# Values within this distance count as equal when history is compared.
VALUE_TOLERANCE = 1e-9


def dedup_latest(history: DataFrame) -> DataFrame:
    """One row per ``hist_id``: the row with the latest ``written_at``, unchanged.

    A hash aggregate of ``max(struct(written_at, ...))`` picks the row; it has
    a partial phase, so no id's rows are sorted or gathered in one place.
    Ties on ``written_at`` fall to the larger remaining values, so the choice
    is deterministic.
    """
    rest = [c for c in HISTORY_COLUMNS if c not in ("hist_id", "written_at")]
    best = F.max(F.struct(F.col("written_at"), *[F.col(c) for c in rest])).alias("_best")
    return history.groupBy("hist_id").agg(best).select(
        "hist_id", *[F.col(f"_best.{c}").alias(c) for c in HISTORY_COLUMNS if c != "hist_id"]
    ).select(*HISTORY_COLUMNS)


def with_written_at(hourly: DataFrame, written_at=None) -> DataFrame:
    """Hourly matrix rows as history rows, stamped with ``written_at`` (NULL by default)."""
    stamp = F.lit(None).cast("timestamp") if written_at is None else written_at
    return hourly.withColumn("written_at", stamp).select(*HISTORY_COLUMNS)


def upsert(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Old rows whose ``hist_id`` no new row has, plus every new row.

    Old history is first collapsed to its latest row per id, so duplicates
    inside it go too. Upserting the same new rows twice gives the same table.
    """
    new = new_rows.select(*HISTORY_COLUMNS)
    kept = dedup_latest(history).join(new.select("hist_id"), "hist_id", "left_anti")
    return kept.unionByName(new)


def _daily_means(history: DataFrame, kpis: tuple[str, ...]) -> DataFrame:
    return (
        dedup_latest(history)
        .where(F.col("pick_date").isNotNull() & F.col("area").isNotNull())
        .groupBy("pick_date", "area")
        .agg(*[F.avg(k).alias(k) for k in kpis])
    )


DAILY_HISTORY_KPIS = ("volume_per_line", "picks_per_line", "lines_per_stop", "utilisation", "unpacked_share")


def history_daily(history: DataFrame) -> DataFrame:
    """Unweighted daily means of the five compared hourly KPIs, per day and area."""
    return _daily_means(history, DAILY_HISTORY_KPIS)


def history_overview(history: DataFrame) -> DataFrame:
    """Unweighted daily means of all nine hourly KPIs, per day and area."""
    return _daily_means(history, schemas.HOURLY_KPIS)


def unpivot_hourly(rows: DataFrame, value_name: str, keys: tuple[str, ...] = ("hist_id",)) -> DataFrame:
    """One ``(metric, value)`` row per hourly KPI; NULL values stay."""
    args = ", ".join(f"'{k}', CAST({k} AS DOUBLE)" for k in schemas.HOURLY_KPIS)
    return rows.selectExpr(*keys, f"stack({len(schemas.HOURLY_KPIS)}, {args}) AS (metric, {value_name})")


def values_differ(a: str, b: str, tolerance: float = VALUE_TOLERANCE):
    """NULL against a value differs, two NULLs agree, values within ``tolerance`` agree."""
    x, y = F.col(a), F.col(b)
    return (x.isNull() != y.isNull()) | (F.abs(x - y) > tolerance)


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Hourly KPI values of shared ids that differ between two hourly tables."""
    left = unpivot_hourly(stored, "stored")
    right = unpivot_hourly(recomputed, "recomputed")
    return (
        left.join(right, ["hist_id", "metric"], "inner")
        .where(values_differ("stored", "recomputed"))
        .select("hist_id", "metric", "stored", "recomputed")
    )
