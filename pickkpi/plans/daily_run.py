"""The scheduled report job and the jobs that write reports or history.

A run reports its business date: it builds the day's summary, hourly matrix
and comparison, writes the day's delivery folder and upserts the day's 23
hourly rows into history. Many days run as one set-based job: for a report
day D the comparison only looks at history dated before D, and every
pending day's rows are upserted at once, so comparing each day against the
fully upserted history equals running the days one after another.

Order of writes: every report folder first, then history, then the run
ledger. The ledger lists the (report day, last run) pairs whose history is
written. A job that stopped before writing history leaves its days off the
ledger, so starting it again redoes exactly those days, replacing their
folders whole; days already on the ledger are not recomputed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickkpi.functions.dates import decode_pick_date
from pickkpi.operators import comparison, history, kpis, quality, runs
from pickkpi.operators.enrich import enrich_pick_lines
from pickkpi.operators.extract import scoped_log
from pickkpi.operators.scope import filter_scope
from pickkpi.plans.snapshot import Snapshot
from pickkpi.session import checkpoint_root, new_work_dir
from pickkpi.sources import bundle, german_csv
from pickkpi.sources.history import YEAR_COLUMN, HistoryStore
from pickkpi.sources.pick_log import piece_count, small_tasks

LEDGER_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("last_run_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
])

REPAIRS_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("last_run_at", T.TimestampType()),
    T.StructField("late_rows", T.LongType()),
])

BUNDLE_TABLES = ("detail", "summary", "hourly", "comparison")


@dataclass(frozen=True)
class RunFolders:
    """Where a report job keeps its state and writes its output."""

    history: str
    reports: str
    ledger: str
    staging: str
    repairs: str

    @classmethod
    def under(cls, root: str) -> "RunFolders":
        root = root.rstrip("/")
        return cls(f"{root}/history", f"{root}/reports", f"{root}/ledger", f"{root}/staging", f"{root}/repairs")


def _folders(spark: SparkSession, label: str, root: str | None) -> RunFolders:
    checkpoint_root(spark)
    return RunFolders.under(root or new_work_dir(spark, label))


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return _read_or_empty(spark, path, LEDGER_SCHEMA)


def read_repairs(spark: SparkSession, path: str) -> DataFrame:
    """The stale days recomputed so far, with the late rows that were known then."""
    return _read_or_empty(spark, path, REPAIRS_SCHEMA)


def open_store(snap: Snapshot, path: str) -> HistoryStore:
    """The history store at ``path``; a new store starts from the snapshot's history."""
    store = HistoryStore(snap.spark, path)
    if store.read().limit(1).count() == 0:
        store.import_rows(history.dedup_latest(snap.kpi_history))
    return store


def stage_detail(lines: DataFrame, path: str, day_column: str = "pick_date") -> DataFrame:
    """Write the enriched lines once, parted by ``day_column``, and read them back.

    Every later table of the job reads this copy: the lines are computed
    once, a lost executor re-reads files instead of recomputing the log
    join, and a per-day read touches only that day's partition.
    """
    # A day's rows go to one task, and so to one file, unless they are many;
    # then adaptive execution splits them. Ranges would need the lines twice,
    # as Spark has to sample them first.
    clustered = lines.hint("rebalance", day_column)
    clustered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(day_column).parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path).select(*lines.columns)


def stage_day_folders(lines: DataFrame, path: str) -> DataFrame:
    """Stage the enriched lines in the form that the delivery folders take over."""
    return stage_detail(bundle.with_day(lines), path, bundle.DAY_COLUMN).drop(bundle.DAY_COLUMN)


def deliver(tables: dict[str, DataFrame], folders: RunFolders, report_days: list[dt.date], fmt: str) -> None:
    """Write the delivery folders; staged Parquet files of the detail become part of them."""
    written = {"detail": f"{folders.staging}/detail"} if fmt == "parquet" else {}
    bundle.write_days(tables, folders.reports, report_days, fmt, small=("summary", "hourly", "comparison"), written=written)


@dataclass
class DayTables:
    """The tables a set of report days produces."""

    days: DataFrame  # report_date, last_run_at
    detail: DataFrame  # can be read until the delivery folders take over its files
    summary: DataFrame
    hourly: DataFrame
    comparison: DataFrame
    merged_history: DataFrame
    new_rows: DataFrame


def build_days(snap: Snapshot, days: DataFrame, day_list: list[dt.date], store_rows: DataFrame,
               staging: str) -> DayTables:
    """Summary, hourly matrix, comparison and merged history of the report ``days``.

    ``day_list`` holds the same days as values: as an ``IN`` list on the raw
    date key it reaches the log scan, where it skips row groups and prunes
    date partitions, so a one-day run reads one day of the log.
    """
    cfg = snap.config
    with small_tasks(snap.pick_log):
        detail = stage_day_folders(snap.enriched(day_list), f"{staging}/detail")
        summary = kpis.daily_summary(detail, days, cfg).checkpoint(eager=True)
        hourly = kpis.hourly_matrix(detail, days, cfg)
        stamped = hourly.join(days.select(F.col("report_date").alias("pick_date"), "last_run_at"), "pick_date")
        new_rows = history.with_written_at(stamped, F.col("last_run_at")).checkpoint(eager=True)
    merged = history.upsert(store_rows, new_rows).checkpoint(eager=True)
    compared = comparison.period_comparison(summary, merged, cfg).checkpoint(eager=True)
    return DayTables(days, detail, summary, new_rows.drop("written_at"), compared, merged, new_rows)


def write_bundles(tables: DayTables, folders: RunFolders, report_days: list[dt.date], fmt: str = "parquet") -> None:
    deliver({name: getattr(tables, name) for name in BUNDLE_TABLES}, folders, report_days, fmt)


def write_history(store: HistoryStore, tables: DayTables) -> None:
    """Replace the years the new rows touch with their merged rows."""
    touched = tables.new_rows.select(F.year("pick_date").alias(YEAR_COLUMN)).distinct()
    rows = tables.merged_history.withColumn(YEAR_COLUMN, F.year("pick_date")).join(
        touched, YEAR_COLUMN, "left_semi").drop(YEAR_COLUMN)
    store.replace_years(rows)


def run_report_days(snap: Snapshot, days: DataFrame, folders: RunFolders, fmt: str = "parquet",
                    halt_after_reports: bool = False) -> DayTables | None:
    """Report every day of ``days`` (report_date, last_run_at) not yet on the ledger."""
    spark = snap.spark
    store = open_store(snap, folders.history)
    ledger = read_ledger(spark, folders.ledger)
    pending = days.join(ledger, ["report_date", "last_run_at"], "left_anti").select("report_date", "last_run_at")
    pending = pending.checkpoint(eager=True)
    # One row per report day: a calendar-bounded list that names the folders.
    pending_days = [r["report_date"] for r in pending.select("report_date").collect()]
    if not pending_days:
        return None
    tables = build_days(snap, pending, pending_days, store.read(), folders.staging)
    write_bundles(tables, folders, pending_days, fmt)
    if halt_after_reports:
        return tables
    write_history(store, tables)
    pending.withColumn("completed_at", F.current_timestamp()).write.mode("append").parquet(folders.ledger)
    return tables


def final_history(spark: SparkSession, folders: RunFolders) -> DataFrame:
    return history.dedup_latest(HistoryStore(spark, folders.history).read())


# Jobs over a snapshot folder ----------------------------------------------------

def daily_report(spark: SparkSession, tables_dir: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run every report run of the snapshot; returns the final history.

    ``root`` holds the history store, delivery folders, ledger and staging; by
    default a new folder under the session's checkpoint folder. Running again
    on the same ``root`` finds every day on the ledger and returns the same rows.
    """
    snap = Snapshot(spark, tables_dir)
    folders = _folders(spark, "daily-report", root)
    run_report_days(snap, runs.report_days(snap.report_runs), folders, fmt)
    return final_history(spark, folders)


def single_day_report(spark: SparkSession, tables_dir: str, report_date: dt.date = dt.date(2025, 1, 15),
                      root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Report one chosen day, and return its figures as (section, metric, value).

    Writes the day's delivery folder, then replaces the day's hourly rows in
    the history. The log scan reads that day only. A day can be reported
    again; its figures stay the same, as only earlier days enter them.
    """
    snap = Snapshot(spark, tables_dir)
    folders = _folders(spark, "single-day", root)
    day = kpis.report_date_frame(spark, [report_date]).withColumn("last_run_at", F.current_timestamp())
    store = open_store(snap, folders.history)
    tables = build_days(snap, day.checkpoint(eager=True), [report_date], store.read(), folders.staging)
    write_bundles(tables, folders, [report_date], fmt)
    write_history(store, tables)
    hour = F.concat(F.lit("hourly_"), F.col("hour_from").cast("string"))
    hourly = history.unpivot_hourly(tables.hourly.withColumn("section", hour), "value", ("section",))
    columns = [c for b in comparison.BASELINES for c in (b, f"{b}_delta")]
    compared = tables.comparison.unpivot("metric", columns, "section", "value").select("section", "metric", "value")
    return tables.summary.select(F.lit("summary").alias("section"), "metric", "value").unionByName(hourly).unionByName(compared)


def pick_log_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the reported rows of the log as clean and quarantined ones; returns the faults of the latter.

    Both are folders of one table, ``state=clean`` and ``state=quarantined``,
    written in one pass over the log.
    """
    snap = Snapshot(spark, tables_dir)
    path = f"{_folders(spark, 'quarantine', root).staging}/checked"
    checked = quality.row_faults(filter_scope(snap.pick_log, snap.config.scope), snap.article_master, snap.route_lookup)
    state = F.when(F.col("faults") == "", "clean").otherwise("quarantined")
    # The writer sorts each task's rows by state, so a task gets a small piece of the log.
    dealt = checked.withColumn("state", state).repartition(piece_count(snap.pick_log), "pick_id")
    written = dealt.write.mode("overwrite").option("partitionOverwriteMode", "static")
    written.partitionBy("state").parquet(path)
    stored = spark.read.schema(T.StructType([*checked.schema.fields, T.StructField("state", T.StringType())])).parquet(path)
    return stored.where(F.col("state") == "quarantined").select("pick_id", "date_key", "faults")


def report_rerun_after_stop(spark: SparkSession, tables_dir: str, stop_run_id: int | None = None,
                            root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The scheduled job stopped between one run's report and its history write, then restarted.

    Runs before ``stop_run_id`` (default: the last run) complete normally; the
    stopped run writes its report folder and stops; the restarted job then
    completes from what is stored. Returns the final history.
    """
    snap = Snapshot(spark, tables_dir)
    folders = _folders(spark, "rerun", root)
    all_runs = snap.report_runs
    stop_id = stop_run_id
    if stop_id is None:
        stop_id = all_runs.agg(F.max("run_id")).first()[0]
    run_report_days(snap, runs.report_days(all_runs.where(F.col("run_id") < stop_id)), folders, fmt)
    run_report_days(snap, runs.report_days(all_runs.where(F.col("run_id") <= stop_id)), folders, fmt,
                    halt_after_reports=True)
    run_report_days(snap, runs.report_days(all_runs), folders, fmt)
    return final_history(spark, folders)


def history_backfill(spark: SparkSession, tables_dir: str, root: str | None = None, fmt: str = "parquet",
                     written_at: dt.datetime | None = None) -> DataFrame:
    """Backfill every pick day with lines, oldest first; returns each day's comparison rows.

    Days that an earlier backfill on the same ``root`` has recorded keep their
    folders and history; their comparisons are returned all the same.
    """
    snap = Snapshot(spark, tables_dir)
    folders = _folders(spark, "backfill", root)
    stamp = F.lit(written_at).cast("timestamp") if written_at else F.current_timestamp()
    # Every scoped row stands for a line, so their keys name the days without building the lines.
    rows = scoped_log(snap.pick_log, snap.config.scope)
    days = (
        rows.select(decode_pick_date("date_key").alias("report_date")).distinct().withColumn("last_run_at", stamp)
    ).checkpoint(eager=True)
    tables = run_report_days(snap, days, folders, fmt)
    if tables is not None and tables.days.count() == days.count():
        return tables.comparison
    summary = kpis.daily_summary(snap.enriched(days), days, snap.config)
    return comparison.period_comparison(summary, final_history(spark, folders), snap.config)


def run_comparisons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison of every business date against history after all earlier runs.

    Equal to the comparison tables the scheduled runs deliver, without
    writing anything: history upserted with every business date's hourly rows,
    each date looking only at history dated before it.
    """
    checkpoint_root(spark)
    snap = Snapshot(spark, tables_dir)
    days = runs.report_days(snap.report_runs)
    lines = snap.enriched(days)
    # A few rows a day each, read several times below; computed from the log once.
    summary = kpis.daily_summary(lines, days, snap.config).checkpoint(eager=True)
    stamped = kpis.hourly_matrix(lines, days, snap.config).join(
        days.select(F.col("report_date").alias("pick_date"), "last_run_at"), "pick_date")
    new_rows = history.with_written_at(stamped, F.col("last_run_at")).checkpoint(eager=True)
    merged = history.upsert(snap.kpi_history, new_rows)
    return comparison.period_comparison(summary, merged, snap.config)


def report_bundle_write(spark: SparkSession, tables_dir: str, root: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Write each business date's delivery folder against stored history; returns counts read back."""
    snap = Snapshot(spark, tables_dir)
    folders = _folders(spark, "bundle", root)
    days = runs.report_days(snap.report_runs).checkpoint(eager=True)
    report_days_list = [r["report_date"] for r in days.select("report_date").collect()]
    with small_tasks(snap.pick_log):
        detail = stage_day_folders(snap.enriched(report_days_list), f"{folders.staging}/detail")
        summary = kpis.daily_summary(detail, days, snap.config).checkpoint(eager=True)
        hourly = kpis.hourly_matrix(detail, days, snap.config).checkpoint(eager=True)
    compared = comparison.period_comparison(summary, snap.kpi_history, snap.config).checkpoint(eager=True)
    deliver({"detail": detail, "summary": summary, "hourly": hourly, "comparison": compared},
            folders, report_days_list, fmt)
    return bundle.count_back(spark, folders.reports, BUNDLE_TABLES, days, fmt)


# History jobs -------------------------------------------------------------------

def sink_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the de-duplicated history as a year-partitioned store and read it back."""
    snap = Snapshot(spark, tables_dir)
    store = HistoryStore(spark, _folders(spark, "history", root).history)
    store.replace_years(history.dedup_latest(snap.kpi_history))
    return store.read()


def history_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the hourly rows of every pick day into the stored history, in place."""
    snap = Snapshot(spark, tables_dir)
    store = open_store(snap, _folders(spark, "upsert", root).history)
    # Used three times below; computed from the log once.
    new_rows = history.with_written_at(kpis.hourly_matrix(snap.enriched(), None, snap.config)).checkpoint(eager=True)
    merged = history.upsert(store.read(), new_rows)
    touched = new_rows.select(F.year("pick_date").alias(YEAR_COLUMN)).distinct()
    store.replace_years(merged.withColumn(YEAR_COLUMN, F.year("pick_date")).join(
        touched, YEAR_COLUMN, "left_semi").drop(YEAR_COLUMN))
    return store.read()


def csv_history_update(spark: SparkSession, tables_dir: str, lookup_file: str, history_file: str) -> DataFrame:
    """Upsert the hourly rows of every pick day into a history kept as a CSV file under German headings.

    The route lookup is such a file too. The history file is written anew in
    the same form, so the next run can start from it, and returned as read back.
    """
    snap = Snapshot(spark, tables_dir)
    checkpoint_root(spark)
    lookup = german_csv.read_lookup(spark, lookup_file)
    new_rows = kpis.hourly_matrix(enrich_pick_lines(snap.lines(), lookup, snap.config), None, snap.config)
    new_rows = new_rows.select(*german_csv.HISTORY_HEADINGS.values()).checkpoint(eager=True)
    kept = german_csv.read_history(spark, history_file).join(new_rows.select("hist_id"), "hist_id", "left_anti")
    german_csv.write_history(kept.unionByName(new_rows), history_file)
    return german_csv.read_history(spark, history_file)


def hourly_matrix_rerun(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Recompute the hourly rows of every stale report day and upsert them into history.

    A report day is stale when scoped log rows arrived after its last run, so
    its stored hourly rows miss them. This job recomputes those days from the
    whole log as it is now, replaces their rows in the store (only the years
    they fall in are rewritten) and returns the stale days' rows as stored.
    Running it again on the same ``root`` recomputes only days with new late rows.
    """
    snap = Snapshot(spark, tables_dir)
    folders = _folders(spark, "stale-rerun", root)
    store = open_store(snap, folders.history)
    found = runs.stale_report_days(snap.report_runs, snap.pick_log, snap.config.scope).checkpoint(eager=True)
    stale_days = found.select(F.col("report_date").alias("pick_date"))
    # A repaired day is open again once more late rows arrive or another run reports it.
    repaired = read_repairs(spark, folders.repairs)
    stale = found.join(repaired, ["report_date", "last_run_at", "late_rows"], "left_anti").checkpoint(eager=True)
    # At most one row per calendar day: the IN list that prunes the log scan.
    day_list = [r["report_date"] for r in stale.select("report_date").collect()]
    if day_list:
        hourly = kpis.hourly_matrix(snap.enriched(day_list), stale, snap.config)
        new_rows = history.with_written_at(hourly, F.current_timestamp()).checkpoint(eager=True)
        merged = history.upsert(store.read(), new_rows)
        touched = new_rows.select(F.year("pick_date").alias(YEAR_COLUMN)).distinct()
        store.replace_years(merged.withColumn(YEAR_COLUMN, F.year("pick_date")).join(
            touched, YEAR_COLUMN, "left_semi").drop(YEAR_COLUMN))
        stale.write.mode("append").parquet(folders.repairs)
    stored = history.dedup_latest(store.read())
    return stored.join(stale_days, "pick_date", "left_semi").select(*history.HISTORY_COLUMNS)


# The extended bundle ------------------------------------------------------------

EXTENDED_TABLES = ("detail", "summary", "hourly", "hour_totals", "zone_totals", "history", "history_overview")


def extended_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the seven-table extended bundle over all pick lines; returns table row counts."""
    snap = Snapshot(spark, tables_dir)
    out = _folders(spark, "extended", root).reports
    with small_tasks(snap.pick_log):
        _write_extended(snap, out)
    counts = [
        spark.read.parquet(f"{out}/{n}").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in EXTENDED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def _write_extended(snap: Snapshot, out: str) -> None:
    detail = stage_detail(snap.enriched(), f"{out}/detail")
    hist = history.dedup_latest(snap.kpi_history)
    tables = {
        "summary": kpis.daily_summary(detail, None, snap.config).orderBy("pick_date", "area", "ordinal"),
        "hourly": kpis.hourly_matrix(detail, None, snap.config).orderBy("pick_date", "area", "hour_from"),
        "hour_totals": kpis.totals_by_hour(detail).orderBy("pick_date", "pick_hour"),
        "zone_totals": kpis.totals_by_zone(detail).orderBy("pick_date", "storage_zone"),
        "history": hist.orderBy("pick_date", "area", "hour_from"),
        "history_overview": history.history_overview(hist).orderBy("pick_date", "area"),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")

