"""The inputs of the picking report, read from one snapshot folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pickkpi.config import DEFAULT_CONFIG, ReportConfig
from pickkpi.operators.enrich import enrich_pick_lines
from pickkpi.operators.extract import extract_pick_lines
from pickkpi.sources import tables
from pickkpi.sources.history import read_history
from pickkpi.sources.route_lookup import read_route_lookup


@dataclass
class Snapshot:
    """Tables of one snapshot folder, each read with its declared schema."""

    spark: SparkSession
    tables_dir: str
    config: ReportConfig = field(default_factory=lambda: DEFAULT_CONFIG)

    @property
    def pick_log(self) -> DataFrame:
        return tables.pick_log(self.spark, self.tables_dir)

    @property
    def article_master(self) -> DataFrame:
        return tables.article_master(self.spark, self.tables_dir)

    @property
    def report_runs(self) -> DataFrame:
        return tables.report_runs(self.spark, self.tables_dir)

    @property
    def kpi_history(self) -> DataFrame:
        return read_history(self.spark, tables.kpi_history_path(self.tables_dir))

    @cached_property
    def route_lookup(self) -> DataFrame:
        """Validated once per snapshot: required columns, unique keys."""
        return read_route_lookup(self.spark, tables.route_lookup_path(self.tables_dir))

    def lines(self, report_dates: Iterable[dt.date] | DataFrame | None = None, pick_log: DataFrame | None = None) -> DataFrame:
        log = self.pick_log if pick_log is None else pick_log
        return extract_pick_lines(log, self.article_master, self.config.scope, report_dates)

    def enriched(self, report_dates: Iterable[dt.date] | DataFrame | None = None,
                 pick_log: DataFrame | None = None) -> DataFrame:
        return enrich_pick_lines(self.lines(report_dates, pick_log), self.route_lookup, self.config)
