"""Live KPI tables kept current while pick rows arrive.

Each micro-batch (``foreachBatch``) does three things:

1. lands its raw rows under ``<state>/rows/date_key=.../batch=<id>``, replacing
   that batch's folders, so a replayed batch writes the same files again;
2. finds the pick days it touches (rows may arrive days late);
3. recomputes the KPI table for those days from every landed row of them and
   replaces those days' partitions of ``<state>/table``.

Recomputing whole days keeps every KPI exact: distinct counts, the collapse
of copies that arrive apart and the hour spine need the day's full set of
lines, which a running aggregate cannot give. A batch costs the days it
touches, not the whole history, and late rows simply reopen their day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickkpi import schemas
from pickkpi.config import DEFAULT_CONFIG, ReportConfig
from pickkpi.functions.dates import decode_pick_date
from pickkpi.operators import kpis
from pickkpi.operators.enrich import enrich_pick_lines
from pickkpi.operators.extract import extract_pick_lines
from pickkpi.sources.pick_log import small_tasks
from pickkpi.streaming.ingest import BATCH_BYTES, cluster_by_day, pick_log_stream

BATCH_COLUMN = "batch"

# A KPI table over the enriched lines of some days, with a ``pick_date`` column.
KpiOf = Callable[[DataFrame], DataFrame]


def hourly_matrix_of(config: ReportConfig = DEFAULT_CONFIG) -> KpiOf:
    return lambda lines: kpis.hourly_matrix(lines, None, config)


def daily_summary_of(config: ReportConfig = DEFAULT_CONFIG) -> KpiOf:
    return lambda lines: kpis.daily_summary(lines, None, config)


def totals_by_hour_of() -> KpiOf:
    return kpis.totals_by_hour


class LiveTable:
    """A KPI table over a pick-log stream, recomputed per touched day."""

    def __init__(self, spark: SparkSession, state_dir: str, article_master: DataFrame, route_lookup: DataFrame,
                 kpi_of: KpiOf, config: ReportConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.article_master = article_master
        self.route_lookup = route_lookup
        self.kpi_of = kpi_of
        self.config = config

    @property
    def rows_dir(self) -> str:
        return f"{self.state_dir}/rows"

    @property
    def table_dir(self) -> str:
        return f"{self.state_dir}/table"

    def _landed(self) -> DataFrame:
        landed = T.StructType(schemas.PICK_LOG.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        return self.spark.read.schema(landed).parquet(self.rows_dir)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*schemas.PICK_LOG.fieldNames()).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        (cluster_by_day(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_key", BATCH_COLUMN).parquet(self.rows_dir))
        # The touched keys are at most one per calendar day; as an IN list on
        # the partition column they prune the landed rows to those days. They
        # are read off the batch's folders, as reading the batch itself again
        # would take all its columns.
        landed = self._landed()
        arrived = landed.where((F.col(BATCH_COLUMN) == batch_id) & decode_pick_date("date_key").isNotNull())
        touched = [r[0] for r in arrived.select("date_key").distinct().collect()]
        if not touched:
            return
        day_rows = landed.where(F.col("date_key").isin(touched)).select(*schemas.PICK_LOG.fieldNames())
        with small_tasks(day_rows):
            lines = extract_pick_lines(day_rows, self.article_master, self.config.scope)
            table = self.kpi_of(enrich_pick_lines(lines, self.route_lookup, self.config))
            # A day has a few rows; together they make one file.
            (table.repartition(self.spark.sparkContext.defaultParallelism, "pick_date")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("pick_date").parquet(self.table_dir))

    def run_available(self, source_dir: str, checkpoint_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
        """Process everything that has arrived, then stop; a restart resumes."""
        query = (
            pick_log_stream(self.spark, source_dir, batch_bytes)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read(self, schema: T.StructType) -> DataFrame:
        """The table as it stands: the latest recomputation of every day seen."""
        return self.spark.read.schema(schema).parquet(self.table_dir).select(*schema.fieldNames())
