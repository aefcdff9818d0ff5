"""Streams over many small files: few micro-batches, whole days, few files a day."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from pickkpi import schemas
from pickkpi.streaming import ingest, live_kpis

DAYS = ("20250303", "20250304", "20250305")


def arrive(spark, folder, ids, files):
    """Write one made-up pick row per id, dealt over ``files`` files."""
    rows = [(i, "002", "999", "GSL", "A1", "OK", DAYS[i % 3], "101500", "1", "1", "E0000012", "100000001", 1.0,
             f"B{i}", "L1", f"P{i}", "1", f"4{i}", "0101", dt.datetime(2025, 3, 6)) for i in ids]
    spark.createDataFrame(rows, schemas.PICK_LOG).repartition(files).write.mode("append").parquet(folder)


def test_small_files_are_landed_together(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / x) for x in ("source", "table", "checkpoint"))
    for step, ids in enumerate((range(600), range(600, 900)), start=1):
        arrive(spark, source, ids, files=6)
        ingest.land_pick_log(spark, source, table, checkpoint)
        assert len(glob.glob(f"{checkpoint}/commits/[0-9]*")) == step
    assert sorted(r.pick_id for r in ingest.read_landed(spark, table).select("pick_id").collect()) == list(range(900))


def live_totals(spark, tmp_path):
    master = spark.createDataFrame([], schemas.ARTICLE_MASTER)
    lookup = spark.createDataFrame([], "route_key string, shelf_metres double, route_category string")
    live = live_kpis.LiveTable(spark, str(tmp_path / "state"), master, lookup, live_kpis.totals_by_hour_of())
    for ids in (range(600), range(600, 900)):
        arrive(spark, str(tmp_path / "source"), ids, files=6)
        live.run_available(str(tmp_path / "source"), str(tmp_path / "checkpoint"))
    return live


def test_live_days_take_small_files_together_and_count_late_rows(spark, tmp_path):
    live = live_totals(spark, tmp_path)
    assert [r.line_count for r in live.read(schemas.TOTALS_BY_HOUR).collect()] == [300, 300, 300]
    for day in DAYS:
        assert len(glob.glob(f"{live.rows_dir}/date_key={day}/batch=*")) == 2


def test_a_live_day_is_kept_in_few_files(spark, tmp_path):
    live = live_totals(spark, tmp_path)
    for day in DAYS:
        assert len(glob.glob(f"{live.rows_dir}/date_key={day}/batch=0/*.parquet")) <= ingest.TASKS_PER_DAY
    assert len(glob.glob(f"{live.table_dir}/pick_date=*/*.parquet")) == len(DAYS)


def test_a_live_batch_is_read_once(spark, tmp_path):
    arrive(spark, str(tmp_path / "source"), range(60), files=1)
    read = spark.sparkContext.accumulator(0)

    def count(key):
        read.add(1)
        return key

    batch = spark.read.schema(schemas.PICK_LOG).parquet(str(tmp_path / "source"))
    master = spark.createDataFrame([], schemas.ARTICLE_MASTER)
    lookup = spark.createDataFrame([], "route_key string, shelf_metres double, route_category string")
    live = live_kpis.LiveTable(spark, str(tmp_path / "state"), master, lookup, live_kpis.totals_by_hour_of())
    live.process_batch(batch.withColumn("date_key", F.udf(count)("date_key")), 0)
    assert [r.line_count for r in live.read(schemas.TOTALS_BY_HOUR).collect()] == [20, 20, 20]
    assert read.value == 60
