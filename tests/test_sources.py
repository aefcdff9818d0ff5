"""Route lookup validation, history store round trips and pick_id range reads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pickkpi import schemas
from pickkpi.operators import history
from pickkpi.operators.enrich import enrich_pick_lines
from pickkpi.sources.history import HistoryFormatError, HistoryStore, read_history
from pickkpi.sources.route_lookup import RouteLookupError, read_route_lookup, validate_route_lookup
from tests.test_plans import plan_text
from tests.test_report_example import history_rows, lines_frame


def write_csv(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_lookup_csv_keeps_keys_as_text(spark, scratch_dir):
    path = write_csv(os.path.join(scratch_dir, "lookup.csv"), "route_key,shelf_metres,route_category\n01,12.5,GK\n7,3,P\n")
    lookup = read_route_lookup(spark, path)
    assert sorted(r.route_key for r in lookup.collect()) == ["01", "7"]
    lines = enrich_pick_lines(lines_frame(spark, [(8, "B1", "L1", "K1", 1.0, 2.0, 1.0, 1.0, "E0000001", "0101")]),
                              lookup)
    assert lines.first().route_category == "GK" and lines.first().shelf_metres == 12.5


def test_lookup_without_category_column(spark, scratch_dir):
    path = write_csv(os.path.join(scratch_dir, "lookup.csv"), "route_key,shelf_metres\n01,12.5\n")
    lookup = read_route_lookup(spark, path)
    assert lookup.first().route_category is None


def test_lookup_missing_columns_are_named_sorted(spark):
    raw = spark.createDataFrame([("x",)], "other string")
    with pytest.raises(RouteLookupError, match="route_key, shelf_metres"):
        validate_route_lookup(raw)


def test_lookup_repeated_key_fails(spark):
    raw = spark.createDataFrame([("01", 1.0), ("01", 2.0)], "route_key string, shelf_metres double")
    with pytest.raises(RouteLookupError, match="repeated"):
        validate_route_lookup(raw)


def test_lookup_missing_or_empty_gives_no_rows_and_keeps_lines(spark, scratch_dir):
    assert read_route_lookup(spark, None).count() == 0
    missing = read_route_lookup(spark, os.path.join(scratch_dir, "nope.parquet"))
    assert missing.count() == 0
    lines = enrich_pick_lines(lines_frame(spark), missing)
    assert lines.count() == 6 and lines.where(F.col("route_category").isNotNull()).count() == 0


def test_lookup_unknown_format_fails(spark, scratch_dir):
    path = write_csv(os.path.join(scratch_dir, "lookup.txt"), "x")
    with pytest.raises(RouteLookupError, match="Unsupported"):
        read_route_lookup(spark, path)


def test_history_missing_is_empty_and_unknown_format_fails(spark, scratch_dir):
    assert read_history(spark, os.path.join(scratch_dir, "none.parquet")).count() == 0
    assert read_history(spark, os.path.join(scratch_dir, "none.parquet")).schema == schemas.KPI_HISTORY
    with pytest.raises(HistoryFormatError):
        read_history(spark, os.path.join(scratch_dir, "history.xlsx"))


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_history_round_trip_and_year_replacement(spark, scratch_dir, fmt):
    store = HistoryStore(spark, os.path.join(scratch_dir, f"history.{fmt}"))
    rows = history_rows(spark, [(dt.date(2023, 5, 2), 1.25), (dt.date(2024, 5, 2), None), (dt.date(2024, 5, 3), 3.0)])
    rows = rows.withColumn("written_at", F.lit(dt.datetime(2024, 5, 4, 6, 1, 2, 345678)))
    store.replace_years(rows)
    back = sorted(store.read().collect())
    assert back == sorted(rows.collect())
    # Replacing 2024 keeps 2023 untouched and drops 2024's old rows.
    store.replace_years(history_rows(spark, [(dt.date(2024, 6, 1), 9.0)]))
    days = sorted(r.pick_date for r in store.read().collect())
    assert days == [dt.date(2023, 5, 2), dt.date(2024, 6, 1)]


def test_dedup_keeps_latest_row_whole(spark):
    old = history_rows(spark, [(dt.date(2024, 5, 2), 1.0)])
    newer = old.withColumn("volume_per_line", F.lit(None).cast("double")).withColumn(
        "written_at", F.lit(dt.datetime(2025, 1, 1)))
    got = history.dedup_latest(old.unionByName(newer)).collect()
    assert len(got) == 1 and got[0].volume_per_line is None


def test_upsert_new_rows_win_and_repeat_is_idempotent(spark):
    old = history_rows(spark, [(dt.date(2024, 5, 2), 1.0), (dt.date(2024, 5, 3), 2.0)])
    new = history_rows(spark, [(dt.date(2024, 5, 2), 5.0)]).withColumn("written_at", F.lit(None).cast("timestamp"))
    once = history.upsert(old, new)
    twice = history.upsert(once, new)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.hist_id: r.volume_per_line for r in once.collect()} == {
        "2024-05-02_MOK_0_1": 5.0, "2024-05-03_MOK_1_2": 2.0}


def test_lookup_single_null_key_passes_and_two_fail(spark):
    one = spark.createDataFrame([(None, 1.0), ("01", 2.0)], "route_key string, shelf_metres double")
    assert validate_route_lookup(one).count() == 2
    two = spark.createDataFrame([(None, 1.0), (None, 2.0)], "route_key string, shelf_metres double")
    with pytest.raises(RouteLookupError, match="NULL"):
        validate_route_lookup(two)


def test_lookup_over_the_broadcast_threshold_is_joined_by_shuffle(spark, tmp_path):
    raw = spark.createDataFrame([("01", 1.0), ("02", 2.0)], "route_key string, shelf_metres double")
    raw.write.parquet(str(tmp_path / "lookup"))
    lookup = validate_route_lookup(spark.read.parquet(str(tmp_path / "lookup")))
    small = enrich_pick_lines(lines_frame(spark), lookup)
    assert "BroadcastHashJoin" in plan_text(small)
    rows = sorted(small.collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = enrich_pick_lines(lines_frame(spark), lookup)
        assert "BroadcastHashJoin" not in plan_text(large)
        assert sorted(large.collect()) == rows
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
