"""Scalar functions on small made-up rows, including the awkward inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pickkpi.functions import dates as D
from pickkpi.functions import measures as M


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_decode_pick_time(spark):
    df = one_col(spark, ["5", "93015", "235959", None, "9a3015"])
    assert column(df, D.decode_pick_hour("x")) == [0, 9, 23, None, None]
    assert column(df, D.decode_pick_minute("x")) == ["00", "30", "59", None, None]


def test_decode_pick_date(spark):
    df = one_col(spark, ["20250102", "202501", "20250230", "0", None, "2025013"])
    assert column(df, D.decode_pick_date("x")) == [dt.date(2025, 1, 2), None, None, None, None, dt.date(2025, 1, 30)]
    assert column(df, D.is_full_date_key("x")) == [True, False, False, False, False, False]


def test_business_date(spark):
    # Monday, Tuesday and Sunday runs.
    runs = [dt.datetime(2025, 1, 6, 5, 45), dt.datetime(2025, 1, 7, 5, 45), dt.datetime(2025, 1, 5, 5, 45)]
    df = one_col(spark, runs, "timestamp")
    assert column(df, D.business_date("x")) == [dt.date(2025, 1, 3), dt.date(2025, 1, 6), dt.date(2025, 1, 4)]


def test_prev_year_same_day_clamps_leap_day(spark):
    df = one_col(spark, [dt.date(2024, 2, 29), dt.date(2025, 3, 1)], "date")
    assert column(df, D.prev_year_same_day("x")) == [dt.date(2023, 2, 28), dt.date(2024, 3, 1)]


def test_level_value_accepts_plain_decimals_only(spark):
    df = one_col(spark, ["E0000012", "E0000000", "X", "", "12d", "1,5", "NaN", "BODEN-0000024", "E-000003", None])
    assert column(df, M.level_value("x")) == [12.0, 0.0, None, None, None, None, None, 24.0, -3.0, None]


def test_parse_decimal_rejects_spark_only_forms(spark):
    df = one_col(spark, ["12d", "12F", "inf", "1e3", " 12", "1.50", "-2"])
    assert column(df, M.parse_decimal("x")) == [None, None, None, None, None, 1.5, -2.0]


@pytest.mark.parametrize(
    "q, p, piece, pack, expected",
    [
        (4.0, 10.0, 500.0, 6000.0, 2.0),  # below a pack: piece volume
        (20.0, 10.0, 500.0, 6000.0, 12.0),  # two packs
        (5.0, 0.0, 500.0, 6000.0, None),  # zero pack size on the pack branch
        (-1.0, 0.0, 500.0, 6000.0, -0.5),  # negative quantity stays below a zero pack
        (5.0, None, 500.0, 6000.0, None),
        (None, 10.0, 500.0, 6000.0, None),
    ],
)
def test_line_volume(spark, q, p, piece, pack, expected):
    df = spark.createDataFrame([(q, p, piece, pack)], "q double, p double, piece double, pack double")
    got = df.select(M.line_volume("q", "p", "piece", "pack")).first()[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize(
    "q, p, v, picks, flag",
    [
        (4.0, 10.0, 1.0, 4.0, "ja"),
        (20.0, 10.0, 10.0, 2.0, "nein"),
        (10.0, 10.0, 0.0, 10.0, "ja"),  # size 0 below the pack size; the flag treats p/0 as opened
        (10.0, 0.0, 0.0, None, "nein"),  # size 0 not below a zero pack: no picks, 0/0 is not opened
        (5.0, None, 1.0, None, None),  # article without master data
        (5.0, 6.0, None, None, None),  # level code without a number
    ],
)
def test_picks_and_flag(spark, q, p, v, picks, flag):
    df = spark.createDataFrame([(q, p, v)], "q double, p double, v double")
    row = df.select(M.line_picks("q", "p", "v"), M.unpacked_flag("p", "v")).first()
    assert row[0] == picks
    assert row[1] == flag


def test_round_half_even(spark):
    df = one_col(spark, [0.125, 1.015, 0.135, 2.5, None], "double")
    assert column(df, M.round_half_even("x", 2)) == [0.12, 1.02, 0.14, 2.5, None]


def test_relative_delta_and_safe_ratio(spark):
    df = spark.createDataFrame([(4.55, 5.0), (1.0, 0.0), (None, 2.0), (2.0, None)], "c double, r double")
    got = column(df, M.relative_delta("c", "r"))
    assert got[0] == pytest.approx(-0.09)
    assert got[1:] == [None, None, None]


def test_keys_keep_empty_parts(spark):
    df = spark.createDataFrame([("B1", "7", "K1", "L1"), ("", "", None, "L2")], "c string, o string, s string, l string")
    assert column(df, M.container_order_key("c", "o")) == ["B1_7_1", "__1"]
    assert column(df, M.stop_list_key("s", "l")) == ["K1_L1", "_L2"]


def test_route_key(spark):
    df = one_col(spark, ["0101", "7", "", "A123"])
    assert column(df, M.route_key("x")) == ["01", "7", "", "A1"]


def test_no_python_udfs_in_line_measures(spark):
    df = spark.createDataFrame([(1.0, 2.0, "E0000001")], "q double, p double, lc string")
    plan = df.select(M.line_picks("q", "p", M.level_value("lc")), F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_a_line_feed_after_a_number_is_no_number(spark):
    df = one_col(spark, ["9301\n", "E000012\n", "20250102\n"])
    assert column(df, D.decode_pick_hour("x")) == column(df, D.decode_pick_minute("x")) == [None] * 3
    assert column(df, M.level_value("x")) == column(df, M.parse_decimal("x")) == [None] * 3
    assert column(df, D.is_full_date_key("x")) == [False] * 3


def test_every_value_counts_in_a_sum_in_any_order(spark):
    values = [1e17, 0.1, -3e16, 0.2, 5e20, 0.3, -5e20, None]
    for order in (values, values[::-1], sorted(values, key=str)):
        total = one_col(spark, order, "double").coalesce(1).select(M.exact_sum("x")).first()[0]
        assert total == 7e16 + 0.6
    sums = lambda v: one_col(spark, v, "double").select(M.exact_sum("x")).first()[0]
    assert sums([1e300, 1e300, 1.0]) == 2e300 and str(sums([float("nan"), 1.0])) == "nan" and sums([None]) is None


def test_equal_means_at_a_midpoint_round_alike(spark):
    df = one_col(spark, [1.005, 3.015 / 3, (0.335 * 3) / 1, 1.0050000005, 1.00501, 0.125, -1.005], "double")
    assert column(df, M.round_half_even("x", 2)) == [1.0, 1.0, 1.0, 1.0, 1.01, 0.12, -1.0]
