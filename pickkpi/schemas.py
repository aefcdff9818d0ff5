"""Declared schemas of every table the engine reads or writes.

Inputs are always read with these schemas, never inferred, so an id such as
``01`` stays text and a missing column fails early.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PICK_LOG = _struct(
    ("pick_id", L),
    ("company", S),
    ("corp_group", S),
    ("site", S),
    ("storage_zone", S),
    ("status", S),
    ("date_key", S),
    ("time_key", S),
    ("rack", S),
    ("slot", S),
    ("level_code", S),
    ("article_id", S),
    ("quantity", D),
    ("container_id", S),
    ("pick_list_id", S),
    ("package_id", S),
    ("stop_id", S),
    ("order_id", S),
    ("route", S),
    ("logged_at", T.TimestampType()),
)

ARTICLE_MASTER = _struct(
    ("article_id", S),
    ("company", S),
    ("corp_group", S),
    ("description", S),
    ("order_unit", S),
    ("piece_cm3", D),
    ("pack_cm3", D),
    ("pack_size", D),
)

ROUTE_LOOKUP = _struct(
    ("route_key", S),
    ("shelf_metres", D),
    ("route_category", S),
)

REPORT_RUNS = _struct(
    ("run_id", L),
    ("run_at", T.TimestampType()),
    ("area", S),
    ("triggered_by", S),
)

# The nine hourly KPIs in report order; the first four are rounded to two
# decimals, the ratios to four.
HOURLY_VALUE_KPIS = ("volume_per_line", "picks_per_line", "lines_per_pick_list", "lines_per_stop")
HOURLY_RATIO_KPIS = (
    "utilisation",
    "unpacked_share",
    "key_account_share",
    "shuttle_share",
    "straggler_share",
)
HOURLY_KPIS = HOURLY_VALUE_KPIS + HOURLY_RATIO_KPIS

HOURLY_MATRIX = _struct(
    ("hist_id", S),
    ("hour_from", I),
    ("hour_to", I),
    *[(k, D) for k in HOURLY_KPIS],
    ("pick_date", T.DateType()),
    ("area", S),
)

KPI_HISTORY = T.StructType(HOURLY_MATRIX.fields + [T.StructField("written_at", T.TimestampType(), True)])

# The eight daily KPIs in report order.
DAILY_KPIS = (
    "line_count",
    "volume_per_line",
    "picks_per_line",
    "lines_per_container",
    "lines_per_stop",
    "volume_per_container",
    "utilisation",
    "unpacked_share",
)

# Compared KPIs and the history column each one is matched to; the
# container KPI has no hourly history.
COMPARED_KPIS = (
    ("volume_per_line", "volume_per_line"),
    ("picks_per_line", "picks_per_line"),
    ("lines_per_container", None),
    ("lines_per_stop", "lines_per_stop"),
    ("utilisation", "utilisation"),
    ("unpacked_share", "unpacked_share"),
)

# Text columns of an extracted pick line; NULL becomes '' after de-duplication.
LINE_TEXT_COLUMNS = (
    "pick_minute",
    "site",
    "storage_zone",
    "rack",
    "slot",
    "level_code",
    "article_id",
    "description",
    "container_id",
    "pick_list_id",
    "package_id",
    "stop_id",
    "order_id",
    "route",
    "order_unit",
)

PICK_LINE_COLUMNS = (
    "pick_date",
    "pick_hour",
    "pick_minute",
    "site",
    "storage_zone",
    "rack",
    "slot",
    "level_code",
    "article_id",
    "description",
    "quantity",
    "piece_cm3",
    "pack_cm3",
    "container_id",
    "pick_list_id",
    "package_id",
    "stop_id",
    "order_id",
    "pack_size",
    "route",
    "order_unit",
)

ENRICHED_EXTRA_COLUMNS = (
    "area",
    "area_no",
    "container_order_key",
    "stop_list_key",
    "volume_l",
    "level_value",
    "picks",
    "unpacked",
    "shelf_metres",
    "route_category",
)

DAILY_SUMMARY = T.StructType([
    T.StructField("pick_date", T.DateType()),
    T.StructField("area", S),
    T.StructField("ordinal", I),
    T.StructField("metric", S),
    T.StructField("value", D),
])

TOTALS_BY_HOUR = T.StructType([
    T.StructField("pick_date", T.DateType()),
    T.StructField("pick_hour", I),
    T.StructField("line_count", L),
    T.StructField("total_quantity", D),
    T.StructField("total_volume_l", D),
    T.StructField("container_count", L),
    T.StructField("order_count", L),
])
