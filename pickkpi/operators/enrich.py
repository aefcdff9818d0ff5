"""Business columns of every pick line: area, keys, volume, picks, flag, route data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickkpi import schemas
from pickkpi.config import DEFAULT_CONFIG, ReportConfig
from pickkpi.functions import measures as M


def add_line_measures(lines: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Area tags, the two composite keys, volume, level value, picks and flag."""
    level = M.level_value("level_code")
    return lines.withColumns(
        {
            "area": F.lit(config.area),
            "area_no": F.lit(config.area_no),
            "container_order_key": M.container_order_key("container_id", "order_id", config.area_no),
            "stop_list_key": M.stop_list_key("stop_id", "pick_list_id"),
            "volume_l": M.line_volume("quantity", "pack_size", "piece_cm3", "pack_cm3"),
            "level_value": level,
        }
    ).withColumns(
        {
            "picks": M.line_picks("quantity", "pack_size", "level_value"),
            "unpacked": M.unpacked_flag("pack_size", "level_value", config.flag_yes, config.flag_no),
        }
    )


def lookup_join_side(lookup: DataFrame) -> DataFrame:
    """The lookup's join columns as the build side of the route join.

    Spark's size statistics choose between broadcast and shuffle.
    """
    return lookup.select("route_key", "shelf_metres", "route_category")


def join_route_lookup(lines: DataFrame, lookup: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                      keep_route_key: bool = False) -> DataFrame:
    """Shelf metres and category of the lookup row whose key equals the route's first two characters."""
    keyed = lines.withColumn("route_key", M.route_key("route"))
    joined = keyed.join(lookup_join_side(lookup), "route_key", "left")
    return joined if keep_route_key else joined.drop("route_key")


def enrich_pick_lines(lines: DataFrame, lookup: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every extracted line with its ten business columns; the row count is unchanged."""
    measured = add_line_measures(lines, config)
    routed = join_route_lookup(measured, lookup, config)
    return routed.select(*schemas.PICK_LINE_COLUMNS, *schemas.ENRICHED_EXTRA_COLUMNS)
