"""Data-quality views over pick lines and the article master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickkpi.config import Scope
from pickkpi.functions.dates import is_full_date_key
from pickkpi.functions.measures import level_value, route_key
from pickkpi.operators.enrich import lookup_join_side


def unmatched_articles(lines: DataFrame, article_master: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Articles on lines without a master record for the reported company and group."""
    keys = article_master.where(
        (F.col("company") == scope.company) & (F.col("corp_group") == scope.corp_group)
    ).select("article_id").distinct()
    return lines.join(keys, "article_id", "left_anti").groupBy("article_id").agg(F.count(F.lit(1)).alias("lines"))


def unmatched_routes(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Route prefixes on lines that the lookup does not know, '' included."""
    keyed = lines.select(route_key("route").alias("route_key"))
    return (
        keyed.join(lookup_join_side(lookup).select("route_key"), "route_key", "left_anti")
        .groupBy("route_key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def level_code_rejects(lines: DataFrame) -> DataFrame:
    """Level codes whose tail is not a number, with their line counts."""
    return (
        lines.where(level_value("level_code").isNull())
        .groupBy("level_code")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def article_master_conflicts(article_master: DataFrame) -> DataFrame:
    """Master keys held by more than one row, with their distinct pack sizes."""
    return (
        article_master.groupBy("article_id", "company", "corp_group")
        .agg(F.count(F.lit(1)).alias("master_rows"), F.count_distinct("pack_size").alias("pack_sizes"))
        .where(F.col("master_rows") > 1)
    )


#: One to six digits that, padded to six, are a time of day.
TIME_KEY = r"^[0-9]{1,6}\z"
TIME_OF_DAY = r"^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def row_faults(scoped: DataFrame, article_master: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``faults`` to every raw row: what keeps it from counting in full, comma-separated, or ``''``.

    In this order: date, time, quantity, level, article (no master record
    under the row's company and group) and route (prefix not in the lookup). A
    missing value is a fault.
    """
    keys = ["article_id", "company", "corp_group"]
    known_articles = article_master.select(*keys).distinct().withColumn("_article", F.lit(True))
    known_routes = lookup.select("route_key").distinct().withColumn("_route", F.lit(True))
    joined = scoped.withColumn("route_key", route_key("route")).join(known_articles, keys, "left").join(known_routes, "route_key", "left")
    time = F.col("time_key").rlike(TIME_KEY) & F.lpad("time_key", 6, "0").rlike(TIME_OF_DAY)
    fine = {
        "date": is_full_date_key("date_key") & (F.length("date_key") == 8),
        "time": time,
        "quantity": F.col("quantity").isNotNull(),
        "level": level_value("level_code").isNotNull(),
        "article": F.col("_article"),
        "route": F.col("_route"),
    }
    faults = F.concat_ws(",", *[F.when(~F.coalesce(ok, F.lit(False)), name) for name, ok in fine.items()])
    return joined.select(*scoped.columns, faults.alias("faults"))
