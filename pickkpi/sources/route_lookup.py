"""The route lookup: route prefix to shelf metres and route category.

The lookup is a small operator-maintained file (CSV or Parquet). It must
have ``route_key`` and ``shelf_metres``; ``route_category`` is optional. Keys
stay text exactly as stored, so ``07`` and ``7`` are different keys. A
repeated key would attach two rows to one line, so it fails the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickkpi import schemas

# A number as a text file writes it: optional sign, digits with an optional
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


REQUIRED = ("route_key", "shelf_metres")


class RouteLookupError(ValueError):
    """The route lookup is malformed."""


def parse_number(text: Column) -> Column:
    """A number written as text, NULL when it is not one."""
    return F.when(F.trim(text).rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def empty_lookup(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.ROUTE_LOOKUP)


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt.lower()
    tail = path.rstrip("/").rsplit(".", 1)
    return tail[1].lower() if len(tail) == 2 else "parquet"


def read_route_lookup(spark: SparkSession, path: str | None, fmt: str | None = None) -> DataFrame:
    """Read, check and type the lookup; an empty or missing path gives no rows."""
    if not path:
        return empty_lookup(spark)
    kind = _format_of(path, fmt)
    try:
        if kind == "csv":
            raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        elif kind == "parquet":
            raw = spark.read.parquet(path)
        else:
            raise RouteLookupError(f"Unsupported lookup file format: {kind}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return empty_lookup(spark)
        raise
    return validate_route_lookup(raw)


def validate_route_lookup(raw: DataFrame) -> DataFrame:
    """Check the columns by name, type them and reject repeated keys.

    The check is one small aggregate over the lookup that runs as soon as the
    lookup is loaded, before any pick line is read.
    """
    missing = sorted(set(REQUIRED) - set(raw.columns))
    if missing:
        raise RouteLookupError(f"Lookup file missing columns: {', '.join(missing)}")
    category = F.col("route_category").cast("string") if "route_category" in raw.columns else F.lit(None).cast("string")
    if isinstance(raw.schema["shelf_metres"].dataType, T.StringType):
        shelf = parse_number(F.col("shelf_metres"))
    else:
        shelf = F.col("shelf_metres").cast("double")
    typed = raw.select(
        F.col("route_key").cast("string").alias("route_key"),
        shelf.alias("shelf_metres"),
        category.alias("route_category"),
    )
    rows, keyed, keys = typed.agg(F.count(F.lit(1)), F.count("route_key"), F.count_distinct("route_key")).first()
    if keyed != keys or rows - keyed > 1:
        repeated = typed.groupBy("route_key").count().where(F.col("count") > 1).limit(5).collect()
        shown = ", ".join("NULL" if r["route_key"] is None else repr(r["route_key"]) for r in repeated)
        raise RouteLookupError(f"Route lookup has repeated route_key values: {shown}")
    return typed
