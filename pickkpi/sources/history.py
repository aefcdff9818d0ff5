"""KPI history: the stored hourly KPI rows of every report run.

History is a dataset partitioned by ``pick_year`` (the year of ``pick_date``).
Writing replaces each year it touches whole and leaves the others alone, so a
daily run rewrites one year, not the whole history. Parquet is the default;
CSV uses ``;`` both ways and keeps timestamps to the microsecond.

Plain Parquet has no transactions, so one writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickkpi import schemas
from pickkpi.session import checkpoint_root

YEAR_COLUMN = "pick_year"
FORMATS = ("parquet", "csv")
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


class HistoryFormatError(ValueError):
    """The history location names a format the engine does not read or write."""


def history_format(path: str, fmt: str | None = None) -> str:
    """``parquet`` or ``csv``, from the explicit format or the path's suffix."""
    if fmt:
        kind = fmt.lower()
    else:
        name = path.rstrip("/").rsplit("/", 1)[-1]
        kind = name.rsplit(".", 1)[1].lower() if "." in name else "parquet"
    if kind not in FORMATS:
        raise HistoryFormatError(f"Unsupported history format: {kind}")
    return kind


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.KPI_HISTORY)


def read_history(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Stored history rows, unchanged; a missing location is an empty history."""
    kind = history_format(path, fmt)
    reader = spark.read.schema(schemas.KPI_HISTORY)
    try:
        if kind == "csv":
            df = reader.options(**CSV_OPTIONS).csv(path)
        else:
            df = reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return empty_history(spark)
        raise
    return df.select(*schemas.KPI_HISTORY.fieldNames())


def write_history_years(rows: DataFrame, path: str, fmt: str | None = None) -> None:
    """Write ``rows`` partitioned by year, replacing each written year whole.

    ``rows`` must hold every row of each year it touches: a year present in
    ``rows`` loses whatever it stored before. Callers that read the same
    location materialise ``rows`` first (see ``HistoryStore.replace_years``).
    """
    kind = history_format(path, fmt)
    out = rows.select(*schemas.KPI_HISTORY.fieldNames()).withColumn(YEAR_COLUMN, F.year("pick_date"))
    writer = (
        out.repartition(YEAR_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(YEAR_COLUMN)
    )
    if kind == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


class HistoryStore:
    """A year-partitioned history location with read, import and upsert."""

    def __init__(self, spark: SparkSession, path: str, fmt: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = history_format(self.path, fmt)

    def read(self) -> DataFrame:
        return read_history(self.spark, self.path, self.fmt)

    def replace_years(self, rows: DataFrame) -> None:
        """Replace every year present in ``rows`` with exactly ``rows``' rows of it.

        The rows are checkpointed to the session's checkpoint folder first, so
        a plan that reads this store is not broken by its own overwrite and
        a lost executor does not force a re-read of overwritten files.
        """
        checkpoint_root(self.spark)
        frozen = rows.checkpoint(eager=True)
        write_history_years(frozen, self.path, self.fmt)

    def import_rows(self, rows: DataFrame) -> None:
        """Load history rows (such as a flat legacy history table) into the store."""
        self.replace_years(rows)


def year_of(column: str = "pick_date") -> F.Column:
    return F.year(F.col(column)).cast(T.IntegerType())
