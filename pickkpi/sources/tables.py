"""Locating the warehouse tables of one snapshot folder.

A snapshot folder holds one Parquet dataset per table, named after it
(``pick_log.parquet``, ``article_master.parquet``, ...). Every table is read
with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pickkpi import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def pick_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pick_log", schemas.PICK_LOG)


def article_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_master", schemas.ARTICLE_MASTER)


def report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_runs", schemas.REPORT_RUNS)


def kpi_history_path(tables_dir: str) -> str:
    return table_path(tables_dir, "kpi_history")


def route_lookup_path(tables_dir: str) -> str:
    return table_path(tables_dir, "route_lookup")
