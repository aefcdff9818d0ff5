"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pickkpi.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later steps read the files, so a lost executor costs a re-read instead of
    the steps before. The files go when the session's JVM ends.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    delete_at_exit(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_at_exit(df: DataFrame, path: str) -> None:
    """Have the file system drop a folder that this run wrote when the JVM ends."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
