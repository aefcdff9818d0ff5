"""Continuous landing of the pick log into a table partitioned by ``date_key``.

The stream reads pick-log files as they arrive in ``source_dir`` (oldest
first) with the declared schema and appends them with Spark's file sink. The
sink commits each micro-batch in its metadata log and the checkpoint records
the files already read, so a stop at any point followed by a restart neither
loses nor repeats a row. Readers see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickkpi import schemas

# Size of the files a micro-batch takes together. Every batch has fixed costs
# and reopens the days it touches, so their number follows the bytes that
# arrive, not the number of files they are spread over.
BATCH_BYTES = 1 << 30

TASKS_PER_DAY = 4


def pick_log_stream(spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The arriving pick log as a stream; a micro-batch takes the oldest waiting files up to ``batch_bytes``."""
    return (
        spark.readStream.schema(schemas.PICK_LOG)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_dir)
    )


def cluster_by_day(rows: DataFrame) -> DataFrame:
    """The rows dealt so that few tasks hold a day, and so write few files for it; a busy day still has several."""
    return rows.repartition("date_key", F.pmod("pick_id", F.lit(TASKS_PER_DAY)))


def land_pick_log(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                  batch_bytes: int = BATCH_BYTES) -> None:
    """Land everything that has arrived so far, then stop (``availableNow``).

    Run it on a schedule, or with a processing-time trigger for a
    continuously running job; either way a restart resumes from the checkpoint.
    """
    query = (
        cluster_by_day(pick_log_stream(spark, source_dir, batch_bytes))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("date_key")
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed table, committed files only, in the pick-log column order."""
    return spark.read.schema(schemas.PICK_LOG).parquet(table_dir).select(*schemas.PICK_LOG.fieldNames())
