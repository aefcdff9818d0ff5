"""Report jobs compute and write the lines once, in tasks whose size doesn't follow the log."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from pickkpi.plans import daily_run

DAYS = [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]


@pytest.fixture()
def lines(spark):
    """Made-up lines of two days."""
    rows = [(DAYS[i % 2], i, f"S{i}", f"C{i}", f"O{i}") for i in range(400)]
    return spark.createDataFrame(rows, "pick_date date, n int, stop_id string, container_id string, order_id string")


def test_staged_lines_are_computed_once(spark, lines, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(n):
        computed.add(1)
        return n

    counted = lines.withColumn("n", F.udf(count, "int")("n"))
    staged = daily_run.stage_detail(counted, str(tmp_path / "detail"))
    assert sorted(staged.collect()) == sorted(lines.collect())
    assert computed.value == 400
