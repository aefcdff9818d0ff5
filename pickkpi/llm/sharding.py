"""Rendezvous hashing of record keys over weighted shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickkpi.llm.storage import stored


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins the key: the least ``-ln(u) / weight`` over all shards.

    ``u`` in (0, 1) depends on the key and the shard alone, so another shard
    only takes the keys it wins and moves no others, and a shard receives keys
    in proportion to its weight. A null key counts as one key of its own.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("Every shard needs a weight above zero")
    draws = []
    for shard, weight in sorted(weights.items()):
        # The top 53 bits of the hash fill a double exactly; the half keeps u off 0.
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.ln(u) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"] if len(draws) > 1 else draws[0]["shard"]


def place_in_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without a gap, in column ``slot``.

    The rows are written once with the number of their task. A shard's slots
    are then counted per task and shifted by what earlier tasks hold, so no
    task ever sees a whole shard. An existing ``slot`` column is replaced.
    """
    rows = stored(
        rows.drop(slot).withColumns({"_task": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}), "shards"
    )
    held = rows.groupBy("_task", shard).count()
    before = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = held.select("_task", F.col(shard).alias("_shard"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    in_task = Window.partitionBy("_task", shard).orderBy("_seq")
    numbered = rows.withColumn("_nth", F.row_number().over(in_task) - 1)
    same = (numbered["_task"] == first["_task"]) & numbered[shard].eqNullSafe(first["_shard"])
    return numbered.join(first, same).select(
        *[numbered[c] for c in rows.columns if c not in ("_task", "_seq")], (F.col("_first") + F.col("_nth")).cast("long").alias(slot)
    )
