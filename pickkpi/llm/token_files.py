"""Token ids as ORC files: run-length encoded integers, row indexes and Bloom filters on the document id."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pickkpi.llm.tokens import encoder


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", stripe_mb: int = 64) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending order of ``id_col``.

    Each file holds one range of ids, sorted, so a reader of some documents
    skips files and stripes by their minima and maxima and by the Bloom
    filters. ``part`` numbers the files in order and ``start_in_part`` counts
    the ids before a document in its file. A null text is an empty one; rows
    with a null id come first; repeated ids are kept.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                ids = encoder(tokenizer_file).encode([t or "" for t in some.column(1).to_pylist()], end_id)
                lengths = np.array([len(x) for x in ids], dtype=np.int64)
                ends = np.cumsum(lengths)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.concatenate(ids).view("<i4"))
                )
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(start + ends - lengths), pa.array(lengths), lists],
                    names=["key", "part", "start_in_part", "n_tokens", "token_ids"],
                )
                start += int(ends[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = (
        docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    schema = f"key {kind}, part int, start_in_part long, n_tokens long, token_ids array<int>"
    (
        ordered.mapInArrow(encode, schema)
        .withColumnRenamed("key", id_col)
        .write.option("orc.bloom.filter.columns", id_col)
        .option("orc.create.index", "true")
        .option("orc.stripe.size", stripe_mb << 20)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows, with ``start``: the ids of all documents before this one."""
    rows = spark.read.orc(path)
    held = rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = held.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first"))
    # One row for each file: small enough to send to every task, which spares moving the ids.
    return rows.join(F.broadcast(first), "part").withColumn("start", F.col("first") + F.col("start_in_part")).drop("first")


@F.pandas_udf(LongType())
def ids_crc32(token_ids: pd.Series) -> pd.Series:
    """The unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return token_ids.map(lambda ids: zlib.crc32(np.asarray(ids, dtype="<u4").tobytes()))
