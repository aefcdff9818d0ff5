"""Best-fit packing of token runs into sequences of a fixed capacity.

Every task packs its own runs by best fit. The few sequences that could still
take others then move up a tree of merges as items themselves, until one node
has matched the last of them. Only lengths travel, never texts or ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickkpi.llm.storage import stored
from pickkpi.llm.tokens import encoder

#: Runs that one task packs together, which bounds its memory.
BLOCK = 1_000_000
#: Nodes whose open sequences meet in one node of the next level.
FAN_IN = 32


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of every item, its offset there, and the fill of every bin.

    ``free`` has a bit for every amount of room that an open bin has, so the
    tightest bin is found without a search. An item above the capacity gets a
    bin of its own.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fill: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = free >> n if n <= capacity else 0
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                free &= ~(1 << room)
        else:
            b, room = len(fill), capacity
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += n
        if (left := room - n) >= 0:
            with_room[left].append(b)
            free |= 1 << left
    return bins, offsets, np.array(fill, np.int64)


def pack(items: DataFrame, capacity: int, length_col: str = "length", block: int = BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every item; sequences hold at most ``capacity``.

    Items of a sequence fill it from 0 without a gap. A null or negative
    length counts as 0; an item above the capacity gets a sequence of its own.
    Existing columns of these names are replaced.
    """
    items = items.drop("sequence_id", "offset")
    # By number, so that no column of the items clashes with those added here.
    names = {f"item_{i}": name for i, name in enumerate(items.columns)}
    length_col = f"item_{items.columns.index(length_col)}"
    items = items.toDF(*names)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in items.schema)

    def pack_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, held, rows = TaskContext.get().partitionId() << 16, [], 0

        def packed() -> pd.DataFrame:
            df = pd.concat(held, ignore_index=True)
            lengths = df[length_col].fillna(0).clip(lower=0).to_numpy(np.int64)
            bins, offsets, fill = best_fit(lengths, capacity)
            # One row of every sequence carries its fill and its place among the emptiest of the node.
            one = np.unique(bins, return_index=True)[1]
            fills, by_room = np.full(len(df), -1), np.full(len(df), -1)
            fills[one] = fill
            by_room[one[np.argsort(fill, kind="stable")]] = np.arange(len(fill))
            return df.assign(sequence_id=(node << 24) + bins, offset=offsets, _node=node, _fill=fills, _by_room=by_room)

        for df in frames:
            held.append(df)
            rows += len(df)
            if rows >= block:
                yield packed()
                node, held, rows = node + 1, [], 0
        if rows:
            yield packed()

    own = "sequence_id long, offset long, _node long, _fill long, _by_room long"
    placed = stored(items.mapInPandas(pack_task, f"{fields}, {own}"), "packing")
    moves = merge_open_sequences(placed, capacity)
    return placed.join(moves, placed["sequence_id"] == moves["moved"], "left").select(
        *[F.col(column).alias(name) for column, name in names.items()],
        F.coalesce("host", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def merge_open_sequences(placed: DataFrame, capacity: int) -> DataFrame:
    """Match what the nodes left open: the ``moved`` sequence, its ``host``, and its ``shift`` there.

    After best fit no two sequences of a node fit together, so at most one of
    them is half full or less. Each such sequence needs one host at most, and
    the emptiest hosts are as good as any, so a node sends up no more
    sequences than there are nodes. Every level merges groups of nodes, until
    one is left.
    """

    def merge(df: pd.DataFrame) -> pd.DataFrame:
        bins, shifts, fill = best_fit(df["fill"].to_numpy(np.int64), capacity)
        members: list[list[dict]] = [[] for _ in fill]
        for b, shift, own in zip(bins.tolist(), shifts.tolist(), df["members"], strict=True):
            members[b] += [{"moved": m["moved"], "shift": m["shift"] + shift} for m in own]
        by_room = np.empty(len(fill), np.int64)
        by_room[np.argsort(fill, kind="stable")] = np.arange(len(fill))
        return pd.DataFrame({"node": df["node"].iloc[0], "fill": fill, "by_room": by_room, "members": members})

    shape = "node long, fill long, by_room long, members array<struct<moved: long, shift: long>>"
    nodes = placed.select("_node").distinct().count()
    level = placed.where(F.col("_by_room") >= 0).select(
        F.col("_node").alias("node"),
        F.col("_fill").alias("fill"),
        F.col("_by_room").alias("by_room"),
        F.array(F.struct(F.col("sequence_id").alias("moved"), F.lit(0).cast("long").alias("shift"))).alias("members"),
    )
    done = []
    while nodes > 1:
        left = -(-nodes // FAN_IN)
        group = F.pmod(F.xxhash64("node"), F.lit(left))
        up = level.where(F.col("by_room") <= nodes).withColumn("node", group)
        level = stored(up.groupBy("node").applyInPandas(merge, shape), "packing-merge")
        # What stays behind is final; the rest is settled by a later level.
        done.append(level.where(F.col("by_room") > left) if left > 1 else level)
        nodes = left
    merged = done[0] if done else level.limit(0)
    for more in done[1:]:
        merged = merged.unionByName(more)
    return merged.select(F.explode("members").alias("m"), F.col("members")[0]["moved"].alias("host")).select(
        "m.moved", "m.shift", "host"
    ).where("moved != host or shift != 0")


def token_runs(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Cut the token ids of every whole text, closed by ``end_id``, into runs of at most ``capacity``.

    Returns ``id_col``, piece (from 0), start (the text's ids before it),
    length, and ids_crc32, the CRC-32 of the ids as little-endian unsigned
    32-bit integers. Only texts above the capacity are cut; their first run
    takes the remainder and the others are full. A null text is an empty one.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file).encode
        for df in frames:
            rows = []
            for key, ids in zip(df.iloc[:, 0], encode(df["text"].fillna("").tolist(), end_id), strict=True):
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((key, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    runs = keyed.mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long")
    return runs.withColumnRenamed("key", id_col)
