"""Packing without padding: shortest pack first, over the histogram of lengths.

Lengths are placed longest first, each into the pack that holds least so far.
A length that doesn't fit there is cut: it fills the pack, and its rest waits
among the shorter lengths. There are just as many packs as the tokens fill, so
every pack ends full. All of this happens on counts; documents get their
places afterwards, by their rank among those of equal length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickkpi.llm.tokens import encoder

#: Tokens that a task packs together, which bounds its memory: some 4,000 sequences of 2,048.
BLOCK_TOKENS = 1 << 23
#: Texts encoded at a time.
TEXTS = 256


def shortest_pack_first(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Place ``counts`` items of every length from 1 to ``capacity`` into packs without any room left.

    All packs hold ``capacity``, but for those that take the last tokens: their
    sizes are different powers of two. Returns runs of equal placements:
    (length, first rank, items, start in the item, size, first pack, offset).
    The items of a run lie in consecutive packs.
    """
    full, rest = divmod(sum(n * count for n, count in counts.items()), capacity)
    # Packs by the room they have: (first pack, packs, what they hold). Items by the length still to place.
    packs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    packs[capacity] = [(0, full, 0)] if full else []
    for bit in range(rest.bit_length()):
        if rest >> bit & 1:
            packs[1 << bit].append((full, 1, 0))
            full += 1
    items = defaultdict(list, {n: [(n, 0, count, 0)] for n, count in counts.items() if count})
    placed = []
    for length in range(capacity, 0, -1):
        while items[length]:
            room = max(r for r, some in packs.items() if some)
            size = min(length, room)
            while items[length] and packs[room]:
                of, rank, n_items, start = items[length].pop()
                pack, n_packs, held = packs[room].pop()
                n = min(n_items, n_packs)
                placed.append((of, rank, n, start, size, pack, held))
                if n < n_items:
                    items[length].append((of, rank + n, n_items - n, start))
                if n < n_packs:
                    packs[room].append((pack + n, n_packs - n, held))
                if size < length:
                    items[length - size].append((of, rank, n, start + size))
                if size < room:
                    packs[room - size].append((pack, n, held + size))
    return placed


def pack_lengths(lengths: np.ndarray, capacity: int) -> pd.DataFrame:
    """Pieces of items with these lengths: ``item``, ``start``, ``length``, ``pack`` and ``offset``.

    Items above the capacity give full pieces first; only what is left of them is packed with others.
    """
    full = lengths // capacity
    item = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(item)) - np.repeat(np.cumsum(full) - full, full)
    left = lengths % capacity
    by_length = np.argsort(left, kind="stable")
    ends = np.searchsorted(left[by_length], np.arange(capacity + 1), side="right")
    counts = dict(enumerate(np.bincount(left, minlength=1).tolist()))
    counts.pop(0)
    columns = [(item, nth * capacity, np.full(len(item), capacity), np.arange(len(item)), np.zeros(len(item), np.int64))]
    for length, rank, n, start, size, pack, offset in shortest_pack_first(counts, capacity):
        which = by_length[ends[length - 1] + rank : ends[length - 1] + rank + n]
        columns.append((which, full[which] * capacity + start, np.full(n, size), len(item) + pack + np.arange(n), np.full(n, offset)))
    return pd.DataFrame(dict(zip(("item", "start", "length", "pack", "offset"), map(np.concatenate, zip(*columns)))))


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                     text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The token ids of every whole text, closed by ``end_id``, in pieces that fill sequences without padding.

    Returns for every piece: ``id_col``, start (its text's ids before it),
    length, token_ids (little-endian unsigned 32-bit integers), doc_tokens (the
    ids of the whole text), sequence_id and offset (its place there). Every
    task packs blocks of its own texts, so no text is moved. Each block fills
    sequences of ``capacity``; its last tokens fill shorter ones, whose sizes
    are powers of two. A null text is an empty one. Repeated and null ids are kept.
    """

    def pack_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file).encode
        sequence, keys, ids, held = TaskContext.get().partitionId() << 40, [], [], 0

        def packed() -> Iterator[pd.DataFrame]:
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            pieces = pack_lengths(lengths, capacity)
            own = pd.Series(keys, dtype=object)
            for at in range(0, len(pieces), 4096):
                some = pieces.iloc[at : at + 4096]
                item = some["item"].to_numpy()
                cut = zip(item.tolist(), some["start"].tolist(), some["length"].tolist())
                yield pd.DataFrame({
                    "key": own.iloc[item].to_numpy(), "start": some["start"], "length": some["length"],
                    "token_ids": [ids[i][start : start + n].tobytes() for i, start, n in cut],
                    "doc_tokens": lengths[item], "sequence_id": sequence + some["pack"], "offset": some["offset"],
                })

        for df in frames:
            for at in range(0, len(df), TEXTS):
                some = df.iloc[at : at + TEXTS]
                keys += some["key"].tolist()
                ids += encode(some["text"].fillna("").tolist(), end_id)
                held += sum(map(len, ids[-len(some) :]))
                if held >= block_tokens:
                    yield from packed()
                    sequence, keys, ids, held = sequence + held, [], [], 0
        if ids:
            yield from packed()

    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    shape = f"key {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return keyed.mapInPandas(pack_task, shape).withColumnRenamed("key", id_col)
