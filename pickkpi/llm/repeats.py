"""Passages that occur again anywhere in the corpus, found by sampled fingerprints that Spark groups.

A byte position starts a repeated passage of ``size`` bytes if another
position starts the same one. Positions get a rank, a fingerprint of the bytes
that follow; Spark groups equal ranks, drops those that are unique, and gives
the rest the rank of a longer stretch, until it has the full size:

1. half the size, at sampled positions alone. Every passage is represented by
   its half-size stretch of least fingerprint, which is the same stretch in
   every copy. If that one is unique, so is the passage.
2. the full size less 15 bytes, at every 16th position around the stretches
   that are left.
3. the full size, at every position that is left, by comparing the 15 bytes.

Neighbouring positions that share a rank travel as one row. If all that they
cover occurs again, all of them are settled at once, so only the edges of
copied passages reach the last two sorts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickkpi.llm.fingerprints import Prefixes, mixed
from pickkpi.llm.storage import stored

#: Bytes of a passage that is removed however few words it has.
SIZE = 400
#: Positions handled at a time, which bounds the memory that a very long text takes.
SEGMENT = 1 << 19
#: Positions that one row of the second sort stands for.
STEP = 16
#: Rows given to Spark at a time.
ROWS = 1 << 16
POSITION_BITS = np.uint64(0xFFFFFF)


def sampled(data: np.ndarray, size: int) -> Iterator[dict[str, np.ndarray]]:
    """The representing stretches of a text, and for each the run of positions that it represents.

    ``start`` and ``n``: the run; ``before``: how far the stretch lies after
    ``start``; ``name``: its fingerprint; ``whole``: that of all bytes that the
    run's passages cover.
    """
    half = size // 2
    width = size - half + 1
    for seg in range(0, len(data) - size + 1, SEGMENT):
        part = data[seg : seg + SEGMENT + size - 1]
        n = len(part) - size + 1
        prefixes = Prefixes(part)
        names = prefixes.every(half)
        # The least fingerprint of every ``width`` neighbours, from running minima of blocks; the first one wins a tie.
        marked = (names & ~POSITION_BITS) | np.arange(len(names), dtype=np.uint64)
        blocks = np.append(marked, np.full(-len(marked) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        at = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & POSITION_BITS).astype(np.int64)
        start = np.flatnonzero(np.diff(at, prepend=-1))
        count = np.diff(np.append(start, n))
        before = at[start] - start
        whole = prefixes.stretches(start, start + count - 1 + size)
        shape = (before * (1 << 20) + count).astype(np.uint64)
        yield {
            "start": start + seg, "n": count, "before": before, "name": names[at[start]].view(np.int64),
            "whole": mixed(whole ^ mixed(shape)).view(np.int64),
        }


def _joined(parts: list[dict[str, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({c: np.concatenate([p[c] for p in parts]) for c in parts[0]})


def _sample_texts(size: int):
    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            held, n = [], 0
            for row, text in zip(df["row"], df["text"], strict=True):
                for found in sampled(np.frombuffer(text.encode(), np.uint8), size):
                    held.append({"row": np.full(len(found["start"]), row), **found})
                    n += len(found["start"])
                if n > ROWS:
                    yield _joined(held)
                    held, n = [], 0
            if held:
                yield _joined(held)

    return sample


def _steps(size: int):
    """Cut the runs of a text into steps of 16 positions, aligned to the representing stretch."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["row", "core", "lo", "hi", "name", "rank", "left", "right"]
        for df in frames:
            out: list[tuple] = []
            for row, text, runs in zip(df["row"], df["text"], df["runs"], strict=True):
                data = text.encode()
                points = np.frombuffer(data, np.uint8)
                for run in runs:
                    at = run["start"] + run["before"]
                    # Distances from a position to the stretch, in this run.
                    least, most = run["before"] - run["n"] + 1, run["before"]
                    shift = run["start"]
                    prefixes = Prefixes(points[shift : at + size + STEP])
                    core = at - np.arange(least // STEP, most // STEP + 1) * STEP
                    ranks = prefixes.stretches(core - shift, core - shift + size - STEP + 1).view(np.int64)
                    for c, rank in zip(core.tolist(), ranks.tolist(), strict=True):
                        lo, hi = max(least - (at - c), 0), min(most - (at - c), STEP - 1)
                        sides = data[c - hi : c], data[c + size - STEP + 1 : c + size - lo]
                        out.append((row, c, lo, hi, run["name"], rank, *sides))
                if len(out) > ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    return cut


def settle(runs: DataFrame, key: list[str], whole: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """Drop runs with a unique ``key``; part the others into repeated ones and open ones.

    A run is repeated as a whole if another has the same key and ``whole``.
    Of those that differ, one run for each ``whole`` stays open.
    """
    of_whole = F.struct(*whole)
    # Written before the join, so that Spark can split a key that very many runs share.
    shared = stored(
        runs.groupBy(*key)
        .agg(F.count("*").alias("_n"), F.min(of_whole).alias("_least"), F.max(of_whole).alias("_most"))
        .where("_n > 1")
        .select(*key, (F.col("_least") != F.col("_most")).alias("_differ")),
        f"{label}-shared",
    )
    live = stored(runs.join(shared, key), label)
    differing = live.where("_differ").drop("_differ")
    rest = [c for c in runs.columns if c not in (*key, *whole)]
    kinds = stored(
        differing.groupBy(*key, *whole).agg(F.count("*").alias("_n"), F.min(F.struct(*rest)).alias("_one")), f"{label}-kinds"
    )
    again = differing.join(kinds.where("_n > 1").select(*key, *whole), [*key, *whole])
    repeated = live.where("not _differ").select(*runs.columns).unionByName(again.select(*runs.columns))
    return repeated, kinds.select(*key, *whole, "_one.*")


def repeated_starts(texts: DataFrame, size: int) -> DataFrame:
    """The runs of positions that start a repeated passage: ``row``, ``start`` and ``n``.

    ``texts`` has a unique ``row`` and the ``text``, and can be read again.
    """
    texts = texts.where(F.octet_length("text") >= size)
    runs = texts.mapInPandas(_sample_texts(size), "row long, start int, n int, before int, name long, whole long")
    repeated, open_runs = settle(runs, ["name"], ["whole"], "repeats-half")
    by_text = open_runs.groupBy("row").agg(F.collect_list(F.struct("start", "n", "before", "name")).alias("runs"))
    shape = "row long, core int, lo int, hi int, name long, rank long, left binary, right binary"
    steps = stored(texts.join(by_text, "row").select("row", "text", "runs").mapInPandas(_steps(size), shape), "repeats-steps")
    again, open_steps = settle(steps, ["name", "rank"], ["lo", "hi", "left", "right"], "repeats-step")
    # A passage is its step's rank and the bytes on both sides: as many on the left as it starts before the step's end.
    single = open_steps.withColumn("e", F.explode(F.sequence("lo", "hi"))).select(
        "row", "name", "rank", "e", (F.col("core") - F.col("e")).alias("start"),
        F.concat(F.expr("right(hex(left), 2 * e)"), F.lit("|"), F.expr(f"left(hex(right), 2 * ({STEP - 1} - e))")).alias("sides"),
    )
    passage = ["name", "rank", "e", "sides"]
    twice = single.groupBy(*passage).count().where("count > 1").drop("count")
    return (
        repeated.select("row", "start", "n")
        .unionByName(again.select("row", (F.col("core") - F.col("hi")).alias("start"), (F.col("hi") - F.col("lo") + 1).alias("n")))
        .unionByName(single.join(twice, passage).select("row", "start", F.lit(1).alias("n")))
    )


def covered(starts: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The maximal byte ranges that passages from these runs of positions cover."""
    order = np.argsort(starts, kind="stable")
    begin, end = starts[order], np.maximum.accumulate((starts + counts - 1 + size)[order])
    first = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
    return list(zip(begin[first].tolist(), end[np.append(first[1:], len(end)) - 1].tolist(), strict=True))


def remove_repeats(docs: DataFrame, size: int = SIZE, text_col: str = "text", words: int = 0) -> DataFrame:
    """Remove every byte of a text that a passage of ``size`` bytes covers which also starts elsewhere.

    "Elsewhere" is any other position of any text, the same text included.
    With a smaller ``size``, ``words`` spares the ranges that have both fewer
    words and fewer than 400 bytes.
    Texts are judged as they come in, so all copies of a passage go. Returns
    all rows and columns, and ``kept`` (the remaining UTF-8 bytes, which may
    end inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed ranges), which replace columns of these names. A null
    text counts as an empty one.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    # The columns of the documents stay together, so that none clashes with those added here.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "repeats-texts")
    text = F.col("doc")[text_col]
    runs = repeated_starts(rows.select("row", text.alias("text")), size)
    by_row = runs.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    @F.pandas_udf("kept binary, n_spans int")
    def cut(text: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        out = []
        for t, s, n in zip(text, starts, counts, strict=True):
            data = (t or "").encode()
            ranges = [] if s is None else covered(np.asarray(s, np.int64), np.asarray(n, np.int64), size)
            ranges = [(a, b) for a, b in ranges if not words or b - a >= SIZE or len(data[a:b].split()) >= words]
            ends = [0, *(end for _, end in ranges)]
            out.append((b"".join(data[a:b] for a, b in zip(ends, [*(a for a, _ in ranges), len(data)], strict=True)), len(ranges)))
        return pd.DataFrame(out, columns=["kept", "n_spans"])

    result = rows.join(by_row, "row", "left").withColumn("cut", cut(text, F.col("runs.start"), F.col("runs.n")))
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return result.select(
        "doc.*",
        F.col("cut.kept").alias("kept"),
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("cut.kept")).alias("n_removed"),
        F.col("cut.n_spans").cast("long").alias("n_spans"),
    )


def as_text(kept: Column) -> Column:
    """The kept bytes as text, without the parts of characters that a cut left over."""

    @F.pandas_udf("string")
    def decode(data: pd.Series) -> pd.Series:
        return data.map(lambda b: b.decode("utf-8", "ignore"))

    return decode(kept)
