"""Benchmark passages inside documents, edits included: q-gram lemma filter and banded alignment.

An item of ``n`` characters that a text holds with at most ``e`` edits shares
at least ``n - q + 1 - q * e`` q-grams with it, and they all lie within ``e``
neighbouring diagonals (place in the text less place in the item). So q-grams
are counted in overlapping bands of diagonals, and only bands that reach the
bound are aligned.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickkpi.llm.fingerprints import MIX

#: A power of two.
Q = 8
#: Edits that a copy may have, as a share of the item's characters.
EDIT_SHARE = 0.1
#: Characters of a text searched at a time.
CHUNK = 1 << 16
#: Benchmark characters searched at once; a larger benchmark is searched in several blocks.
BLOCK_CHARACTERS = 8 << 20
#: An odd factor for each length that is doubled.
FACTORS = {1: np.uint64(0xD6E8FEB86659FD93), 2: np.uint64(0xA0761D6478BD642F), 4: np.uint64(0xE7037ED1A0B428DB)}
BETWEEN_WORDS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case words parted by one space: case, punctuation and line ends don't count."""
    return BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")


def _qgrams(points: np.ndarray) -> np.ndarray:
    """A code for every 8 characters, from the codes of 2 and 4."""
    codes, length = points.astype(np.uint64), 1
    while length < Q:
        codes = codes[:-length] * FACTORS[length] + codes[length:] if len(codes) > length else codes[:0]
        length *= 2
    return codes * MIX


def least_edits(item: np.ndarray, region: np.ndarray, first: int, width: int, most: int) -> int:
    """The fewest edits between an item and any stretch of the region, within ``width`` diagonals from ``first``.

    Row ``i`` of the alignment holds, for every diagonal ``d``, the cost of
    the item's first ``i`` characters against the region up to ``i + d``.
    Costs never fall, so it stops, with more than ``most``, once all exceed it.
    """
    far, diagonals = len(item) + len(region), np.arange(width)
    padded = np.full(len(item) + width + abs(first) + len(region), 0xFFFFFFFF, np.uint32)
    shift = max(-first, 0)
    padded[shift : shift + len(region)] = region
    cost = np.zeros(width, np.int64)
    for i, c in enumerate(item):
        at = i + first + shift
        step = cost + (padded[at : at + width] != c)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        # A character of the region left out moves the path one diagonal on.
        cost = np.minimum(np.minimum.accumulate(step - diagonals) + diagonals, far)
        if i % 8 == 7 and cost.min() > most:
            break
    return int(cost.min())


class BenchmarkIndex:
    """The q-grams of benchmark items, sorted, with the items and places they come from.

    Items shorter than ``Q`` characters can't be told from ordinary text and
    match nothing. Where the lemma would give short items no bound, they are
    allowed fewer edits.
    """

    def __init__(self, ids: list, texts: list[str | None]):
        items = [(i, t) for i, t in zip(ids, map(plain, texts), strict=True) if len(t) >= Q]
        self.ids, self.texts = [i for i, _ in items], [t for _, t in items]
        self.points = [_points(t) for t in self.texts]
        n = np.array([len(p) for p in self.points], np.int64)
        self.edits = np.minimum((n * EDIT_SHARE).astype(np.int64), (n - Q) // Q)
        self.bound = n - Q + 1 - Q * self.edits
        self.reach = int((n + 3 * self.edits).max(initial=0)) + 4
        codes = [_qgrams(p) for p in self.points]
        every = np.concatenate([*codes, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(c) for c in codes])[order]
        self.place = np.concatenate([np.arange(len(c)) for c in codes] + [np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.codes, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.codes >> np.uint64(42)] = True

    def search(self, texts: list[str | None]) -> list[dict]:
        """For every text, the items it holds and the fewest edits of each."""
        found: list[dict] = [{} for _ in texts]
        if not self.ids:
            return found
        gap, size = "\0" * (int(self.edits.max()) + 1), max(CHUNK, 4 * self.reach)
        joined, owners, begins, length = [], [], [], 0
        for i, text in enumerate(map(plain, texts)):
            for at in range(0, max(len(text) - self.reach, 1), size):
                part = text[at : at + size + self.reach]
                owners.append(i)
                begins.append(length)
                joined += [part, gap]
                length += len(part) + len(gap)
                if length >= size:
                    self._search("".join(joined), np.array(begins), owners, found)
                    joined, owners, begins, length = [], [], [], 0
        if joined:
            self._search("".join(joined), np.array(begins), owners, found)
        return found

    def _search(self, joined: str, begins: np.ndarray, owners: list[int], found: list[dict]) -> None:
        points = _points(joined)
        codes = _qgrams(points)
        at = np.flatnonzero(self.maybe[codes >> np.uint64(42)])
        nth = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[nth] == codes[at]
        at, nth = at[same], nth[same]
        times = self.count[nth]
        entry = np.repeat(self.first[nth] - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(times.sum())
        item = self.item[entry]
        width = self.edits[item] + 1
        # Band b has the diagonals from b * width to (b + 2) * width, so neighbours overlap by half.
        band = (np.repeat(at, times) - self.place[entry] + self.reach) // width
        span = len(points) + 2 * self.reach
        keys, hits = np.unique(np.concatenate([item * span + band, item * span + band - 1]), return_counts=True)
        reached = hits >= self.bound[keys // span]
        for key in keys[reached].tolist():
            i, b = divmod(key, span)
            if b == span - 1:
                i, b = i + 1, -1
            edits, width = int(self.edits[i]), int(self.edits[i]) + 1
            diagonal = b * width - self.reach - edits
            lo = max(diagonal, 0)
            region = points[lo : diagonal + len(self.points[i]) + 2 * (width + edits) + edits]
            middle = min(max(diagonal + edits + width + len(self.points[i]) // 2, 0), len(points) - 1)
            owner = found[owners[int(np.searchsorted(begins, middle, "right")) - 1]]
            if owner.get(i, edits + 1) == 0:
                continue
            exact = self.texts[i] in joined[lo : lo + len(region)]
            cost = 0 if exact else least_edits(self.points[i], region, diagonal - lo, 2 * (width + edits), edits)
            if cost <= edits:
                owner[i] = min(cost, owner.get(i, cost))


def benchmark_matches(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Column:
    """The benchmark items that each whole text holds, as an array of (``item_id``, ``edits``).

    A benchmark above ``BLOCK_CHARACTERS`` is searched in blocks of about that
    size, one after the other, so what is broadcast stays bounded. A text
    that is null or holds no item has an empty array.
    """
    spark = benchmark.sparkSession
    kind = benchmark.schema[id_col].dataType.simpleString()
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    parts = []
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).toPandas()
        index = BenchmarkIndex(block["id"].tolist(), block["text"].tolist())
        parts.append(_search_with(spark.sparkContext.broadcast(index), kind)(text))
    return F.concat(*parts)


def _search_with(index: Broadcast, kind: str) -> Callable[[Column], Column]:
    @F.pandas_udf(f"array<struct<item_id: {kind}, edits: int>>")
    def search(texts: pd.Series) -> pd.Series:
        found = index.value.search(texts.tolist())
        return pd.Series([[(index.value.ids[i], e) for i, e in sorted(f.items())] for f in found], dtype=object)

    return search
