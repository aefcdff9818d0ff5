"""Near-duplicate documents by Order MinHash, with every candidate verified by alignment.

Documents are searched as sequences of five-word shingles, each labelled with
its occurrence. A sketch key is made of the two labelled shingles of least
hash, in the order of the text, so it stands for edit similarity rather than
for a set. Documents that share a key are candidates. The similarity of a pair
is the number of words on its best alignment, divided by all words of the two,
the aligned ones counted once. One changed word costs five shingles but only
one aligned word, so a copy with an edit every ten words or so is still found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickkpi.llm.components import connected_components, top
from pickkpi.llm.fingerprints import MIX, Prefixes, mixed
from pickkpi.llm.storage import stored

WORDS = 5
SIMILARITY = 0.8
#: Keys of a document, and shingles in each. With an edit at every eleventh word, two copies share a key with a chance of 97%.
KEYS, IN_KEY = 24, 2
SEEDS = np.random.default_rng(7).integers(0, 1 << 63, KEYS, dtype=np.uint64)
#: Most of all words of two near duplicates that only one of the two may have.
UNSHARED = (1 - SIMILARITY) / (1 + SIMILARITY)
#: Columns of 64 bits that tell texts apart without reading them.
MARKS = [f"mark_{i}" for i in range(16)]
#: Rows of a bucket that all of its rows are compared with first.
PIVOTS = 3
#: Rows of a bucket that one task compares with as many others.
BLOCK_ROWS = 500
#: Bytes of words: ASCII letters and digits, and all that UTF-8 uses beyond ASCII.
IN_WORD = np.array([chr(i).isalnum() or i >= 128 for i in range(256)])


def words(text: str) -> np.ndarray:
    """Fingerprints of all words. Case and ASCII punctuation don't count."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
    return Prefixes(data).stretches(edges[::2], edges[1::2]) if len(edges) else np.zeros(0, np.uint64)


def labelled(values: np.ndarray) -> np.ndarray:
    """The values, those that come again changed by how often they came before."""
    order = np.argsort(values, kind="stable")
    again = np.append(False, values[order][1:] == values[order][:-1])
    if again.any():
        at = np.arange(len(values))
        occurrence = np.zeros(len(values), np.uint64)
        occurrence[order] = at - np.maximum.accumulate(np.where(again, 0, at))
        values = values + occurrence * SEEDS[0]
    return mixed(values)


def shingles(found: np.ndarray) -> np.ndarray:
    """Labelled fingerprints of all runs of five words; fewer words are one run."""
    if not len(found):
        return found
    size = min(WORDS, len(found))
    runs = np.zeros(len(found) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * MIX + found[k : k + len(runs)]
    return labelled(runs)


def sketch(runs: np.ndarray) -> list[int]:
    """One key for each seed: the shingles of least hash, hashed in the order of the text."""
    keys = []
    for seeds in np.split(SEEDS, KEYS) if len(runs) > 1 << 16 else [SEEDS]:
        hashes = mixed(runs ^ seeds[:, None])
        least = np.sort(np.argpartition(hashes, IN_KEY - 1, axis=1)[:, :IN_KEY], axis=1) if len(runs) > IN_KEY else np.tile(np.arange(len(runs)), (len(seeds), 1))
        key = seeds.copy()
        for k in range(least.shape[1]):
            key = key * MIX + runs[least[:, k]]
        keys += mixed(key).view(np.int64).tolist()
    return keys


def marks(found: np.ndarray) -> np.ndarray:
    """Bits that each tell whether an odd number of the labelled words falls on them."""
    size = 64 * len(MARKS)
    odd = np.bincount((labelled(found) % np.uint64(size)).astype(np.int64), minlength=size) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Words on the best alignment of two texts within a band of places.

    A bit of ``level`` is 0 where one more word of ``b`` lets one more word
    be aligned. Stretches of ``a`` are held against the words of ``b`` that
    the band lets them reach; words that it has left behind are counted.
    Returns 0 once more words of ``a`` are left over than the band is wide.
    """
    step = max(band, 64)
    low = high = level = aligned = 0
    for start in range(0, len(a), step):
        new_low, new_high = min(max(start - band, 0), len(b)), min(start + step + band, len(b))
        level |= ((1 << new_high - high) - 1) << high - low
        passed = new_low - low
        aligned += passed - (level & (1 << passed) - 1).bit_count()
        level >>= passed
        low, high = new_low, new_high
        places: dict[int, int] = {}
        for at, word in enumerate(b[low:high].tolist()):
            places[word] = places.get(word, 0) | 1 << at
        reach = (1 << high - low) - 1
        for word in a[start : start + step].tolist():
            if met := level & places.get(word, 0):
                level = (level + met | level - met) & reach
        if min(start + step, len(a)) - aligned - (high - low - level.bit_count()) > band:
            return 0
    return aligned + high - low - level.bit_count()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Aligned words over all words; exact for every pair that reaches the threshold.

    Such a pair is aligned within a band: places differ by no more than the
    words that may be left over.
    """
    total, band = len(a) + len(b), int((len(a) + len(b)) * UNSHARED + 1e-6)
    if abs(len(a) - len(b)) > band or not total:
        return 0.0
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    start = int(differ[0]) if len(differ) else shorter
    a, b = a[start:], b[start:]
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - shorter :][::-1] != b[len(b) - shorter :][::-1])
    end = int(differ[0]) if len(differ) else shorter
    n = start + end + aligned_words(a[: len(a) - end], b[: len(b) - end], band)
    return n / (total - n)


def _sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for df in frames:
        found = [words(t) for t in df["text"]]
        keys = [sketch(shingles(w)) if len(w) else [] for w in found]
        bits = np.array([marks(w) for w in found], np.int64).reshape(-1, len(MARKS))
        yield pd.DataFrame({
            "row": df["row"], "same": df["same"], "n": [len(w) for w in found], "keys": keys,
            **dict(zip(MARKS, bits.T, strict=True)),
        })


def _verified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links enough to join all near duplicates among the pairs; a pair that earlier links join is not aligned again."""
    for df in frames:
        found: dict[int, np.ndarray] = {}
        for side in "ab":
            for row, text in zip(df[side], df[f"{side}_text"], strict=True):
                if row not in found:
                    found[row] = words(text)
        counted = {row: np.sort(labelled(w)) for row, w in found.items()}
        up = {row: row for row in found}
        links = []
        for a, b in zip(df["a"], df["b"], strict=True):
            top_a, top_b = top(up, a), top(up, b)
            if top_a != top_b and _enough_shared(counted[a], counted[b]) and similarity(found[a], found[b]) >= SIMILARITY:
                up[top_a] = top_b
                links.append((a, b))
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _enough_shared(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts have enough words in common, in whatever order; both sorted and labelled."""
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return common >= SIMILARITY * (len(a) + len(b) - common) - 1e-6


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts align well enough. Only texts that a pair names are moved."""
    pairs = stored(pairs.distinct(), "near-pairs")
    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "near-named")
    texts = stored(texts.join(named, "row", "left_semi"), "near-compared")
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("row").alias(side), F.col("text").alias(f"{side}_text")), side)
    return stored(pairs.select("a", "b", "a_text", "b_text").mapInPandas(_verified, "a long, b long"), "near-links")


def _can_reach() -> Column:
    """Whether columns ``a_`` and ``b_`` leave the pair a chance to reach the threshold.

    The marks of two texts differ in no more bits than there are words that
    only one of them has, so no near duplicates are ruled out.
    """
    differ = sum((F.bit_count(F.col(f"a_{m}").bitwiseXOR(F.col(f"b_{m}"))) for m in MARKS), F.lit(0))
    return (F.least("a_n", "b_n") >= SIMILARITY * F.greatest("a_n", "b_n") - 1e-6) & (
        differ <= UNSHARED * (F.col("a_n") + F.col("b_n")) + 1e-6
    )


def _named(df: DataFrame, side: str, *keep: str) -> DataFrame:
    return df.select(*keep, *(F.col(c).alias(f"{side}_{c}") for c in df.columns if c not in keep))


def classes_of(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The class of every document with a near duplicate: ``node`` and ``root``.

    Documents that share a key are a bucket. All are compared with a few of the
    bucket, its pivots, which joins large groups of copies at the cost of few
    comparisons each. Then all pairs of a bucket that are still of different
    classes are compared. Both times texts are only read where their lengths
    and marks leave a chance.
    """
    measures = sketches.select("row", "n", "keys", *MARKS)
    keyed = sketches.select("row", F.explode("keys").alias("key"))
    # The rows of least hash, so that buckets with the same rows mostly have the same pivots.
    others = [F.min(F.struct(F.xxhash64("row", F.lit(i)), "row"))["row"] for i in range(1, PIVOTS)]
    pivots = keyed.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last"), F.array(F.min("row"), *others).alias("pivots"))
    buckets = stored(keyed.join(stored(pivots.where("first < last").select("key", "pivots"), "near-keys"), "key"), "near-buckets")
    met = buckets.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("pivots"))).alias("pivots"))
    pairs = met.select("row", F.explode(F.array_remove("pivots", F.col("row"))).alias("pivot"))
    pairs = pairs.select(F.greatest("row", "pivot").alias("a_row"), F.least("row", "pivot").alias("b_row")).distinct()
    compared = measures.drop("keys")
    pairs = pairs.join(_named(compared, "a"), "a_row").join(_named(compared, "b"), "b_row").where(_can_reach())
    links = verified(pairs.select(F.col("a_row").alias("a"), F.col("b_row").alias("b")), texts)
    labels = connected_components(links)
    more = verified(open_pairs(buckets.select("key", "row"), labels, measures), texts)
    return labels if more.isEmpty() else connected_components(links.unionByName(more))


def open_pairs(buckets: DataFrame, labels: DataFrame, measures: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that share a bucket but no class, and can reach the threshold.

    A pair that shares several buckets comes from the one of least key alone.
    The rows of a large bucket are dealt to blocks, and every two blocks meet
    on their own, so that no task gets a whole bucket.
    """
    rows = buckets.join(labels, buckets["row"] == labels["node"], "left").select("key", "row", F.coalesce("root", "row").alias("cls"))
    rows = stored(rows, "near-classed")
    several = rows.groupBy("key").agg(F.count("*").alias("size"), F.min("cls").alias("least"), F.max("cls").alias("most"))
    blocks = stored(several.where("least < most").select("key", F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("blocks")), "near-open")
    rows = rows.join(blocks, "key").join(measures, "row").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    rows = stored(rows, "near-left")
    a = rows.withColumns({"i": F.col("block"), "j": F.explode(F.sequence("block", F.col("blocks") - 1))})
    b = rows.withColumns({"j": F.col("block"), "i": F.explode(F.sequence(F.lit(0), "block"))})
    # Few bytes make many comparisons, so the number of tasks is set here and not by size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = (_named(x, side, "key", "i", "j").repartition(tasks, "key", "i", "j") for x, side in ((a, "a"), (b, "b")))
    meet = a.join(b, ["key", "i", "j"])
    once = (F.col("i") < F.col("j")) | (F.col("a_row") < F.col("b_row"))
    here = F.col("key") == F.array_min(F.array_intersect("a_keys", "b_keys"))
    pairs = meet.where(once & (F.col("a_cls") != F.col("b_cls")) & _can_reach() & here)
    return pairs.select(F.greatest("a_row", "b_row").alias("a"), F.least("a_row", "b_row").alias("b"))


def near_duplicate_classes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``class_id`` and ``first_of_class`` to every row.

    Rows are of one class if a chain of near duplicates or equal texts links
    them; exactly one row of each class is its first. A null text is like no
    other; texts without words are only like equal ones. Existing columns of
    these names are replaced.
    """
    docs = docs.drop("class_id", "first_of_class")
    # The columns of the documents stay together, so that none clashes with those added here.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "near-texts")
    texts = rows.select("row", F.col("doc")[text_col].alias("text")).where(F.col("text").isNotNull())
    shape = ", ".join(["row long, same string, n int, keys array<long>", *(f"{m} long" for m in MARKS)])
    sketches = stored(
        texts.withColumn("same", F.md5("text")).mapInPandas(_sketches, shape), "near-sketches"
    )
    # Equal texts count once; the first of them stands for all.
    firsts = stored(sketches.groupBy("same").agg(F.min("row").alias("first")), "near-copies")
    distinct = sketches.join(firsts.select(F.col("first").alias("row")), "row", "left_semi")
    labels = classes_of(distinct, texts)
    found = sketches.select("row", "same").join(firsts, "same").join(labels, F.col("first") == F.col("node"), "left")
    class_id = F.coalesce("root", "first", "row")
    return rows.join(found.select("row", "root", "first"), "row", "left").select(
        "doc.*", class_id.alias("class_id"), (class_id == F.col("row")).alias("first_of_class")
    )
