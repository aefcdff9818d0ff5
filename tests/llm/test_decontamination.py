"""Benchmark passages in documents: exact and edited copies, and the alignment against a plain one."""

import random

import numpy as np
from pyspark.sql import functions as F

from pickkpi.llm import decontamination as dc

from .rows import odd_documents, prose


def plain_edits(item, text):
    """The fewest edits between the item and any stretch of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def changed(text, rng, n):
    for _ in range(n):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "q", "zx"]) + text[i + rng.randint(0, 2) :]
    return text


def test_search_finds_what_full_alignment_finds():
    rng = random.Random(4)
    items = [dc.plain(prose(i, rng.randint(4, 40))) for i in range(12)] + ["short", "exactly"]
    index = dc.BenchmarkIndex(list(range(len(items))), items)
    texts = []
    for k in range(80):
        inside = changed(items[k % 12], rng, rng.randint(0, 9))
        texts.append(" ".join([prose(100 + k, rng.randint(0, 30)), inside, prose(300 + k, rng.randint(0, 30))]))
    texts += [items[3], items[3][: len(items[3]) // 2], None, ""]
    for text, found in zip(texts, index.search(texts)):
        want = {i: e for i, t in enumerate(items) if len(t) >= dc.Q and (e := plain_edits(t, dc.plain(text))) <= index.edits[i]}
        assert found == want


def test_halves_in_neighbouring_texts_do_not_match():
    item = dc.plain(prose(1, 40))
    index = dc.BenchmarkIndex([0], [item])
    assert index.search([item[:120], item[120:]]) == [{}, {}]


def test_long_texts_are_searched_whole(monkeypatch):
    item = dc.plain(prose(1, 30))
    index = dc.BenchmarkIndex([0], [item])
    monkeypatch.setattr(dc, "CHUNK", 1000)
    for words in range(100, 400, 9):
        assert index.search([f"{prose(2, words)} {item} {prose(3, 500)}"]) == [{0: 0}]


def test_band_alignment_counts_edits():
    points = lambda s: np.frombuffer(s.encode("utf-32-le"), dtype="<u4")
    assert dc.least_edits(points("abcdef"), points("xxabXdeefxx"), -2, 12, 5) == 2


def test_documents_and_blocks(spark, monkeypatch):
    items = [(i, prose(i, 30)) for i in range(6)] + [(6, None), (7, ""), (None, prose(7, 20))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = odd_documents(spark).select("doc_id", F.when(F.col("doc_id") == 2, prose(3, 30).upper()).otherwise(F.col("text")).alias("text"))
    once = docs.select("doc_id", dc.benchmark_matches(F.col("text"), benchmark).alias("m")).collect()
    monkeypatch.setattr(dc, "BLOCK_CHARACTERS", 300)
    in_blocks = docs.select("doc_id", dc.benchmark_matches(F.col("text"), benchmark).alias("m")).collect()
    assert [(r.doc_id, [tuple(x) for x in r.m]) for r in once if r.m and r.doc_id == 2] == [(2, [(3, 0)])]
    assert sorted((str(r.doc_id), len(r.m)) for r in once) == sorted((str(r.doc_id), len(r.m)) for r in in_blocks)
    none = docs.select(dc.benchmark_matches(F.col("text"), benchmark.limit(0)).alias("m")).where(F.size("m") > 0)
    assert none.count() == 0
