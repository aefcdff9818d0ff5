"""Removal of repeated passages against a plain search over all positions."""

import random
from collections import Counter

import numpy as np
import pytest

from pickkpi.llm import repeats

from .rows import SCHEMA, odd_documents, prose


def plainly(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), spans))
    return out


def edited(text, rng, n):
    for _ in range(n):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "é", "xy", "\n"]) + text[i + rng.randint(0, 3) :]
    return text


@pytest.mark.parametrize("size", [60, 97, 400])
def test_all_and_only_repeated_passages_go(spark, size):
    rng = random.Random(size)
    base, passage = prose(1, 300), prose(2, 45 + size // 8)
    texts = [base, base, *(edited(base, rng, k) for k in range(1, 25))]
    texts += [prose(10 + i, 30) + passage[i : len(passage) - 2 * i] + prose(50 + i, 30) for i in range(12)]
    texts += ["a" * 900, "ab" * 500, "a" * size, passage * 3, "漢字" * 200, *(prose(99, 900)[i:] for i in range(3)), None, ""]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = repeats.remove_repeats(rows, size).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in got] == plainly(texts, size)
    assert all(r.n_bytes == len((t or "").encode()) for r, t in zip(got, texts))


def test_long_texts_are_sampled_in_segments(monkeypatch):
    data = np.frombuffer(prose(4, 2000).encode(), np.uint8)
    monkeypatch.setattr(repeats, "SEGMENT", 700)
    starts = [s + k for part in repeats.sampled(data, 60) for s, n in zip(part["start"], part["n"]) for k in range(n)]
    assert starts == list(range(len(data) - 59))


def test_odd_rows_and_no_rows(spark):
    docs = odd_documents(spark)
    got = repeats.remove_repeats(docs, 100)
    assert got.columns[:5] == docs.columns and got.count() == docs.count()
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
