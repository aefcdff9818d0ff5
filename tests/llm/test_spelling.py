"""Spelling variants against plain comparisons of all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from pickkpi.llm import spelling

from .rows import odd_documents


def edits(word, letters="abé"):
    """All words one edit away, over few letters."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
    return (out | {a + c + b[1:] for a, b in cut if b for c in letters}) - {word}


def made_up_words(seed, n, long=False):
    rng = random.Random(seed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(n)}
    return words | {"a" * 50, "a" * 51, "a" * 30 + "b" + "a" * 20, "b" + "a" * 49} if long else words


def plain_variants(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in edits(word) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (n, len(near), best if best and counts[best] >= 5 * n else None)
    return out


def test_edits_of_packed_counts_are_told_apart():
    assert len(spelling.EDITS) == 1 + 2 * spelling.GROUPS + spelling.GROUPS * (spelling.GROUPS - 1)
    assert np.isin(spelling.EDITS, spelling.IS_EDIT).all()


def test_pairs_equal_a_comparison_of_all_words():
    words = np.array(sorted(made_up_words(1, 900, long=True) | {"a", "b", "ab", "ba", "éab", ""}), object)
    home = np.arange(len(words)) % 3 == 0
    got = [(words[i], words[j]) for a, b in spelling.near_pairs(words, home) for i, j in zip(a, b)]
    known = {w: h for w, h in zip(words, home)}
    want = {(w, e) for w in words for e in edits(w) if known.get(e)}
    assert len(got) == len(set(got)) and set(got) == want and want


@pytest.mark.parametrize("branch_words", [5, 50_000])
def test_branches_together_find_every_near_word(spark, branch_words):
    rng = random.Random(2)
    counts = {w: rng.randint(5, 400) for w in made_up_words(3, 700, long=True)}
    rows = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), branch_words).collect()
    got = {r.word: (r.n_near, r.nearest, r.nearest_n) for r in rows}
    want = {}
    for w in counts:
        if near := [e for e in edits(w) if e in counts]:
            best = min(near, key=lambda e: (-counts[e], e))
            want[w] = (len(near), best, counts[best])
    assert len(rows) == len(got) and got == want


def test_variants_follow_their_forms_to_the_root(spark):
    # Made-up misspellings: each link of the first chain is five times as frequent as the one before.
    counts = Counter({"letterings": 5, "lettering": 25, "letterinx": 5, "lettersing": 125, "gardens": 9, "garden": 44, "rivers": 4, "stones": 7})
    rows = [(w, "x", 1) for w, n in counts.items() for _ in range(n)] + [(None, None, None), ("", "y", 2)] * 9
    words = spark.createDataFrame(rows, "word string, n string, form int").repartition(5)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(words).collect()}
    assert got == {
        "letterings": ("lettering", "lettersing", 5, 1, 25),
        "lettering": ("lettersing", "lettersing", 25, 3, 125),
        "letterinx": ("lettering", "lettersing", 5, 1, 25),
        "lettersing": (None, "lettersing", 125, 1, None),
        "gardens": (None, "gardens", 9, 1, None),
        "garden": (None, "garden", 44, 1, None),
        "stones": (None, "stones", 7, 0, None),
    }
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    rows = odd_documents(spark).select("doc_id", spelling.words_of("text").alias("w")).collect()
    words = {r.doc_id: r.w for r in rows}
    assert words[1] == words[2] == words[3] == [] and words[4] == ["word"]
    assert words[8] == ["élan", "naïve", "ß", "x", "y"]
    upper = spark.createDataFrame([("ÀB Cd-éF\nG9h",)], "text string").select(spelling.words_of("text")).first()[0]
    assert upper == ["Àb", "cd", "éf", "g", "h"]
