"""Spelling variants: words one letter apart, found in a trie of letter counts.

Letters fall into a few groups, and a word is the vector of how many letters of
each group it has. One inserted, deleted or replaced letter adds at most one to
one count and takes at most one from another. So a search through the trie of
these vectors may spend one surplus and one deficit, and only the words it
reaches are compared letter by letter.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickkpi.llm.storage import stored

#: Groups of letters, by code point modulo this: levels of the trie.
GROUPS = 12
#: Words of one branch, which one task searches together; larger branches are split a level deeper.
BRANCH_WORDS = 50_000
#: Words below which a branch is compared at once instead of being parted further.
LEAF_WORDS = 48
#: Pairs, and letters of a word, that are compared at a time; longer words are compared one by one.
PAIRS, LETTERS = 1 << 18, 32

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """All runs of Latin letters in a text, with A to Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How many letters of every group each word has."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4") % GROUPS
    cells = np.repeat(np.arange(len(words)) * GROUPS, lengths) + letters
    return np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


#: Counts packed into one number, and what one edit may add to it: nothing, one letter more, one less, or both.
BITS = 5
UNITS = np.array([0, *(1 << BITS * g for g in range(GROUPS))])
EDITS = np.unique(UNITS[:, None] - UNITS[None])


def _spread(x: np.ndarray) -> np.ndarray:
    """A place in a table of 4,096 for every number; no two edits share one."""
    return (x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)


IS_EDIT = np.full(4096, -1 << 62)
IS_EDIT[_spread(EDITS)] = EDITS


def packed(counts: np.ndarray) -> np.ndarray:
    """The counts of every word as one number; large counts are cut, which never makes two words differ more."""
    return np.minimum(counts, (1 << BITS) - 1) @ UNITS[1:]


def one_edit_apart(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words at ``a`` and ``b`` differ by exactly one inserted, deleted or replaced letter.

    That is so if their common beginning and ending cover all but one letter of the longer one.
    """
    used, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    some = words[used]
    lengths = np.fromiter(map(len, some), np.int64, len(some))
    ahead = np.array(some, f"U{LETTERS}").view("<u4").reshape(-1, LETTERS)
    back = np.array([w[: -LETTERS - 1 : -1] for w in some], f"U{LETTERS}").view("<u4").reshape(-1, LETTERS)
    i, j = at[: len(a)], at[len(a) :]
    shared = sum(np.logical_and.accumulate(side[i] == side[j], axis=1).sum(axis=1) for side in (ahead, back))
    longer = np.maximum(lengths[i], lengths[j])
    apart = (shared >= longer - 1) & (i != j)
    for k in np.flatnonzero(longer > LETTERS):
        x, y = words[a[k]], words[b[k]]
        apart[k] = x != y and len(commonprefix([x, y])) + len(commonprefix([x[::-1], y[::-1]])) >= longer[k] - 1
    return apart


def near_pairs(words: np.ndarray, home: np.ndarray):
    """Yield the pairs (any word, word at home) that are one edit apart, as two arrays of places at a time."""
    counts = letter_counts(words)
    at_home = np.flatnonzero(home)
    at_home = at_home[np.lexsort(counts[at_home].T[::-1])]
    trie, numbers = counts[at_home], packed(counts)
    home_numbers = numbers[at_home]
    # Of words with four letters or more, one edit leaves the first two or the last two alone.
    heads, tails = (np.array([w[part] for w in words], "U2").view("<u8") for part in (slice(2), slice(-2, None)))
    short = counts.sum(axis=1) < 4
    everyone = np.arange(len(words))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    # Branches still to visit: level, first and last word, who looks there, and what each has left to spend.
    open_branches = [(0, 0, len(trie), everyone, np.ones(len(words), np.int8), np.ones(len(words), np.int8))]
    while open_branches:
        level, low, high, seekers, surplus, deficit = open_branches.pop()
        if not len(seekers) or low == high:
            continue
        if level < GROUPS and high - low > LEAF_WORDS:
            column = trie[low:high, level]
            cuts = [0, *(np.flatnonzero(np.diff(column)) + 1), high - low]
            wanted = counts[seekers, level]
            for start, end in zip(cuts, cuts[1:]):
                more = column[start] - wanted
                go = (more == 0) | ((more == 1) & (surplus > 0)) | ((more == -1) & (deficit > 0))
                more = more[go]
                open_branches.append((level + 1, low + start, low + end, seekers[go], surplus[go] - (more == 1), deficit[go] - (more == -1)))
            continue
        step = max(1, PAIRS // len(seekers))
        for start in range(low, high, step):
            more = home_numbers[start : min(high, start + step), None] - numbers[None, seekers]
            place, seeker = np.nonzero(IS_EDIT[_spread(more)] == more)
            a, b = seekers[seeker], at_home[start + place]
            alike = (heads[a] == heads[b]) | (tails[a] == tails[b]) | short[a] | short[b]
            found.append((a[alike], b[alike]))
            held += len(found[-1][0])
            if held >= PAIRS:
                yield _verified(words, found)
                found, held = [], 0
    if found:
        yield _verified(words, found)


def _verified(words: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    a, b = (np.concatenate(side) for side in zip(*found))
    apart = one_edit_apart(words, a, b)
    return a[apart], b[apart]


def visited_branches(counts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The branches, cut at ``depth``, that words with these counts have to search.

    Returns the word's place, the branch and whether it is the word's own. A
    branch is named by a hash of its counts; two that share a name are
    searched together.
    """
    unit = np.eye(depth, dtype=np.int64)
    nothing = np.zeros((1, depth), np.int64)
    steps = np.unique((np.vstack([nothing, unit])[:, None] - np.vstack([nothing, unit])[None]).reshape(-1, depth), axis=0)
    weights = np.array([pow(1_000_003, k + 1, 1 << 61) for k in range(depth)], np.uint64)
    places, names, own = [], [], []
    for step in steps:
        target = counts[:, :depth] + step
        there = np.flatnonzero((target >= 0).all(axis=1))
        places.append(there)
        names.append((target[there].astype(np.uint64) * weights).sum(axis=1).view(np.int64))
        own.append(np.full(len(there), not step.any()))
    return np.concatenate(places), np.concatenate(names), np.concatenate(own)


def near_words(words: DataFrame, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """For every word that has near words: how many (``n_near``), and the most frequent one (``nearest``, ``nearest_n``).

    ``words`` holds distinct words in ``word`` and their counts in ``n``. Near
    words differ by exactly one inserted, deleted or replaced letter. Of
    equally frequent ones the first in code-point order is taken.
    """

    def with_counts(frames):
        for df in frames:
            yield df.assign(counts=list(letter_counts(df["word"].to_numpy())))

    words = stored(words.select("word", "n").mapInPandas(with_counts, "word string, n long, counts array<long>"), "letter-counts")
    depth = 2
    while depth < GROUPS:
        sizes = words.groupBy(F.slice("counts", 1, depth).alias("branch")).count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= branch_words:
            break
        depth += 1

    def visits(frames):
        for df in frames:
            for at in range(0, len(df), 10_000):
                some = df.iloc[at : at + 10_000]
                place, branch, own = visited_branches(np.stack(some["counts"]), depth)
                yield pd.DataFrame({"branch": branch, "word": some["word"].to_numpy()[place], "n": some["n"].to_numpy()[place], "own": own})

    def search(df: pd.DataFrame) -> pd.DataFrame:
        df = df.sort_values(["n", "word", "own"], ascending=[False, True, False]).drop_duplicates("word")
        words, n = df["word"].to_numpy(), df["n"].to_numpy()
        n_near, best = np.zeros(len(df), np.int64), np.full(len(df), len(df))
        if df["own"].any():
            for a, b in near_pairs(words, df["own"].to_numpy()):
                n_near += np.bincount(a, minlength=len(df))
                np.minimum.at(best, a, b)  # words stand by falling count
        has = np.flatnonzero(n_near)
        return pd.DataFrame({"word": words[has], "n_near": n_near[has], "nearest": words[best[has]], "nearest_n": n[best[has]]})

    met = words.mapInPandas(visits, "branch long, word string, n long, own boolean").groupBy("branch")
    per_branch = met.applyInPandas(search, "word string, n_near long, nearest string, nearest_n long")
    best = F.min(F.struct((-F.col("nearest_n")).alias("rank"), F.col("nearest").alias("word")))
    return per_branch.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("nearest"), (-F.col("best.rank")).alias("nearest_n")
    )


def spelling_variants(occurrences: DataFrame, word_col: str = "word", least_letters: int = 6, least_count: int = 5,
                      times: int = 5) -> DataFrame:
    """Group the spelling variants of the words in ``word_col``, one row an occurrence.

    Words of at least ``least_letters`` letters and ``least_count`` occurrences
    take part. A word's ``form`` is its most frequent near word, if that is at
    least ``times`` as frequent as the word itself, else null. ``root`` is
    where following the forms ends, the word itself if it has none. Returns
    word, form, root, n, n_near and form_n. Null words don't count; repeated
    rows count each time.
    """
    if times < 2:
        raise ValueError("A form has to be more frequent than its variant")
    word = F.col(word_col).alias("word")
    words = occurrences.select(word).where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(words.where(F.col("n") >= least_count), "words")
    is_form = F.col("nearest_n") >= times * F.col("n")
    forms = stored(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("nearest")).alias("form"), F.when(is_form, F.col("nearest_n")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(forms: DataFrame) -> DataFrame:
    """The end of the chain of forms that starts at every word with a form.

    Every pass doubles the stretch followed. Counts grow along a chain, so it
    has no circle and few links.
    """
    links = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = step.select("word", "root")
        if step.where("moved").isEmpty():
            return links
