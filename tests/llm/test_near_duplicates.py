"""Near-duplicate classes against a comparison of all pairs of small texts."""

import random
from itertools import combinations, permutations

from pyspark.sql import functions as F

from pickkpi.llm import components, near_duplicates as nd
from pickkpi.llm.components import connected_components

from .rows import odd_documents, prose


def plain_similarity(a, b):
    """Longest common subsequence of the words, by the full table."""
    a, b = nd.words(a).tolist(), nd.words(b).tolist()
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1] / max(len(a) + len(b) - row[-1], 1)


def varied(text, rng, n):
    words = text.split(" ")
    for _ in range(n):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 2)] = rng.choice([[], ["zebra"], ["quite", "new"]])
    return " ".join(words)


def groups(pairs, nodes):
    of = {n: n for n in nodes}
    for a, b in pairs:
        x, y = of[a], of[b]
        of = {n: min(x, y) if r in (x, y) else r for n, r in of.items()}
    return of


def test_alignment_equals_the_full_table_above_the_threshold():
    rng = random.Random(1)
    for k in range(60):
        a = prose(k, rng.randint(3, 300)) * rng.choice([1, 1, 2])
        b = varied(a, rng, rng.randint(0, 30))
        want, got = plain_similarity(a, b), nd.similarity(nd.words(a), nd.words(b))
        assert got == want if want >= nd.SIMILARITY else got < nd.SIMILARITY


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    texts = [varied(prose(g, 70), rng, rng.randint(0, 3)) for g in range(12) for _ in range(8)]
    # A long passage that many otherwise different texts share, two of them near copies.
    texts += [f"{prose(700, 60)} {prose(701 + i, 40)}" for i in range(15)]
    texts += [f"{texts[-1]} indeed"]
    texts += [prose(500, 60)] * 20 + [prose(600 + i, 60) for i in range(20)]
    alike = [(i, j) for i, j in combinations(range(len(texts)), 2) if plain_similarity(texts[i], texts[j]) >= nd.SIMILARITY]
    want = groups(alike, range(len(texts)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    got = nd.near_duplicate_classes(rows).select("doc_id", "class_id", "first_of_class").collect()
    least = {r.class_id: min(x.doc_id for x in got if x.class_id == r.class_id) for r in got}
    assert {r.doc_id: least[r.class_id] for r in got} == want
    assert sum(r.first_of_class for r in got) == len(set(want.values()))


def test_odd_rows_and_no_rows(spark):
    docs = odd_documents(spark)
    got = nd.near_duplicate_classes(docs)
    assert got.columns[:5] == docs.columns
    assert got.where(~F.col("first_of_class")).count() == 1 and got.count() == docs.count()
    assert nd.near_duplicate_classes(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 40)] + [(3, 7), (1, 1)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == groups(links, {n for x in links for n in x})


def test_a_large_component_is_joined_by_few_links(spark, monkeypatch):
    # Every pair of a group of 60 is linked; others are linked in a row, and one only with itself.
    monkeypatch.setattr(components, "TASK_LINKS", 200)
    links = [*combinations(range(60), 2), *((i, i + 1) for i in range(100, 110)), (7000, 7000)]
    frame = spark.createDataFrame(links, "a long, b long").repartition(16)
    kept = [tuple(r) for r in components.thinned(frame).collect()]
    nodes = {n for x in links for n in x}
    assert len(kept) <= 200 < len(links) and set(kept) <= set(links)
    assert groups(kept, nodes) == groups(links, nodes) == dict(map(tuple, connected_components(frame).collect()))


def test_edited_copies_are_found(spark):
    # Made-up texts and copies with a word replaced in every eleven or so.
    rng = random.Random(3)
    texts = [prose(900 + i, 220) for i in range(100)]
    for text in texts[:100]:
        words = text.split(" ")
        for at in range(rng.randrange(11), len(words), 11):
            words[at] = "zebra"
        texts.append(" ".join(words))
    assert all(plain_similarity(texts[i], texts[100 + i]) >= nd.SIMILARITY for i in range(100))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(rows).collect()}
    assert sum(found[i] == found[100 + i] for i in range(100)) >= 95
    assert len({found[i] for i in range(100)}) == 100


def test_a_crowded_bucket_loses_no_pair(spark, monkeypatch):
    # All orders of five blocks: the same words, but no two align. The last two are one order, each with a word of its own.
    monkeypatch.setattr(nd, "BLOCK_ROWS", 25)
    blocks = [prose(800 + i, 40).replace("\n", " ") for i in range(5)]
    *orders, last = ["".join(p) for p in permutations(blocks)]
    texts = [*orders, f"zebra {last}", f"{last} quite"]
    alike = [(i, j) for i, j in combinations(range(len(texts)), 2) if nd.similarity(nd.words(texts[i]), nd.words(texts[j])) >= nd.SIMILARITY]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    measured = [(i, len(nd.words(t)), [1], *nd.marks(nd.words(t)).tolist()) for i, t in enumerate(texts)]
    sketches = spark.createDataFrame(measured, ", ".join(["row long, n int, keys array<long>", *(f"{m} long" for m in nd.MARKS)]))
    labels = {r.node: r.root for r in nd.classes_of(sketches, rows).collect()}
    assert (119, 120) in alike
    assert {i: labels.get(i, i) for i in range(len(texts))} == groups(alike, range(len(texts)))


def test_a_pair_of_several_buckets_is_compared_once(spark):
    # Rows of one length and no marks, which all share three keys; two of them are of one class.
    marks = [f"0L AS {m}" for m in nd.MARKS]
    measures = spark.range(30).selectExpr("id AS row", "9 AS n", "array(5L, 7L, 3L, 100 + id) AS keys", *marks)
    buckets = measures.selectExpr("explode(slice(keys, 1, 3)) AS key", "row")
    labels = spark.createDataFrame([(3, 3), (4, 3)], "node long, root long")
    pairs = [tuple(r) for r in nd.open_pairs(buckets, labels, measures).collect()]
    assert sorted(pairs) == sorted((b, a) for a, b in combinations(range(30), 2) if (a, b) != (3, 4))


def test_marks_differ_in_no_more_bits_than_words():
    rng = random.Random(4)
    for k in range(40):
        a = prose(k, rng.randint(5, 900))
        a, b = nd.words(a), nd.words(varied(a, rng, rng.randint(0, 30)))
        differ = sum(int(x).bit_count() for x in (nd.marks(a) ^ nd.marks(b)).view("uint64"))
        assert differ <= len(set(nd.labelled(a).tolist()) ^ set(nd.labelled(b).tolist()))
