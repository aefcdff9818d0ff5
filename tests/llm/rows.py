"""Small made-up documents for the text tests, odd rows included."""

import random

WORDS = "the of and to in is it on as with river stone winter letter garden window music paper silver morning".split()


def prose(seed: int, n_words: int) -> str:
    """Invented sentences; the same seed gives the same text."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ly", "ed", "ing"]) for _ in range(n_words)]
    return "".join(w + (".\n" if i % 17 == 16 else " ") for i, w in enumerate(words))


#: Null, empty, blank, repeated and very long texts, a null id, a repeated id, and signs outside ASCII.
ODD = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "word"), (5, prose(1, 40)), (6, prose(1, 40)), (7, prose(2, 30_000)),
    (8, "élan naïve 漢字 \U0001f600 ß x y"), (9, "a\x00b  c \n\n d\r\n\x1ce"), (None, prose(3, 60)), (5, prose(4, 12)),
]
SCHEMA = "doc_id long, text string, shard string, piece string, length string"


def odd_documents(spark):
    """The odd rows, with extra columns named like columns that operators add."""
    return spark.createDataFrame([(i, t, "x", "y", None) for i, t in ODD], SCHEMA)
