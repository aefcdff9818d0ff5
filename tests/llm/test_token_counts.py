"""Unigram token counts against every segmentation of short words."""

import os
from functools import cache

from pickkpi.llm.token_counts import WORD_START, UnigramCounter, count_tokens

from .rows import ODD, odd_documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_counts_equal_those_of_the_best_segmentation():
    model = UnigramCounter(PATH)

    @cache
    def best(rest):
        if not rest:
            return (0.0, 0)
        n = len(rest[0].encode())
        ways = [(n * model.byte_score + best(rest[1:])[0], -n + best(rest[1:])[1])]
        ways += [(model.scores[rest[:k]] + best(rest[k:])[0], -1 + best(rest[k:])[1]) for k in range(1, len(rest) + 1) if rest[:k] in model.scores]
        return max(ways, key=lambda w: (round(w[0], 9), w[1]))

    words = set(prose(1, 300).split()) | {"漢字", "x" * 40, "\U0001f600", "gardens", "gardening", "naïve-ish"}
    counts = model.count_words(words)
    assert counts == {w: -best(WORD_START + w)[1] for w in words}
    assert counts["gardens"] <= 2


def test_documents(spark):
    got = count_tokens(odd_documents(spark), PATH).collect()
    assert sorted(r.n_words for r in got) == sorted(len((t or "").split()) for _, t in ODD)
    assert all((r.n_tokens >= r.n_words) and (r.n_words or not r.n_tokens) for r in got)
