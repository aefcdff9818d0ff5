"""Token counts under a unigram model, computed once for every shared word beginning."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
#: Texts whose distinct words are counted together.
TEXTS = 2000
#: Characters of counted words that a worker keeps for its next texts.
KEPT_CHARACTERS = 1 << 23


class UnigramCounter:
    """Counts the tokens of the best segmentation of every word.

    A piece's log-probability follows Zipf's law over its rank in the
    vocabulary file, which lists pieces by falling frequency. A character that
    no piece covers costs one token for each of its UTF-8 bytes, at the price
    of the last rank each.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        norm = math.log(sum(1 / r for r in range(1, len(usable) + 2)))
        self.scores = {model.id_to_piece(i): -math.log(rank) - norm for rank, i in enumerate(usable, 1)}
        self.byte_score = -math.log(len(usable) + 1) - norm
        self.longest = max(map(len, self.scores), default=1)
        self.known: dict[str, int] = {}
        self.known_characters = 0

    def tokens_of(self, words: set[str]) -> dict[str, int]:
        """The tokens of at least these words, of which only new ones are counted."""
        if self.known_characters > KEPT_CHARACTERS:
            self.known, self.known_characters = {}, 0
        new = words - self.known.keys()
        self.known |= self.count_words(new)
        self.known_characters += sum(map(len, new))
        return self.known

    def count_words(self, words: set[str]) -> dict[str, int]:
        """The tokens of every word.

        The sorted words are the depth-first walk of their trie: the forward
        scores of a beginning are kept while the walk stays below it, and each
        word takes its count where it ends.
        """
        # For every length of the beginning: the best score, and fewest tokens at that score, as a negative number.
        best: list[tuple[float, int]] = [(0.0, 0)]
        counts, last = {}, ""
        for word in sorted(words):
            marked = WORD_START + word
            shared = sum(1 for _ in takewhile(lambda ab: ab[0] == ab[1], zip(marked, last)))
            del best[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                score, tokens = best[end - 1]
                n_bytes = len(marked[end - 1].encode("utf-8", "replace"))
                top = (score + n_bytes * self.byte_score, tokens - n_bytes)
                for start in range(max(0, end - self.longest), end):
                    of_piece = self.scores.get(marked[start:end])
                    if of_piece is not None:
                        score, tokens = best[start]
                        top = max(top, (score + of_piece, tokens - 1))
                best.append(top)
            counts[word], last = -best[-1][1], marked
        return counts


@lru_cache(maxsize=2)
def counter(path: str) -> UnigramCounter:
    """One counter for each file and Python worker."""
    return UnigramCounter(path)


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``n_tokens`` of every whole text; words are parted by white space.

    A null text has no words. Nothing is shuffled: distinct words are looked
    up among the texts that a task handles together.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in frames:
            for at in range(0, len(df), TEXTS):
                some = df.iloc[at : at + TEXTS]
                split = [(t or "").split() for t in some["text"]]
                known = counter(vocabulary_file).tokens_of({w for words in split for w in words})
                tokens = [sum([known[w] for w in words]) for words in split]
                yield pd.DataFrame({"key": some["key"], "n_words": [len(words) for words in split], "n_tokens": tokens})

    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return keyed.mapInPandas(count, f"key {kind}, n_words long, n_tokens long").withColumnRenamed("key", id_col)
