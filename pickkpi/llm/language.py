"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Lengths of the character n-grams.
ORDERS = (1, 2, 3)
#: Hash buckets of the n-grams, as a power of two.
BUCKET_BITS = 16
#: Characters of one text handled at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 20
#: Characters from which short texts are not joined any further: their n-grams take some hundred times the room.
TOGETHER = 1 << 16
#: Languages a model may hold, which bounds the broadcast matrix to 128 MB.
MOST_LANGUAGES = 256


@cache
def letters() -> np.ndarray:
    """For every code point, itself if it is a letter and 0 otherwise."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.uint64)


def chunks(texts: Iterable[str]) -> Iterator[tuple[list[int], str]]:
    """The texts as joined chunks: where each text begins, by its number, and the characters.

    Two zero characters stand before each text, so no n-gram has letters of two
    texts, and one that begins in the zeros belongs to the text after them. A
    text above the chunk size goes on in the next chunk.
    """
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), CHUNK):
            part = text[at : at + CHUNK]
            owners.append((i, size))
            parts.append(f"\0\0{part}")
            size += len(part) + 2
            if size >= TOGETHER:
                yield owners, "".join(parts) + "\0\0"
                owners, parts, size = [], [], 0
    if parts:
        yield owners, "".join(parts) + "\0\0"


def hashed_grams(joined: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every order, the n-grams with a letter: where they begin and their bucket.

    Case doesn't count, and digits and signs all count as one blank.
    """
    points = letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")]
    for order in ORDERS:
        n = len(points) - order + 1
        if n <= 0:
            return
        mixed, any_letter = np.full(n, order, np.uint64), np.zeros(n, bool)
        for k in range(order):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + points[k : k + n]
            any_letter |= points[k : k + n] > 0
        at = np.flatnonzero(any_letter)
        yield at, (mixed[at] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def lowered(text: str | None) -> str:
    return (text or "").lower()


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of every bucket (rows) in every language (columns), and the priors."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray
    log_prior: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """The most probable language of every text and its posterior probability."""
        totals, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), bool)
        for owners, joined in chunks(lowered(t) for t in texts):
            numbers, begins = np.array(owners).T
            for at, bucket in hashed_grams(joined):
                # The n-grams are in text order, so each text owns one run of them.
                edges = np.searchsorted(at, np.append(begins, len(joined)))
                own = np.flatnonzero(np.diff(edges))
                if len(own):
                    sums = np.add.reduceat(self.log_likelihood[bucket], edges[own], axis=0, dtype=np.float64)
                    np.add.at(totals, numbers[own], sums)
                    seen[numbers[own]] = True
        totals += self.log_prior
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = totals.argmax(axis=1)
        return pd.DataFrame({
            "lang_pred": np.where(seen, np.array(self.languages, dtype=object)[best], UNKNOWN),
            "score": np.where(seen, odds.max(axis=1) / odds.sum(axis=1), 0.0),
        })


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model on every labelled text; rows without a language or text teach nothing.

    Tasks count the n-grams of their texts per language and bucket; Spark adds
    the counts up, so at most languages x buckets numbers reach the driver.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for df in frames:
            for lang, of_lang in df.groupby("lang")["text"]:
                into = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                texts[lang] = texts.get(lang, 0) + len(of_lang)
                for _, joined in chunks(lowered(t) for t in of_lang):
                    for _, bucket in hashed_grams(joined):
                        into += np.bincount(bucket, minlength=len(into))
        for lang, into in counts.items():
            held = np.flatnonzero(into)
            # Bucket -1 counts the texts.
            yield pd.DataFrame({"lang": lang, "bucket": np.append(held, -1), "n": np.append(into[held], texts[lang])})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    total = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = total.toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; a model holds {MOST_LANGUAGES} at most")
    table, prior = np.zeros((1 << BUCKET_BITS, len(languages))), np.ones(len(languages))
    column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    grams = counts["bucket"].to_numpy() >= 0
    table[counts["bucket"][grams], column[grams]] = counts["n"][grams]
    prior[column[~grams]] = counts["n"][~grams]
    smoothed = table + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), np.log(prior / prior.sum()))


def language_of(text: Column, spark, model: LanguageModel) -> Column:
    """The predicted language of every whole text, as a struct of ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has seen no language.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    return predict(text)
