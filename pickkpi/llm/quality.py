"""Rule-based text quality: measures, a table of thresholds, and one projection that applies it.

Everything is built from Spark SQL functions; a text is measured inside its
own row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to",
    "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "aux", "dans", "de", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pour", "que", "qui",
    "sur", "un", "une",
    "al", "con", "del", "el", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)


@dataclass(frozen=True)
class Threshold:
    """A text passes if ``least <= measure <= most``; a bound left out is open."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Limits on length, symbols, function words and repeated lines.
DEFAULT_THRESHOLDS = (
    Threshold("n_words", least=10),
    Threshold("mean_word_chars", least=2, most=12),
    Threshold("symbols_per_word", most=0.1),
    Threshold("stop_word_share", least=0.02),
    Threshold("dup_line_share", most=0.3),
    Threshold("repeat_word_share", most=0.2),
)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``then``."""
    return F.transform(F.array(value), then)[0]


def _has_word(line: Column) -> Column:
    return F.length(F.translate(line, BLANKS, "")) > 0


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that the text holds twice or more.

    Windows are sorted by hash, so equal ones become neighbours; the words of
    the repeated ones are then counted in text order, each once.
    """
    starts = F.sequence(F.lit(0), F.size(words) - size)
    windows = F.transform(
        starts, lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("h"), i.alias("at"))
    )

    def repeated(s: Column) -> Column:
        same = lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
        return F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"])

    covered = F.aggregate(
        F.array_sort(_let(F.array_sort(windows), repeated)),
        F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(size), at - acc["last"])).alias("n"), at.alias("last")),
        lambda acc: acc["n"],
    )
    return F.when(F.size(words) > size, covered).otherwise(F.lit(0))


def measure_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the measures of every text; a null text measures as an empty one.

    Counts: n_words, word_chars, n_symbols, n_lines (lines with a word),
    n_dup_lines, n_repeat_words, n_stop_words. Shares of an empty text are null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(
        F.col(id_col),
        F.filter(F.split(text, BLANK_RUN), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), _has_word).alias("lines"),
        F.length(F.translate(text, BLANKS, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
    )
    counts = parts.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    return counts.withColumns({
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
    })


def passes(thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS) -> Column:
    """The thresholds as one boolean expression; a measure that is null fails its threshold."""
    verdict = F.lit(True)
    for t in thresholds:
        for limit, within in ((t.least, lambda c, v: c >= v), (t.most, lambda c, v: c <= v)):
            if limit is not None:
                verdict = verdict & F.coalesce(within(F.col(t.measure), F.lit(limit)), F.lit(False))
    return verdict
