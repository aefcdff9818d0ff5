"""Quality measures against a plain Python count of the same texts."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from pickkpi.llm.quality import Threshold, measure_text, passes

from .rows import ODD, odd_documents, prose


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_odd_rows_measure_as_counted(spark):
    got = measure_text(odd_documents(spark)).select(COLUMNS).collect()
    assert sorted(map(tuple, got)) == sorted(counted(t) for _, t in ODD)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("ab \n\r\x0b\x85é#|")), max_size=60), min_size=30, max_size=60))
def test_repetitive_texts_measure_as_counted(spark, texts):
    texts += [" ".join(["a b c d e f"] * 3), "a " * 12, "a b c d e", prose(5, 90) * 2]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r[0]: tuple(r)[1:] for r in measure_text(rows).select("doc_id", *COLUMNS).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_thresholds_keep_prose_and_drop_junk(spark):
    junk = ["", "| # | " * 40, "zzz qqq kkk " * 20, "Buy it now and call.\n" * 30]
    rows = spark.createDataFrame([(0, prose(1, 200)), *enumerate(junk, 1)], "doc_id int, text string")
    assert [r.doc_id for r in measure_text(rows).where(passes()).collect()] == [0]
    assert measure_text(rows).where(passes([Threshold("n_words", most=0)])).count() == 1
