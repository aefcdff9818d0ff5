"""Language identification on made-up languages of different letters."""

import random
import tracemalloc

from pyspark.sql import functions as F

from pickkpi.llm import language

from .rows import odd_documents

SYLLABLES = {"aa": "ka lo mi na".split(), "bb": "sch ung ter ein".split(), "cc": "éa ou èr ai".split()}


def made_up(lang, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randint(3, 40)))


def test_held_out_texts_are_recognised(spark):
    rows = spark.createDataFrame([(made_up(x, i), x) for x in SYLLABLES for i in range(80)], "text string, lang string")
    taught = spark.createDataFrame([(None, "aa"), ("text", None)], rows.schema).union(rows)
    model = language.train(taught)
    assert model.languages == ("aa", "bb", "cc")
    unseen = spark.createDataFrame([(made_up(x, i), x) for x in SYLLABLES for i in range(1000, 1100)], rows.schema)
    got = unseen.select("lang", language.language_of(F.col("text"), spark, model).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in got) >= 297
    odd = odd_documents(spark).select("doc_id", language.language_of(F.col("text"), spark, model).alias("p")).collect()
    assert {r.doc_id for r in odd if r.p.lang_pred == "und"} == {1, 2, 3}
    assert all(0 <= r.p.score <= 1 for r in odd)


def test_chunks_and_batches_do_not_change_a_prediction(spark, monkeypatch):
    rows = spark.createDataFrame([(made_up(x, i), x) for x in SYLLABLES for i in range(30)], "text string, lang string")
    model = language.train(rows)
    texts = [made_up(x, i) for x in SYLLABLES for i in range(5)]
    together = model.predict(texts)
    for i, text in enumerate(texts):
        alone = model.predict([text]).iloc[0]
        assert alone["lang_pred"] == together["lang_pred"][i] and abs(alone["score"] - together["score"][i]) < 1e-9


def test_no_labels_leave_every_text_unknown(spark):
    model = language.train(spark.createDataFrame([], "text string, lang string"))
    assert odd_documents(spark).where(language.language_of(F.col("text"), spark, model)["lang_pred"] != "und").count() == 0


def test_many_texts_take_little_more_memory_than_few(spark):
    model = language.train(spark.createDataFrame([(made_up(x, 1), x) for x in SYLLABLES], "text string, lang string"))
    peaks = []
    for n in (400, 8000):
        texts = [made_up("aa", i) for i in range(n)]
        language.letters()
        tracemalloc.start()
        model.predict(texts)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 3 * peaks[0]
