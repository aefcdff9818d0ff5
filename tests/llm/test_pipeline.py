"""The stages from documents to sequences on a few made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from pickkpi.llm import packing

from .rows import prose


def test_each_stage_takes_effect(spark, scratch_dir):
    passage, item = prose(900, 90), prose(901, 30)
    texts = [prose(i, 80) for i in range(6)] + [prose(0, 80), "1234 !!", None, f"{prose(20, 60)} {item}"]
    texts += [f"{prose(30, 60)} {passage}", f"{passage} {prose(31, 60)}"]
    # A passage of 51 words is cut; one of 35 stays.
    for seed, n in ((910, 51), (920, 35)):
        texts += [f"{prose(seed + 1, 60)} {prose(seed, n)}", f"{prose(seed, n)} {prose(seed + 2, 60)}"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept, now = {}, spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = corpus_pipeline.stored(stage(spark, now, scratch_dir), "case")
        assert now.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in now.collect()}
    assert set(range(len(texts))) - set(kept["language"]) == {7, 8}
    assert len(set(kept["language"]) - set(kept["near duplicates"])) == 1
    cut = kept["repeated passages"]
    assert set(cut) == set(kept["near duplicates"]) and {i for i in cut if cut[i] != texts[i]} == {10, 11, 12, 13}
    assert set(cut) - set(kept["benchmark passages"]) == {9}
    final = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in final.collect()} == set(kept["benchmark passages"])
    assert final.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_extra_columns_pass_through_whatever_their_names(spark, scratch_dir):
    # Made-up columns named like those that the stages and operators add for themselves.
    extra = ["row", "host", "_task", "_row", "doc", "cut", "runs", "root", "first", "text_", "_node"]
    passage = prose(940, 55)
    texts = [prose(950, 60), prose(950, 60), f"{prose(951, 60)} {passage}", f"{passage} {prose(952, 60)}", None]
    # 51 words of one letter.
    short = " ".join("abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwxyz"[i] for i in range(51))
    texts += [f"{prose(953, 60)} {short}", f"{short} {prose(954, 60)}"]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"`{c}` string" for c in extra)
    docs = spark.createDataFrame([(i, t, "en", *extra) for i, t in enumerate(texts)], schema)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, prose(960, 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = corpus_pipeline.stored(stage(spark, now, scratch_dir), "extra")
        assert now.columns == docs.columns and now.select(*extra).distinct().collect() == [tuple(extra)]
        if name == "repeated passages":
            assert {r.doc_id for r in now.collect() if r.text != texts[r.doc_id]} == {2, 3, 5, 6}
    runs = docs.select("doc_id", *extra).withColumn("length", F.lit(30))
    packed = packing.pack(runs.repartition(3), 64)
    assert packed.select(*extra).distinct().collect() == [tuple(extra)] and packed.select("sequence_id").distinct().count() == 4


def test_documents_without_language_labels_stay(spark):
    texts = [prose(1, 40), "漢字", "1234 !!", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1}
