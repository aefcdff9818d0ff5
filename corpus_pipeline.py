"""From raw documents to packed training sequences, in five stages.

Every stage gets the documents that the one before kept, and the folder of
the other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickkpi.llm import decontamination, language, near_duplicates, packing, queries, repeats
from pickkpi.llm.storage import stored

#: Words from which a repeated passage is cut, and bytes that so many short words have at least.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 101


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language, such as those without a letter.

    Where no document names its language, none can be recognised, and all with a letter stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = language.language_of(F.col("text"), spark, model)
    return docs.where(found["lang_pred"] != language.UNKNOWN)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every class of near duplicates."""
    return near_duplicates.near_duplicate_classes(docs).where("first_of_class").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that the corpus repeats out of the texts; a text that has none stays as it is."""
    cut = repeats.remove_repeats(docs, PASSAGE_BYTES, words=PASSAGE_WORDS)
    text = F.when(F.col("n_removed") > 0, repeats.as_text(F.col("kept"))).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return docs.where(F.size(decontamination.benchmark_matches(F.col("text"), benchmark)) == 0)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token runs of the documents, packed into sequences."""
    runs = packing.token_runs(docs, queries.bpe_file(), queries.SEQUENCE_TOKENS)
    return packing.pack(runs, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = queries.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
