"""The text jobs over one folder of tables: each applies an operator to all documents.

Every job takes the session and the folder that holds ``documents.parquet``
and the other tables, and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickkpi.llm import (
    decontamination, histogram_packing, language, licences, near_duplicates, packing, quality, repeats, sharding, token_counts,
    token_files, whitening,
)
from pickkpi.llm.storage import delete_at_exit, stored
from pickkpi.session import new_work_dir

#: Tokens that one training sequence holds.
SEQUENCE_TOKENS = 2048
#: Equal weights of the shards that documents are dealt to.
SHARDS = {shard: 1.0 for shard in range(8)}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def bpe_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token runs, packed into as few sequences as best fit finds."""
    runs = packing.token_runs(documents(spark, tables_dir), bpe_file(), SEQUENCE_TOKENS)
    return packing.pack(runs, SEQUENCE_TOKENS)


def write_documents_as_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as ORC files, and return what the files hold of each."""
    path = new_work_dir(spark, "token-files")
    docs = documents(spark, tables_dir)
    token_files.write_token_files(docs, path, bpe_file())
    delete_at_exit(docs, path)
    written = token_files.read_token_files(spark, path)
    return written.select("doc_id", "start", "n_tokens", token_files.ids_crc32("token_ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; one document in five is held out of the training."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), spark, model).alias("p"))
    return predicted.select("doc_id", "held_out", "p.lang_pred", "p.score")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to eight shards by their id, and show where a ninth shard would take them."""
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    grown = SHARDS | {len(SHARDS): 1.0}
    rows = documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(key, SHARDS).alias("shard"),
        sharding.rendezvous_shard(key, grown).alias("grown_shard"),
    )
    return sharding.place_in_shards(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base measures of every document, and whether it passes the quality thresholds."""
    measured = quality.measure_text(documents(spark, tables_dir))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & quality.passes()).alias("kept"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that the corpus holds more than once."""
    cut = repeats.remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, and how many edits part the two."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.benchmark_matches(F.col("text"), benchmark)
    return documents(spark, tables_dir).select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, named by the least document id in it."""
    rows = near_duplicates.near_duplicate_classes(documents(spark, tables_dir).select("doc_id", "text"))
    rows = stored(rows.select("doc_id", F.col("class_id").alias("row_class")), "near-classes")
    names = rows.groupBy("row_class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(stored(names, "near-names"), "row_class").select("doc_id", "class_id", "class_size")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents that states a known licence."""
    return licences.licence_notices(documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(documents(spark, tables_dir), vocabulary)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the four directions of greatest variance, each scaled to variance 1.

    A deviation that a long can't hold is null.
    """
    embeddings = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    rows = whitening.whitened_vectors(embeddings, components=4)
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def pack_without_padding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences that are full, or as long as a power of two."""
    pieces = histogram_packing.packed_sequences(documents(spark, tables_dir), bpe_file(), SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
