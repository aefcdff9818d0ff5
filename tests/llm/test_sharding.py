"""Shards by rendezvous hashing: balance, weights, growth and slot numbers."""

from pyspark.sql import functions as F

from pickkpi.llm.sharding import place_in_shards, rendezvous_shard

from .rows import odd_documents


def test_another_shard_only_takes_rows(spark):
    keys = spark.range(20_000)
    old, new = (rendezvous_shard(F.col("id"), {s: 1.0 for s in range(n)}) for n in (8, 9))
    rows = keys.select(old.alias("old"), new.alias("new")).toPandas()
    moved = rows[rows["old"] != rows["new"]]
    assert (moved["new"] == 8).all() and 0.08 < len(moved) / len(rows) < 0.14
    assert rows["old"].value_counts().between(2200, 2800).all()


def test_weights_set_the_shares(spark):
    shard = rendezvous_shard(F.col("id"), {0: 1.0, 1: 3.0})
    assert 0.73 < spark.range(20_000).where(shard == 1).count() / 20_000 < 0.77


def test_slots_are_gapless_in_every_shard(spark):
    docs = odd_documents(spark).repartition(4).withColumn("shard", rendezvous_shard(F.col("doc_id"), {0: 1.0, 1: 1.0, 5: 1.0}))
    rows = place_in_shards(docs).toPandas()
    assert len(rows) == docs.count()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert place_in_shards(docs.limit(0)).count() == 0
