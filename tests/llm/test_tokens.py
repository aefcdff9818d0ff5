"""Token ids, packed sequences and token files against the tokenizer run on whole texts."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pickkpi.llm import packing, token_files
from pickkpi.llm.tokens import TextEncoder

from .rows import ODD, odd_documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


ENCODER = []


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list(" \n\t\r\x1c\x1f\x85  　​\x00'sab.1é漢<|>"))))
def test_cut_texts_encode_like_whole_ones(plain, text):
    ENCODER[:] = ENCODER or [TextEncoder(PATH, remembered=50)]
    assert ENCODER[0].encode([text], 0)[0].tolist() == plain(text)


def test_runs_cover_every_text_and_sequences_have_no_gap(spark, plain):
    runs = packing.token_runs(odd_documents(spark), PATH, 64)
    rows = packing.pack(runs.repartition(5), 64, block=100).toPandas()
    ids = [plain(t) for _, t in ODD]
    assert rows["length"].sum() == sum(map(len, ids)) and rows["length"].max() == 64
    for _, seq in rows.groupby("sequence_id"):
        seq = seq.sort_values("offset")
        assert seq["offset"].tolist() == [0, *seq["length"].cumsum()[:-1]] and seq["length"].sum() <= 64
    long = rows[rows["doc_id"] == 7].sort_values("piece")
    want = ids[6]
    assert long["piece"].tolist() == list(range(len(long))) and (long["length"].iloc[1:] == 64).all()
    assert [zlib.crc32(np.array(want[s : s + n], "<u4").tobytes()) for s, n in zip(long["start"], long["length"])] == long["ids_crc32"].tolist()


def test_packing_reaches_the_least_number_of_sequences(spark):
    # Halves and quarters that only meet across tasks, a null, a zero and an item above the capacity.
    lengths = [50] * 7 + [25] * 2 + [None, 0, 130]
    items = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "i int, length int").repartition(9, "i")
    rows = packing.pack(items, 100).toPandas()
    assert len(rows) == len(lengths)
    assert rows[rows["length"] > 0]["sequence_id"].nunique() == 5
    assert packing.pack(items.limit(0), 100).count() == 0


def test_token_files_round_trip_in_order(spark, plain, scratch_dir):
    path = f"{scratch_dir}/ids"
    token_files.write_token_files(odd_documents(spark).repartition(4), path, PATH)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, _ in ODD), key=lambda i: -1 if i is None else i)
    texts = {i: plain(t) for i, t in ODD if i != 5}
    at = 0
    for r in got:
        assert r.start == at and r.n_tokens == len(r.token_ids)
        assert r.doc_id == 5 or r.token_ids == texts[r.doc_id]
        at += r.n_tokens
    token_files.write_token_files(odd_documents(spark).limit(0), f"{path}-none", PATH)


def test_very_long_and_short_texts_mix(spark, plain):
    text = prose(9, 5000)
    assert TextEncoder(PATH).encode([text, "", text], 0)[2].tolist() == plain(text)
