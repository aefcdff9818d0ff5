"""Sequences packed over the histogram of lengths: nothing lost, nothing padded, few cuts."""

import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pickkpi.llm import histogram_packing as hp

from .rows import ODD, odd_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def check(pieces, lengths, capacity):
    """Every token lies in one piece, packs have no gap, and all are full or powers of two; returns the packs."""
    for item, own in pieces.groupby("item"):
        own = own.sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == lengths[item]
    fills = []
    for _, pack in pieces.groupby("pack"):
        pack = pack.sort_values("offset")
        assert pack["offset"].tolist() == [0, *pack["length"].cumsum()[:-1]]
        fills.append(int(pack["length"].sum()))
    assert sum(fills) == sum(lengths)
    short = [n for n in fills if n != capacity]
    assert len(set(short)) == len(short) and all(n.bit_count() == 1 for n in short) and sum(short) < capacity
    return fills


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 150), max_size=60), st.sampled_from([16, 50, 64]))
def test_packs_are_full(lengths, capacity):
    check(hp.pack_lengths(np.array(lengths, np.int64), capacity), lengths, capacity)


def test_few_items_are_cut():
    lengths = np.random.default_rng(1).geometric(1 / 400, 20_000)
    pieces = hp.pack_lengths(lengths, 2048)
    packs = check(pieces, lengths, 2048)
    assert len(pieces) - len(lengths) < 1.5 * len(packs)


def test_one_length_may_hold_most_items():
    runs = hp.shortest_pack_first(Counter({700: 1_000_000_000, 3: 5}), 2048)
    assert len(runs) < 5000 and sum(n * size for _, _, n, _, size, _, _ in runs) == 700_000_000_015


def test_sequences_give_back_every_text(spark):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    want = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in ODD)
    rows = hp.packed_sequences(odd_documents(spark).repartition(3), PATH, 64, block_tokens=5000).toPandas()
    rows["ids"] = [np.frombuffer(b, "<u4") for b in rows["token_ids"]]
    assert (rows["ids"].map(len) == rows["length"]).all()
    whole = rows[~rows["doc_id"].isin([5])].sort_values("start").groupby("doc_id", dropna=False)
    got = {None if k != k else int(k): tuple(np.concatenate(g["ids"].tolist()).tolist()) for k, g in whole}
    assert got == {i: ids for i, ids in want if i != 5}
    assert rows["length"].sum() == sum(len(ids) * n for (_, ids), n in want.items())
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert int(sequence["length"].sum()).bit_count() == 1
    assert hp.packed_sequences(odd_documents(spark).limit(0), PATH).count() == 0
