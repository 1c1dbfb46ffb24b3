"""Packed sequences hold every token once, without gaps, in about as few sequences as possible."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from billmesh.llm.packing import best_fit, fewest_sequences, pack, packed_sequences, token_pieces

CAPACITY = 16


def test_texts_come_back_whole(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {1: "a short text", 2: "", 3: None, 4: "many words in a row " * 40, 5: "x" * 31, 6: "Ünïcode 日本 " * 9}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, piece int")
    pieces = token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), CAPACITY)
    packed = pack(pieces, CAPACITY).cache()
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found, places = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        found[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = []
        for n, (piece, start, own) in enumerate(sorted(found[doc_id])):
            assert (piece, start) == (n, len(ids)) and (n == 0 or len(own) == CAPACITY)
            ids += own
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= CAPACITY
    joined = packed_sequences(packed).collect()
    assert {r.sequence_id: len(r.ids) // 4 for r in joined} == {s: sum(n for _, n in p) for s, p in places.items()}


def test_partitions_exchange_until_nothing_is_saved(spark):
    lengths = np.random.default_rng(4).integers(1, 60, 3_000)
    pieces = spark.createDataFrame([(int(n), None) for n in lengths], "length long, offset string")
    packed = pack(pieces, 100, partition_pieces=200)
    rows = packed.collect()
    assert packed.columns == ["length", "sequence_id", "offset"]
    assert sorted(r.length for r in rows) == sorted(lengths.tolist())
    assert len({r.sequence_id for r in rows}) <= fewest_sequences(lengths, 100) + 3
    assert pack(pieces.limit(0), 100).count() == 0


def test_the_bound_never_exceeds_a_packing():
    pick = np.random.default_rng(9)
    for _ in range(300):
        capacity = int(pick.integers(2, 40))
        lengths = pick.integers(1, capacity + 1, int(pick.integers(1, 30)))
        sequence, _ = best_fit(lengths, capacity)
        assert fewest_sequences(lengths, capacity) <= len(set(sequence.tolist()))
    assert fewest_sequences(np.array([6, 6, 6]), 10) == 3  # no two fit together, though the sum needs only two


def test_columns_of_any_name_stay(spark):
    names = ["_key", "_part", "_loose", "column1", "sequence_id"]
    pieces = spark.createDataFrame([(7, 1, "a", True, 2, 3), (8, 1, "b", None, 2, 3)], ["length", *names])
    packed = pack(pieces, 10)
    assert packed.columns == ["length", *names[:4], "sequence_id", "offset"]
    assert sorted(tuple(r)[:5] for r in packed.collect()) == [(7, 1, "a", True, 2), (8, 1, "b", None, 2)]
