"""Ids equal those of the reference library; decoding gives the text back."""

import os
import random

import numpy as np
import pytest
import tiktoken

from billmesh.llm.merge_transducer import ByteCodec, decode_ids, encode_texts
from billmesh.llm.tokenizing import SPLIT_PATTERN

FILES = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
# Made up for the test: odd white space, marks, scripts and special strings.
ODD = [
    "", " ", "   ", "\n\n a  b\t c \r\n", "it's  THE <|endoftext|>  end", "é ́a naïve", "日本語 テスト", " x  y ", "a \n b",
    "a\x1cb\x85c d　e  ", "12345 !!?? ---", "😀👍🏽 ok", "İstanbul ΣΑΣ ß", "a" * 3000, "ab" * 2000, " " * 500 + "x",
]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_ids_match_the_library(name):
    with open(_path(name), "rb") as f:
        codec = ByteCodec(f.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    pick, tokens = random.Random(11), list(codec.ranks)
    mixed = ["".join(pick.choice(tokens).decode("utf-8", "ignore") for _ in range(pick.randrange(1, 9))) for _ in range(4000)]
    for text in ODD + mixed:
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text), repr(text)
        assert "".join(codec.decode(ids)) == text


def test_characters_wait_for_their_last_byte_and_bad_bytes_are_marked():
    with open(_path(FILES[0]), "rb") as f:
        codec = ByteCodec(f.read())
    byte = {token[0]: rank for token, rank in codec.ranks.items() if len(token) == 1}
    assert "".join(codec.decode(byte[b] for b in "é😀".encode())) == "é😀"
    assert "".join(codec.decode([byte[0xF0], byte[0x61]])) == "�a"
    assert "".join(codec.decode([byte[0xC3]])) == "�"


def test_rows_come_back_with_nulls_and_repeats(spark):
    rows = [(1, "two words", "x"), (2, None, "x"), (2, None, "x"), (None, "no id", None), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    back = decode_ids(encode_texts(docs, _path(FILES[0])), _path(FILES[0])).collect()
    assert sorted(((r.doc_id, r.text) for r in back), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert encode_texts(docs.limit(0), _path(FILES[0])).count() == 0
