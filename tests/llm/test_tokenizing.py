"""Remembered words, plain-letter words and spliced chunks give the tokenizers' own results."""

import os
import random

import pytest
from tokenizers import Tokenizer

from billmesh.llm.tokenizing import ByteLevelEncoder, TokenCounter

# Made up for the test: odd white space, marks, scripts and special strings.
ODD = [
    "", " ", "\n\n a  b\t c \r\n", "it's  THE <|endoftext|>  end <|startoftext|>x", "é ́a naïve", "日本語 テスト",
    "a\x1cb\x85c d　e  ", "12345 !!?? ---", "😀👍🏽 ok", "İstanbul ΣΑΣ ß", "<|endoftext|>", " x  y",
]


def _read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _random_texts(n):
    pick = random.Random(5)
    parts = ["alpha", "beta's", " ", "  ", "\n", "x1y2", "Ünder", "don't", "...", "\t", "123", "é"]
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(60))) for _ in range(n)]


def test_byte_level_ids_match_the_library():
    library = Tokenizer.from_buffer(_read("byte_bpe_50k.json"))
    encoder = ByteLevelEncoder(_read("byte_bpe_50k.tiktoken"))
    for text in ODD + _random_texts(300):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids, repr(text)


@pytest.mark.parametrize("chunk, overlap", [(50_000, 500), (7, 2), (20, 1)])
def test_counts_match_the_library(chunk, overlap):
    data = _read("word_bpe_49k.json")
    library, counter = Tokenizer.from_buffer(data), TokenCounter(data, chunk, overlap)
    texts = ODD + _random_texts(300) + ["unbroken" * 40, "word " * 300]
    expected = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(texts) == expected
