"""Tokenizers inside Spark tasks."""

from __future__ import annotations

import base64
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words remembered in one Python worker; the memory starts anew beyond it.
MEMORY_WORDS = 1_000_000
#: The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_CLOSING = ".,;:!?"


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte: its own, or the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class ByteLevelEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, ranks_file: bytes):
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; the end-of-text string inside it becomes its special token."""
        return self.encoding.encode_to_numpy(text, allowed_special="all")


class TokenCounter:
    """Exact token counts of a tokenizer that lower-cases, drops white space and merges within words.

    The tokens of a text are those of its words in order, and most words of a
    corpus repeat: a word seen before costs a dictionary lookup.
    """

    def __init__(self, tokenizer_file: bytes, chunk: int = 50_000, overlap: int = 500):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self.chunk, self.overlap = chunk, overlap
        self.memory: dict[str, int] = {"": 0}

    def _offsets(self, text: str) -> np.ndarray:
        """(start, end) of each token of ``text``, in characters."""
        found = self.tokenizer.encode(text, add_special_tokens=False).offsets
        return np.array(found, np.int64).reshape(-1, 2)

    def _count_letters(self, word: str) -> int | None:
        """Tokens of a word of plain letters, straight from its merges; None for any other word."""
        if not word.isalpha():
            return None
        if word.isascii():
            return len(self.tokenizer.model.tokenize(word.lower()))
        if max(word) < "\u0130" and is_normalized("NFC", word):
            letters = word.lower().encode().decode("latin-1").translate(_BYTE_LETTERS)
            return len(self.tokenizer.model.tokenize(letters))
        return None

    def _learn(self, words: set[str]) -> None:
        """Remember the token counts of new words; closing punctuation is a token run of its own."""
        memory, others = self.memory, []
        tails = {w[len(w.rstrip(_CLOSING)) :] for w in words}.difference(memory)
        for tail in tails:
            memory[tail] = len(self._offsets(tail))
        for word in words.difference(tails):
            stem = word.rstrip(_CLOSING)
            n = self._count_letters(stem)
            if n is None:
                others.append(word)
            else:
                memory[word] = n + memory[word[len(stem) :]]
        for i in range(0, len(others), 5_000):
            some = others[i : i + 5_000]
            begin = np.cumsum([0] + [len(w) + 1 for w in some])
            found = np.searchsorted(self._offsets(" ".join(some))[:, 0], begin)
            memory.update(zip(some, np.diff(found).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Texts longer than a chunk are counted by ``count_long``."""
        memory = self.memory
        if len(memory) > MEMORY_WORDS:
            memory.clear()
            memory[""] = 0
        split = [t.replace("\n", " ").split(" ") if len(t) <= self.chunk else None for t in texts]
        self._learn({word for words in split if words for word in words}.difference(memory))
        return [
            self.count_long(text) if words is None else sum(map(memory.__getitem__, words))
            for text, words in zip(texts, split)
        ]

    def count_long(self, text: str) -> int:
        """Tokens of a long text, from overlapping chunks.

        Two neighbouring chunks are spliced at the end of a token that both have
        and that white space follows: no token or merge reaches across white
        space, so neither chunk's cut end can have changed what is counted. When
        the overlap has no such place, it is doubled and encoded again.
        """
        total, begin, counted_to, overlap = 0, 0, 0, self.overlap
        while True:
            end = min(len(text), begin + self.chunk + overlap)
            tokens = self._offsets(text[begin:end]) + begin
            tokens = tokens[tokens[:, 0] >= counted_to]
            if end == len(text):
                return total + len(tokens)
            after = end - overlap
            following = self._offsets(text[after : end + overlap]) + after
            common = np.intersect1d(tokens[:, 1], following[:, 1])
            stable = [p for p in common.tolist() if after < p < end and text[p] in " \n"]
            if stable:
                total += int((tokens[:, 1] <= stable[-1]).sum())
                begin = counted_to = stable[-1]
                overlap = self.overlap
            else:
                overlap *= 2


@lru_cache(maxsize=2)
def byte_level_encoder(ranks_file: bytes) -> ByteLevelEncoder:
    """One encoder per Python worker, kept between tasks."""
    return ByteLevelEncoder(ranks_file)


@lru_cache(maxsize=2)
def token_counter(tokenizer_file: bytes) -> TokenCounter:
    """One counter per Python worker, kept between tasks."""
    return TokenCounter(tokenizer_file)
