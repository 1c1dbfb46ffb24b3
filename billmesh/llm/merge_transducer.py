"""Byte-level BPE as a transducer that is built while it runs.

Read byte by byte, a text allows several ways to go on: each path is the tokens
it has taken and the beginning of its next one. Two tokens can follow each other
only if no merge would ever have joined bytes across the gap between them, and
that alone leaves one path for every finished text. The paths alive after some
bytes, less the tokens that all of them begin with, are one state of a
deterministic transducer. Those common tokens are certain, and are emitted; no
path stays undecided for longer than the longest token. States and moves are
made when a text first needs them and kept for the next.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import islice, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billmesh.llm.tokenizing import SPLIT_PATTERN

#: States, pairs of neighbours and split words remembered in one Python worker; each memory starts anew beyond it.
MEMORY_STATES = 250_000
MEMORY_PAIRS = 300_000
MEMORY_WORDS = 800_000
#: Longer words are not remembered.
_WORD_LETTERS = 64
_ROWS = 500  # texts encoded together; bounds what they take in memory
_IDS_AT_ONCE = 100_000
_START = -1


class _State:
    """Paths (tokens not emitted yet, last token, begun bytes), with the moves known so far."""

    __slots__ = ("paths", "moves")

    def __init__(self, paths: tuple):
        self.paths = paths
        self.moves: dict[int, tuple[_State, tuple[int, ...]]] = {}


class MergeTransducer:
    """Token ids of words, from merge ranks by token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        longer = {token[:end] for token in ranks for end in range(1, len(token))}
        #: What the beginnings of tokens are: the rank of one that is a token itself, and whether a longer token begins so.
        self.begun = {begun: (ranks.get(begun), begun in longer) for begun in longer.union(ranks)}
        self.halves_of: dict[int, tuple[int, int] | None] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = self._state((((), _START, b""),))

    def _state(self, paths: tuple) -> _State:
        state = self.states.get(paths)
        if state is None:
            state = self.states[paths] = _State(paths)
        return state

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a byte, and where no merges lead to it."""
        if token not in self.halves_of:
            parts = [bytes([byte]) for byte in self.tokens[token]]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in pairwise(parts)]
                first = min(range(len(ranks)), key=ranks.__getitem__)
                if ranks[first] == len(self.ranks):
                    break
                parts[first : first + 2] = [parts[first] + parts[first + 1]]
            self.halves_of[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves_of[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging ``left`` and ``right`` side by side leaves both as they are.

        Their merges are undone, the latest first. A pair met at the gap would have
        been joined if that merge ranks before the one that took a side of it away;
        of equal ranks, the one further left goes first.
        """
        for token in (left, right):
            if len(self.tokens[token]) > 1 and self.halves(token) is None:
                return False
        before = len(self.ranks)
        ranks, tokens, halves = self.ranks, self.tokens, self.halves_of
        while True:
            if ranks.get(tokens[left] + tokens[right], before) < before:
                return False
            undo_left = halves[left] if left in halves else self.halves(left)
            undo_right = halves[right] if right in halves else self.halves(right)
            if undo_left and (not undo_right or left > right):
                before, left = left, undo_left[1]
            elif undo_right:
                before, right = right + 1, undo_right[0]
            else:
                return True

    def _move(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        paths, read, beginnings, apart = [], bytes((byte,)), self.begun, self.apart
        for waiting, last, begun in state.paths:
            begun += read
            known = beginnings.get(begun)
            if known is None:
                continue
            token, longer = known
            if token is not None:
                follows = apart.get((last, token))
                if follows is None:
                    follows = apart[last, token] = last == _START or self._stay_apart(last, token)
                if follows:
                    paths.append(((*waiting, token), token, b""))
            if longer:
                paths.append((waiting, last, begun))
        certain = paths[0][0]
        for waiting, _, _ in paths:
            while waiting[: len(certain)] != certain:
                certain = certain[:-1]
            if not certain:
                break
        else:
            emitted = len(certain)
            paths = [(waiting[emitted:], last, begun) for waiting, last, begun in paths]
        move = state.moves[byte] = self._state(tuple(paths)), certain
        return move

    def encode(self, word: bytes) -> array:
        """The ids of ``word``, as unsigned 32-bit numbers."""
        if len(self.states) > MEMORY_STATES:
            self._forget()
        if len(self.apart) > MEMORY_PAIRS:
            self.apart.clear()
        state, ids = self.start, array("I")
        for byte in word:
            state, certain = state.moves.get(byte) or self._move(state, byte)
            if certain:
                ids.extend(certain)
        # A word that is a token whole stays so, even if no merges lead to it: that path is the shortest.
        ids.extend(min((waiting for waiting, _, begun in state.paths if not begun), key=len))
        return ids


def _between_single_spaces(text: str) -> list[str]:
    """``text`` cut at its single spaces that have no other white space beside them."""
    parts = text.split(" ")
    loose = [not part or part[0].isspace() or part[-1].isspace() for part in parts]
    if not any(loose):
        return parts
    cut = [parts[0]]
    for i in range(1, len(parts)):
        if loose[i - 1] or loose[i]:
            cut[-1] += " " + parts[i]
        else:
            cut.append(parts[i])
    return cut


class _Remembered(dict):
    """Values by string, made by ``make`` when first asked for."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(key) <= _WORD_LETTERS:
            self[key] = value
        return value


class ByteCodec:
    """Encodes and decodes texts, and remembers the ids of words."""

    def __init__(self, ranks_file: bytes):
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.words = _Remembered(self._encode_word)
        self.after_space = _Remembered(self._encode_after_space)

    @cached_property
    def transducer(self) -> MergeTransducer:
        return MergeTransducer(self.ranks)

    def _encode_word(self, word: str) -> bytes:
        return self.transducer.encode(word.encode()).tobytes()

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split.findall(text)))

    def _encode_after_space(self, text: str) -> bytes:
        first, *others = self.split.findall(" " + text)
        # A word is remembered without its space, whether or not more follows it.
        begin = self.after_space[first[1:]] if others and len(first) > 1 else self._encode_word(first)
        return begin + b"".join(map(self.words.__getitem__, others))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers.

        A single space with no other white space beside it always begins a word,
        so what lies between such spaces is split and remembered by itself.
        """
        if len(self.words) + len(self.after_space) > MEMORY_WORDS:
            self.words.clear()
            self.after_space.clear()
        first, *others = _between_single_spaces(text)
        return self._encode_words(first) + b"".join(map(self.after_space.__getitem__, others))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of ``ids`` in parts, as they come in.

        A character may be spread over tokens, also over those of two parts: its
        first bytes wait for the others. Bytes that are no UTF-8 become U+FFFD.
        """
        characters, ids = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids)
        while some := list(islice(ids, _IDS_AT_ONCE)):
            yield characters.decode(b"".join(map(self.tokens.__getitem__, some)))
        yield characters.decode(b"", final=True)


@lru_cache(maxsize=2)
def byte_codec(ranks_file: bytes) -> ByteCodec:
    """One codec per Python worker, kept between tasks."""
    return ByteCodec(ranks_file)


def _with_codec(rows: DataFrame, ranks_file: str, run, schema: str) -> DataFrame:
    """``rows`` in Arrow batches through ``run(codec, batch)``, a few rows at a time."""
    with open(ranks_file, "rb") as f:
        data = rows.sparkSession.sparkContext.broadcast(f.read())

    def run_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(data.value)
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS):
                yield run(codec, batch.slice(i, _ROWS))

    return rows.mapInArrow(run_all, schema)


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids) of every text: little-endian unsigned 32-bit token ids, one row per input row.

    ``ranks_file``: base64 tokens with their ranks, one a line. Words are split by the
    pattern of byte-level vocabularies; the names of special tokens are ordinary
    text. A null or empty text has no ids. Other columns are left out.
    """

    def run(codec: ByteCodec, rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = [codec.encode(text.as_py() or "") for text in rows["text"]]
        return pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_codec(docs, ranks_file, run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids) as ``encode_texts`` gives them; null ids are an empty text."""

    def run(codec: ByteCodec, rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = ["".join(codec.decode(memoryview(ids.as_py() or b"").cast("I"))) for ids in rows["ids"]]
        return pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return _with_codec(encoded.select("doc_id", "ids"), ranks_file, run, "doc_id long, ids binary, text string")
