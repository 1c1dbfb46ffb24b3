"""The best documents for each of many questions, ranked by the terms they share.

A first pass reduces every text to its length and its counts of the questions'
terms. Documents are then searched in blocks. Bitmaps say which of a block's
documents hold a term; those of a question's terms, side by side, give each
document a mask of what it matches. No document can score more than the terms of
its mask at their best in the block, so the masks are taken by descending maximum,
and a question is finished once the next maximum is below its last place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from billmesh.storage import checkpoint_root, new_workspace

#: Terms of the questions that are searched in one pass over the documents.
PASS_TERMS = 2_000_000
#: Documents searched together.
BLOCK_DOCUMENTS = 65_536
#: How much length counts in a score, in per cent.
LENGTH_WEIGHT = 75
_MASK_TERMS = 64
_SLICE_BYTES = 4_000_000
_FIRST_STEP = 64
# Letters, digits and all beyond ASCII make terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_FOUND = "item_id long, doc_id long, score long"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, slice by slice."""
    begin = 0
    while begin < len(text):
        end = len(text)
        if end - begin > _SLICE_BYTES:  # cut only where no term is
            gap = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]").search(text, begin + _SLICE_BYTES)
            end = gap.end() if gap else end
        yield text[begin:end].translate(_TERM_BYTES).split()
        begin = end


@dataclass
class _Questions:
    """Questions of one pass: their terms, numbered, and for each question its (term, times)."""

    terms: dict[bytes, int]
    items: list[tuple[int, np.ndarray, np.ndarray]]


def _passes(items: DataFrame) -> Iterator[_Questions]:
    """The questions in turn, some for each pass; the driver holds no more than these."""
    terms: dict[bytes, int] = {}
    held: list[tuple[int, np.ndarray, np.ndarray]] = []
    size = 0
    for row in items.toLocalIterator():
        counts = Counter(term for some in terms_of(bytes(row.text)) for term in some)
        if not counts:
            continue
        numbers = [terms.setdefault(term, len(terms)) for term in counts]
        held.append((row.item_id, np.array(numbers), np.array(list(counts.values()), np.int64)))
        size += len(counts)
        if size > PASS_TERMS:
            yield _Questions(terms, held)
            terms, held, size = {}, [], 0
    if held:
        yield _Questions(terms, held)


def _count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, times) of the documents that have a term, for the terms given."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"]:
                length, counts = 0, Counter()
                for words in terms_of(text.as_py() or b""):
                    length += len(words)
                    counts.update([n for word in words if (n := number(word)) is not None])
                lengths.append(length)
                found.append(list(counts))
                times.append(list(counts.values()))
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()),
                       pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "times"])

    schema = "doc_id long, length long, terms array<int>, times array<long>"
    return docs.mapInArrow(run, schema).where("length > 0")


class _Block:
    """Documents with their term counts, searched for one question at a time."""

    def __init__(self, table: pa.Table, n_terms: int, corpus: Row):
        self.ids = table["doc_id"].to_numpy()
        sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
        self.begins = np.concatenate([[0], np.cumsum(sizes)])
        self.terms = table["terms"].combine_chunks().flatten().to_numpy()
        times = table["times"].combine_chunks().flatten().to_numpy()
        length = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * table["length"].to_numpy() * corpus.documents // corpus.terms
        self.worth = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes))
        self.best_worth = np.zeros(n_terms, np.int64)
        np.maximum.at(self.best_worth, self.terms, self.worth)
        present = np.unique(self.terms)
        self.row_of = np.full(n_terms, -1)
        self.row_of[present] = np.arange(len(present))
        order = np.argsort(self.terms, kind="stable")
        holders = np.repeat(np.arange(len(self.ids)), sizes)[order]
        edges = np.searchsorted(self.terms[order], np.append(present, n_terms))
        self.bitmaps = np.zeros((len(present), -(-len(self.ids) // 8)), np.uint8)
        for row, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
            holds = np.zeros(len(self.ids), bool)
            holds[holders[begin:end]] = True
            self.bitmaps[row] = np.packbits(holds)

    def masks(self, terms: np.ndarray) -> np.ndarray:
        """For each document, which of up to 64 ``terms`` it holds, as bits from the lowest."""
        holds = np.unpackbits(self.bitmaps[self.row_of[terms]], axis=1, count=len(self.ids))
        packed = np.zeros((_MASK_TERMS // 8, len(self.ids)), np.uint8)
        packed[: -(-len(terms) // 8)] = np.packbits(holds, axis=0, bitorder="little")
        return np.ascontiguousarray(packed.T).view("<u8").ravel()

    def scores(self, documents: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of ``documents`` (places in the block), from a weight for every term."""
        sizes = self.begins[documents + 1] - self.begins[documents]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.begins[documents] - ends + sizes, sizes)
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[at]] * self.worth[at])])
        return sums[ends] - sums[ends - sizes]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """``best``, rows of (score, doc_id) with the first place first, after this block's documents."""
        terms = terms[self.row_of[terms] >= 0]
        if not len(terms):
            return best
        most = weights[terms] * self.best_worth[terms]
        order = np.argsort(-most, kind="stable")
        terms, most = terms[order], most[order]
        # Terms beyond the mask, those that weigh least, may be in any document.
        masks, group, sizes = np.unique(self.masks(terms[:_MASK_TERMS]), return_inverse=True, return_counts=True)
        bits = np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, : len(terms)]
        maximum = bits.astype(np.int64) @ most[:_MASK_TERMS] + most[_MASK_TERMS:].sum()
        falling = np.argsort(-maximum, kind="stable")
        place = np.empty_like(falling)
        place[falling] = np.arange(len(falling))
        documents = np.argsort(place[group], kind="stable")
        bounds = np.repeat(-maximum[falling], sizes[falling])  # negative, so that they rise
        at, step = 0, _FIRST_STEP
        while True:
            last = best[k - 1, 0] if len(best) == k else 1
            end = min(at + step, int(np.searchsorted(bounds, -last, side="right")))
            if end <= at:
                return best
            some = documents[at:end]
            found = np.column_stack([self.scores(some, weights), self.ids[some]])
            best = np.concatenate([best, found[found[:, 0] >= last]])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
            at, step = end, 2 * step


def _search_pass(docs: DataFrame, questions: _Questions, k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for the questions of one pass."""
    spark = docs.sparkSession
    path = new_workspace(spark, "term_counts")
    _count_terms(docs, questions.terms).write.parquet(path)
    counted = spark.read.schema("doc_id long, length long, terms array<int>, times array<long>").parquet(path)
    corpus = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("terms")).first()
    weights = np.zeros(len(questions.terms), np.int64)
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    for term, df in holders.collect():
        weights[term] = np.floor(1000 * np.log((2 * corpus.documents + 2) / (2 * df + 1)))
    sent = spark.sparkContext.broadcast((questions.items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = sent.value
        best = [np.zeros((0, 2), np.int64) for _ in items]
        own = np.zeros_like(weights)

        def search(held: list[pa.RecordBatch]) -> None:
            block = _Block(pa.Table.from_batches(held), len(weights), corpus)
            for i, (_, terms, times) in enumerate(items):
                own[terms] = weights[terms] * times
                best[i] = block.search(terms, own, best[i], k)
                own[terms] = 0

        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= BLOCK_DOCUMENTS:
                search(held)
                held, size = [], 0
        if held:
            search(held)
        for (item_id, _, _), found in zip(items, best):
            if len(found):
                columns = [np.full(len(found), item_id), found[:, 1].copy(), found[:, 0].copy()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, _FOUND)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of ``docs`` for each of ``items``.

    ``docs``: (doc_id, text), ``items``: (item_id, text). Terms are runs of letters,
    digits and characters beyond ASCII. A term counts the more, the fewer documents
    hold it, the more often the item has it, and the more often the document has it
    for its length. Only scores above 0 rank; ties go to the smaller doc_id.

    Rows without an id are left out; a null text has no terms. A repeated item_id
    keeps its first text in alphabetical order. Repeated rows of a document rank one
    by one. Further columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)

    def texts(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text")).where(F.col(key).isNotNull())

    docs = texts(docs, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"))
    asked = texts(items, "item_id").groupBy("item_id").agg(F.min("text").alias("text")).where("text IS NOT NULL")
    found = spark.createDataFrame([], _FOUND)
    for questions in _passes(asked.select("item_id", F.col("text").cast("binary").alias("text"))):
        found = found.unionByName(_search_pass(docs, questions, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
