"""Toxicity of documents from a lexicon, its misspellings and their context.

The lexicon starts with common insults and learns further words and word stems
that labelled toxic documents hold and clean ones don't. It forms a trie, which
is intersected with Levenshtein automata: one walk over the letters of a word
finds every term within its allowed distance. A hit counts separately where the
words around it quote or report. A logistic regression weighs the counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billmesh.llm.labelled import fit_logistic, labelled_sample

#: Insults that are counted before anything is learned.
INSULTS = ("idiot", "moron", "loser", "scum", "stupid", "imbecile", "worthless", "pathetic", "disgusting", "retard")
#: Words near a hit that mark it as reported speech.
REPORTING = {"said", "says", "called", "quoted", "quote", "word", "term", "dijo", "dit", "sagte", "wort", "mot"}
#: Labelled documents of each class that the model is fitted on at most.
SAMPLE_PER_CLASS = 6_000
_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile("[\"“”„«»‘’]")
_WINDOW = 60  # characters on either side of a hit
#: Weights before any label is known: plain and quoted hits, the same misspelled, hits per word, intercept.
_UNTRAINED = np.array([4.0, 1.0, 1.5, 0.5, 1.0, -3.0])


class FuzzyTrie:
    """A trie of terms intersected with Levenshtein automata, made deterministic as words need it.

    A term that ends in ``*`` is a stem and matches any word that begins with
    it. Whole words of at least five letters may differ by one edit.
    """

    def __init__(self, terms):
        self.children: list[dict[str, int]] = [{}]
        self.whole: dict[int, int] = {}  # node of a whole word -> edits allowed
        self.stems: set[int] = set()
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.whole[node] = int(len(term) >= 5)
        self.letters = {letter for child in self.children for letter in child}
        self.states: dict[frozenset, int] = {}
        self.next: list[dict[str, int]] = []
        self.result: list[int] = []  # 2: a term, 1: a misspelled term, 0: none, if the word ends here
        self.members: list[frozenset] = []
        self.dead = self._state(frozenset())
        self.start = self._state(self._closed({(0, 0)}))

    def _closed(self, members: set) -> frozenset:
        """``members`` and what they reach by leaving out a letter of the term."""
        members |= {(child, 1) for node, edits in members if not edits for child in self.children[node].values()}
        return frozenset(m for m in members if m[1] == 0 or (m[0], 0) not in members)

    def _state(self, members: frozenset) -> int:
        if members not in self.states:
            self.states[members] = len(self.next)
            found = max((2 - edits for node, edits in members if edits <= self.whole.get(node, -1)), default=0)
            self.next.append({})
            self.members.append(members)
            self.result.append(found)
        return self.states[members]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.members[state]:
            child = self.children[node].get(letter)
            if child is not None:
                after.add((child, edits))
            if not edits:
                after.add((node, 1))
                after.update((other, 1) for other in self.children[node].values())
        if any(edits == 0 and node in self.stems for node, edits in after):
            return -1
        return self._state(self._closed(after))

    def match(self, word: str) -> int:
        """2 for a term or a word on a stem, 1 for a misspelled term, 0 for any other word."""
        state = self.start
        for letter in word:
            if letter not in self.letters:
                letter = ""
            following = self.next[state].get(letter)
            if following is None:
                following = self.next[state][letter] = self._step(state, letter)
            if following <= 0:
                return -2 * following
            state = following
        return self.result[state]


def text_features(trie: FuzzyTrie, text: str) -> list[float]:
    """Plain and quoted hits, the same for misspelled terms, and hits per word, each damped."""
    text = text.lower()
    words = _WORD.findall(text)
    hits = {word: kind for word in set(words) if (kind := trie.match(word))}
    if not hits:
        return [0.0] * 5
    counts = [0, 0, 0, 0]
    for found in _WORD.finditer(text):
        kind = hits.get(found[0])
        if kind:
            before = text[max(0, found.start() - _WINDOW) : found.start()]
            after = text[found.end() : found.end() + _WINDOW]
            quoted = bool(_QUOTES.search(before) and _QUOTES.search(after))
            quoted = quoted or not REPORTING.isdisjoint(_WORD.findall(before))
            counts[2 * (kind == 1) + quoted] += 1
    return [*map(math.log1p, counts), math.log1p(100 * sum(counts) / len(words))]


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray


def _learn_terms(sample: DataFrame, known: tuple[str, ...]) -> list[str]:
    """Words and stems whose documents are toxic far more often than chance allows."""
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    stems = F.array(F.col("word"), *(F.concat(F.substring("word", 1, n), F.lit("*")) for n in (4, 5, 6)))
    counts = (
        sample.select("doc_id", "label", F.explode(words).alias("word"))
        .select("doc_id", "label", F.explode(stems).alias("term")).distinct()
        .groupBy("term").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    )
    # Evidence against chance: a log-likelihood ratio, for terms at least fifty times as frequent in toxic documents.
    expected = (F.col("t") + F.col("c")) / F.lit(toxic + clean)
    evidence = 2 * (
        F.col("t") * F.log(F.col("t") / (expected * toxic))
        + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (expected * clean))).otherwise(0)
    )
    strong = (
        counts.where((F.col("t") > max(2, toxic / 100)) & (F.col("t") / toxic > 50 * F.col("c") / clean))
        .withColumn("evidence", evidence * F.when(F.endswith("term", F.lit("*")), 1.0).otherwise(1.1))
        .where("evidence > 20").orderBy(F.desc("evidence"), "term").collect()
    )
    chosen: list[str] = []
    for row in strong:
        stem = row.term.rstrip("*")
        covered = any(row.term == c or c.endswith("*") and stem.startswith(c[:-1]) for c in (*known, *chosen))
        wider = row.term.endswith("*") and any(c.startswith(stem) for c in (*known, *chosen))
        if not covered and not wider:
            chosen.append(row.term)
    return chosen


def _score(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values @ weights[:-1] + weights[-1], -30, 30)))


def _features(docs: DataFrame, terms: list[str], weights: np.ndarray | None = None) -> DataFrame:
    """(doc_id, features) of each text, and its score where ``weights`` are given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FuzzyTrie(terms)
        for batch in batches:
            rows = [text_features(trie, text.as_py() or "") for text in batch["text"]]
            values = np.array(rows).reshape(-1, 5)
            if weights is None:
                out = pa.array(rows, pa.list_(pa.float64()))
            else:
                out = pa.array(_score(values, weights))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], out], names=["doc_id", "value"])

    kind = "array<double>" if weights is None else "double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, value {kind}"
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn terms from one half of a bounded labelled sample and weights from the other.

    ``labels``: (doc_id, toxic). Without documents of both classes the insults
    and their default weights stay.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    terms = [*INSULTS, *_learn_terms(sample.where(half == 0), INSULTS)]
    rest = sample.where(half == 1).checkpoint()
    rows = _features(rest, terms).join(rest.select("doc_id", "label"), "doc_id").select("value", "label").collect()
    y = np.array([r.label for r in rows], float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(terms, _UNTRAINED)
    return ToxicityModel(terms, fit_logistic(np.array([r.value for r in rows]), y))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every whole text: 0 clean to 1 toxic, one row per input row.

    A null or empty text has no hits and gets the score of such texts.
    """
    return _features(docs, model.terms, model.weights).withColumnRenamed("value", "score")


def clean_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text scores one half or more, all columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FuzzyTrie(model.terms)
        for batch in batches:
            rows = [text_features(trie, text.as_py() or "") for text in batch["text"]]
            yield batch.filter(pa.array(_score(np.array(rows).reshape(-1, 5), model.weights) < 0.5))

    return docs.mapInArrow(run, docs.schema)
