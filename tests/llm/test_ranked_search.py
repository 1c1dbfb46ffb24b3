"""Ranks equal those of scoring every document for every question."""

import math
import random
import re
from collections import Counter

import pytest

from billmesh.llm import ranked_search
from billmesh.llm.ranked_search import best_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def brute_force(docs, items, k):
    counted = [(i, c) for i, text in docs if i is not None and (c := _terms(text))]
    total, df = sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            length = 25 + 75 * c.total() * len(counted) // total
            score = sum(
                n * math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t, n in _terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, pass_terms", [(65_536, 2_000_000), (40, 60)])
def test_ranks_equal_brute_force(spark, monkeypatch, block, pass_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "PASS_TERMS", pass_terms)
    pick = random.Random(2)
    words = [f"w{i}" for i in range(150)]

    def text(n):
        return " ".join(words[min(int(pick.expovariate(0.03)), 149)] for _ in range(n))

    docs = [(i, text(pick.randrange(1, 60))) for i in range(600)]
    docs += [(1000 + i, "w140 W141 w142") for i in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "Ärger ärger"), (None, "w1")]
    items = [(i, text(pick.randrange(1, 30))) for i in range(12)]
    items += [(20, " ".join(words)), (21, "w140 w141 w140"), (22, "ärger"), (23, "unseen"), (24, None), (25, "")]
    got = best_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs, items.limit(0)).count() == 0
    assert best_documents(docs.limit(0), items).count() == 0


def test_a_long_text_is_cut_between_terms(monkeypatch):
    monkeypatch.setattr(ranked_search, "_SLICE_BYTES", 5)
    text = "one twothree, four ÄB five".encode()
    assert b" ".join(t for some in terms_of(text) for t in some).decode() == "one twothree four Äb five"
