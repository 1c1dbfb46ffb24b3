"""Groups of near copies against a comparison of every pair of texts."""

import random
import re

import numpy as np

from billmesh.llm import set_join
from billmesh.llm.set_join import similar_documents


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def brute_force(texts, width, numerator, denominator):
    """Size of each text's set and the smallest id that links lead to."""
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if both and denominator * both >= numerator * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited_texts(seed, families, copies):
    """Families of texts whose members differ in a few words, so that many pairs lie near the threshold."""
    pick, texts = random.Random(seed), []
    for _ in range(families):
        words = [f"w{pick.randrange(60)}" for _ in range(pick.randrange(5, 90))]
        for _ in range(copies):
            own = list(words)
            for _ in range(pick.randrange(4)):
                own[pick.randrange(len(own))] = f"x{pick.randrange(9)}"
            texts.append(pick.choice([" ", "  ", "\n"]).join(own).replace("w1", pick.choice(["w1", "W1"])))
    pick.shuffle(texts)
    return texts


def test_matches_brute_force(spark):
    odd = ["", None, " \t\n", "one", "ONE", "one two", "É a b c", "é a b c", "a\x1cb c d e", "a b c d e", "same " * 300]
    texts = dict(enumerate(edited_texts(3, 12, 9) + odd))
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, set_key int")
    for width, numerator, denominator in ((4, 85, 100), (5, 80, 100)):
        rows = similar_documents(docs, width, numerator, denominator).collect()
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
        assert len(rows) == len(texts)
        assert got == brute_force(texts, width, numerator, denominator)


def test_long_lists_are_compared_in_cuts(spark, monkeypatch):
    monkeypatch.setattr(set_join, "_BLOCK", 7)
    monkeypatch.setattr(set_join, "_STEP", 50)
    texts = dict(enumerate(edited_texts(8, 2, 40)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 4, 85, 100).collect()}
    assert got == brute_force(texts, 4, 85, 100)


def test_answers_of_similar_sets_are_derived(monkeypatch):
    pick, counted = random.Random(4), []
    count = set_join._Holders.count
    monkeypatch.setattr(
        set_join._Holders, "count", lambda self, rows, tokens, n: counted.append(len(tokens)) or count(self, rows, tokens, n)
    )
    family = [set(range(500)) - {pick.randrange(500)} | {1000 + pick.randrange(5)} for _ in range(40)]
    sets = family + [set(range(490, 520)), {7}, set()]
    for step in (2_000_000, 700):
        monkeypatch.setattr(set_join, "_STEP", step)
        counted.clear()
        got = dict(set_join.answers([np.array(sorted(s), np.uint64) for s in sets]))
        assert len(got) >= len(sets) - 1
        for x, answer in got.items():
            assert answer.tolist() == [len(sets[x] & b) for b in sets]
        assert sum(counted) < 1000  # one set of the family in full, the others by their differences


def test_empty_table_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(2, "a b c d e"), (2, "a b c d e"), (None, "a b c d e")], "doc_id long, text string")
    rows = sorted(similar_documents(docs).collect(), key=str)
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in rows] == [(2, 1, 2), (2, 1, 2), (None, 1, None)]
    assert similar_documents(docs.limit(0)).count() == 0
