"""The trie against edit distances, the chain against all labellings, and both models on held-out texts."""

import itertools
import random

import numpy as np
import pytest

from billmesh.llm.quality import chain_marginals, fit_quality, quality_scores
from billmesh.llm.toxicity import FuzzyTrie, clean_documents, fit_toxicity, toxicity_scores

PLAIN = "the river runs past old houses where people meet and talk about their long day".split()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_trie_finds_all_words_within_one_edit():
    terms = ["abcab", "bbbbb", "cab", "aabbccd", "dda*"]
    trie, pick = FuzzyTrie(terms), random.Random(2)
    words = ["".join(pick.choice("abcdx") for _ in range(pick.randrange(8))) for _ in range(5_000)]
    words += [t[:i] + c + t[i + k :] for t in terms[:4] for i in range(len(t) + 1) for c in ("", "a", "x") for k in (0, 1)]
    for word in words:
        if word.startswith("dda") or word in terms:
            expected = 2
        else:
            expected = int(any(len(t) >= 5 and distance(word, t) <= 1 for t in terms[:4]))
        assert trie.match(word) == expected, word


def test_marginals_match_all_labellings():
    pick = np.random.default_rng(1)
    transition, lengths = pick.normal(size=(2, 2)), np.array([4, 1, 3])
    unary = np.where(np.arange(4) < lengths[:, None], pick.normal(size=(3, 4)), 0)
    marginal, moved = chain_marginals(unary, lengths, transition)
    all_moves = np.zeros((2, 2))
    for chain, n in enumerate(lengths):
        total, good, moves = 0.0, np.zeros(4), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            steps = list(zip(labels[:-1], labels[1:]))
            weight = np.exp(sum(unary[chain, t] for t in range(n) if labels[t]) + sum(transition[s] for s in steps))
            total += weight
            good[:n] += weight * np.array(labels)
            for step in steps:
                moves[step] += weight
        assert marginal[chain] == pytest.approx(good / total)
        all_moves += moves / total
    assert moved == pytest.approx(all_moves)


def _documents(spark, bad_line, n=160):
    """Made-up texts: those with an odd id hold bad lines. Labels cover the first three quarters."""
    pick, rows = random.Random(6), []
    for i in range(n):
        lines = [" ".join(pick.choices(PLAIN, k=12)) for _ in range(6)]
        if i % 2:
            lines[pick.randrange(3) :] = [bad_line(pick) for _ in range(3)]
        rows.append((i, "\n".join(lines), 0.0))
    rows += [(None, "no id", 0.0), (1_000, None, 0.0), (1_001, "", 0.0), (0, rows[0][1], 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double")


def _held_out_accuracy(scores, good_is_one, n=160):
    found = {r.doc_id: r.score for r in scores.collect()}
    assert all(0 <= s <= 1 for s in found.values()) and {None, 1_000, 1_001} <= found.keys()
    return np.mean([(found[i] >= 0.5) == ((i % 2 == 0) == good_is_one) for i in range(n * 3 // 4, n)])


def test_quality_of_held_out_texts(spark):
    docs = _documents(spark, lambda pick: "BUY $$$ NOW " * pick.randrange(2, 9) + "### 100 %")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")
    assert _held_out_accuracy(quality_scores(docs, fit_quality(docs, labels)), True) >= 0.95
    untrained = quality_scores(docs, fit_quality(docs, labels.limit(0)))
    assert {r.score for r in untrained.collect()} == {0.5}
    assert quality_scores(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0


def test_toxicity_of_held_out_texts(spark):
    # The abuse is made up for the test, some of it misspelled on purpose.
    abuse = ["you are an idiot", "what a stupidd moron", "pathetic losers all of you", "you worthles scum"]
    docs = _documents(spark, lambda pick: pick.choice(abuse))
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert _held_out_accuracy(toxicity_scores(docs, model), False) >= 0.95
    kept = clean_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {None, 0, 2, 1_000, 1_001}
    assert toxicity_scores(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
