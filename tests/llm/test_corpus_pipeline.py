"""The stages on a small made-up corpus: what must go goes, and clean documents arrive whole."""

import random

import numpy as np

import corpus_pipeline
from billmesh.llm.queries import CONTEXT_TOKENS

QUESTION = ("If Anna buys 12 apples for 3 dollars each and gives 12 apples to Ben, "
            "how many dollars has Anna spent on apples in the end?")


def _clean(pick, n=80):
    return " ".join(f"word{pick.randrange(3_000)}" for _ in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    pick = random.Random(3)
    texts = {i: _clean(pick) for i in range(100)}
    passage = _clean(pick, 60)
    abuse = "you stupid idiot, you worthless pathetic moron. "
    texts |= {i: f"{_clean(pick, 20)} {abuse * 3}" for i in range(100, 130)}
    texts |= {200: texts[7], 201: texts[8] + " more", 202: f"{_clean(pick)} {QUESTION} {_clean(pick)}"}
    texts |= {203: f"{_clean(pick)}\n{passage}", 204: f"{_clean(pick)}\n{passage}", 205: passage, 206: "", 207: None}
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts.items()]
    labels = [(i, 1, int(100 <= i < 130)) for i in range(125)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == {*range(100), 203, 204, 206, 207}
    length = {r.doc_id: r.length for r in out}
    assert length[203] > 1.5 * length[204]  # the later copy of the passage is gone
    filled = np.unique([r.sequence_id for r in out], return_inverse=True)[1]
    assert np.bincount(filled, weights=[r.length for r in out]).max() <= CONTEXT_TOKENS
