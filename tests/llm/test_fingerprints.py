"""Fingerprints are equal for equal texts and alike for edited ones."""

import random

from pyspark.sql import functions as F

from billmesh.llm.fingerprints import fingerprint, lexicon, likeness


def test_edits_change_part_of_a_fingerprint(spark):
    pick = random.Random(12)
    texts = [" ".join(f"term{pick.randrange(400)}" for _ in range(60)) for _ in range(100)]
    edited = " ".join(texts[0].split()[:50] + ["new"] * 10)
    rows = list(enumerate([*texts, edited, texts[0], "", None, "?!"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = lexicon(docs, (0.0, 0.5))
    prints = docs.select("doc_id", fingerprint(F.col("text"), terms).alias("f"))
    found = {r.doc_id: r.f for r in prints.collect()}
    assert found[0] == found[101] and found[102] == found[103] != found[104]
    first = F.lit(found[0])
    near = {r.doc_id: r.near for r in prints.select("doc_id", likeness(first, F.col("f")).alias("near")).collect()}
    assert near[0] == 1 and 0.5 < near[100] < 1
    assert near[100] > max(near[i] for i in range(1, 100)) and near[102] == 0


def test_the_lexicon_keeps_the_band(spark):
    texts = ["all some", "all some", "all", "all rare", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    word = spark.range(1).select(F.xxhash64(F.lit("some"))).first()[0]
    assert lexicon(docs, (0.3, 0.5)) == [word]
    assert lexicon(docs.limit(0)) == []
    assert len({r[0] for r in docs.select(fingerprint(F.col("text"), [])).collect()}) == 4


def test_every_term_of_the_band_counts(spark):
    texts = [" ".join(f"word{i * 300 + j}" for j in range(300)) for i in range(10)]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    terms = lexicon(docs, (0.0, 0.5))
    assert len(terms) == 3000
    alone = spark.range(3000).select(fingerprint(F.concat(F.lit("word"), F.col("id")), terms).alias("f"))
    assert alone.where("f LIKE '--%'").count() == 0  # none is hashed whole for want of a term
