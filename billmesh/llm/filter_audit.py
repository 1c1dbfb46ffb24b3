"""What each filter of a corpus removes, in every order in which the filters can run.

Each filter has one stored table with the ids that fail it. What a filter removes
after others are the ids of its table that none of theirs holds (a left-anti join);
what it would only have removed again, those that one of them holds (a left-semi
join). That depends on which filters ran before, not on their order, so every set
of predecessors is joined once and all orders are read from the results.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billmesh.storage import checkpoint_root, new_workspace

#: The share of all documents above which a group of equal texts is looked up by broadcast: at most this many groups.
_LARGE_GROUPS = 1000
_WORD_GAPS = "[\\x20\\x09-\\x0D]+"
_ORDERS = "array<struct<filter_order:string,step:int,own:int,before:int>>"
_COUNTS = ["removed", "redundant", "good_lost", "toxic_lost"]


def text_rules(text: Column, words: Column) -> dict[str, Column]:
    """What makes a text fail, by filter: few words, repetitive words, many capitals, symbols of code or tables."""
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def repeated_texts(digests: DataFrame) -> DataFrame:
    """The doc_id of every row of (doc_id, digest) whose digest a smaller doc_id has too.

    A group with over a thousandth of all rows is never gathered in one task: its
    smallest id is sent to the rows instead.
    """
    total = digests.count()
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    large = F.col("n") * _LARGE_GROUPS > total
    marked = digests.join(F.broadcast(groups.where(large).select("digest", "first")), "digest", "left")
    others = marked.where("first IS NULL").drop("first").join(groups.where(~large).select("digest", "first"), "digest")
    return marked.unionByName(others).where("doc_id > first").select("doc_id")


def failing_ids(docs: DataFrame) -> dict[str, DataFrame]:
    """One stored table (doc_id) for each filter: those of ``text_rules``, and E for copies of a text with a smaller id."""
    spark, root = docs.sparkSession, new_workspace(docs.sparkSession, "failing_ids")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = F.filter(F.split("text", _WORD_GAPS), lambda word: word != "")
    rules = text_rules(F.col("text"), F.col("words"))
    checked = texts.withColumn("words", words).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), *[fails.alias(name) for name, fails in rules.items()]
    )
    checked.write.parquet(f"{root}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{root}/checked")
    failing = {name: checked.where(name).select("doc_id") for name in rules}
    failing["E"] = repeated_texts(checked.select("doc_id", "digest"))
    for name, ids in failing.items():
        ids.write.parquet(f"{root}/filter={name}")
    return {name: spark.read.schema("doc_id long").parquet(f"{root}/filter={name}") for name in failing}


def _all_orders(names: list[str]) -> Column:
    """Every order of the filters, step by step, with the filter and its predecessors as bits."""
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            rows.append({"filter_order": "".join(names[j] for j in order), "step": step, "own": 1 << i, "before": before})
            before |= 1 << i
    return F.from_json(F.lit(json.dumps(rows)), _ORDERS)


def filter_interactions(population: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """The effect of every filter at every step of every order, for each part of ``population``.

    ``population``: (doc_id, part), a null part counting as the empty one.
    ``failing``: for each filter's one-letter name, the doc_id of those that fail it.
    ``labels``: (doc_id, quality, toxic).

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley): documents left after the step, removed by it,
    failing its filter but removed before, failing its filter alone, removed though
    labelled as good, removed and labelled as toxic, and removed by its filter over
    all orders together. n filters give n! orders; parts without documents don't occur.

    Documents are told apart by doc_id: repeated rows count once, under the smallest
    part, and rows without an id not at all. Of an id labelled twice, the higher
    values count.
    """
    checkpoint_root(population.sparkSession)
    names = sorted(failing)
    parts = population.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.coalesce(F.min("part"), F.lit("")).alias("part"))
    fails = None
    for i, name in enumerate(names):
        own = failing[name].select("doc_id", F.lit(1 << i).alias("own"))
        fails = own if fails is None else fails.unionByName(own)
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    fails = fails.distinct().join(parts, "doc_id").join(marks, "doc_id", "left").checkpoint()

    sets = F.array(*map(F.lit, range(1 << len(names))))
    asked = fails.withColumn("before", F.explode(F.filter(sets, lambda s: s.bitwiseAND(F.col("own")) == 0)))
    others = fails.select(F.col("doc_id").alias("other_id"), F.col("own").alias("other"))
    ran_before = (F.col("doc_id") == F.col("other_id")) & (F.col("before").bitwiseAND(F.col("other")) != 0)
    key = ["part", "own", "before"]
    removed = asked.join(others, ran_before, "left_anti").groupBy(*key).agg(
        F.count(F.lit(1)).alias("removed"), F.count(F.when(F.col("good"), 1)).alias("good_lost"),
        F.count(F.when(F.col("toxic"), 1)).alias("toxic_lost"))
    redundant = asked.join(others, ran_before, "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("redundant"))
    effects = removed.join(redundant, key, "full").checkpoint()

    everything = (1 << len(names)) - 1
    alone = effects.where(F.col("before") + F.col("own") == everything).select("part", "own", F.col("removed").alias("unique_fails"))
    predecessors = F.bit_count("before")
    orders = F.element_at(F.array(*[F.lit(factorial(i) * factorial(len(names) - 1 - i)) for i in range(len(names))]), predecessors + 1)
    shares = effects.groupBy("part", "own").agg(F.sum(F.col("removed") * orders).alias("shapley"))
    steps = parts.groupBy("part").agg(F.count(F.lit(1)).alias("documents")).select(
        "part", "documents", F.explode(_all_orders(names)).alias("at")).select("part", "documents", "at.*")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (
        steps.join(effects, key, "left").join(alone, ["part", "own"], "left").join(shares, ["part", "own"], "left")
        .fillna(0, [*_COUNTS, "unique_fails", "shapley"])
        .withColumn("kept", F.col("documents") - F.sum("removed").over(so_far))
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )
