"""Effects of filters equal those of running them one after the other in every order."""

import random
from itertools import permutations

from billmesh.llm.filter_audit import failing_ids, filter_interactions, repeated_texts


def run_in_every_order(parts, failing, good, toxic):
    """Plainly remove documents step by step; the result as filter_interactions gives it."""
    rows = {}
    for order in permutations(sorted(failing)):
        for part in set(parts.values()):
            left = {i for i, p in parts.items() if p == part}
            for step, name in enumerate(order, 1):
                fails = {i for i in failing[name] if parts.get(i) == part}
                others = set().union(*(failing[o] for o in failing if o != name))
                gone = left & fails
                redundant = len(fails - left)
                left = left - gone
                rows[part, "".join(order), step] = [
                    len(left), len(gone), redundant, len(fails - others), len(gone & good), len(gone & toxic)]
    shares = {}
    for (part, order, step), row in rows.items():
        shares[part, order[step - 1]] = shares.get((part, order[step - 1]), 0) + row[1]
    return {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_effects_equal_running_the_filters(spark):
    pick = random.Random(4)
    parts = {i: pick.choice(["de", "en", ""]) for i in range(300)}
    failing = {name: {i for i in parts if pick.random() < share} for name, share in [("A", 0.3), ("B", 0.1), ("X", 0.5), ("Y", 0.0)]}
    good, toxic = ({i for i in parts if pick.random() < 0.4} for _ in range(2))
    population = spark.createDataFrame(
        [(i, p or None) for i, p in parts.items()] + [(5, parts[5] or None), (None, "de")], "doc_id long, part string")
    tables = {name: spark.createDataFrame([(i,) for i in ids] * 2, "doc_id long") for name, ids in failing.items()}
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in parts], "doc_id long, quality int, toxic int")
    got = filter_interactions(population, tables, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == run_in_every_order(parts, failing, good, toxic)
    assert len(got) == 24 * 4 * 3


def test_texts_fail_the_filters_they_should(spark):
    # Made up for the test.
    varied = " ".join(f"word{i}" for i in range(200))
    texts = {
        1: varied, 2: varied, 3: varied + " #", 4: "word " * 250, 5: varied.upper(), 6: None, 7: "", 8: "short",
        9: "\x0b".join(f"x{i}" for i in range(200)), 10: " ".join(f"x{i}" for i in range(300)),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, words string")
    failed = {name: sorted(r.doc_id for r in ids.collect()) for name, ids in failing_ids(docs).items()}
    assert failed == {"A": [6, 7, 8, 10], "B": [4], "C": [5], "D": [3], "E": [2, 7]}


def test_large_groups_of_equal_texts(spark):
    rows = [(i, b"hot") for i in range(2500)] + [(i, str(i // 2).encode()) for i in range(3000, 5000)] + [(9, b"once")]
    found = repeated_texts(spark.createDataFrame(rows, "doc_id long, digest binary"))
    assert sorted(r.doc_id for r in found.collect()) == [*range(1, 2500), *range(3001, 5000, 2)]


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, part string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(empty, failing_ids(empty), labels).count() == 0
