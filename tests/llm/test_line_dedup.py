"""Later copies of line runs against a brute-force search over all earlier runs."""

import random

from billmesh.llm.line_dedup import dedup_lines


def brute_force(texts, min_words):
    lines = {i: [x for x in t.split("\n") if x.strip()] for i, t in texts.items()}
    earlier, gone = set(), {i: set() for i in texts}
    for i in sorted(lines):
        for start in range(len(lines[i])):
            for end in range(start + 1, len(lines[i]) + 1):
                run = tuple(x.strip() for x in lines[i][start:end])
                if sum(len(x.split()) for x in run) >= min_words and (run in earlier):
                    gone[i] |= set(range(start, end))
            # Runs from this start are earlier than those of any later start.
            for end in range(start + 1, len(lines[i]) + 1):
                earlier.add(tuple(x.strip() for x in lines[i][start:end]))
    return {i: [x for n, x in enumerate(lines[i]) if n not in gone[i]] for i in texts}


def test_matches_brute_force(spark):
    pick = random.Random(11)
    lines = ["a b", "c", "d e f", "g h i j", " k", "l m n o p q r s", "", "t"]
    for min_words in (1, 5, 9):
        texts = {i: "\n".join(pick.choice(lines) for _ in range(pick.randrange(14))) for i in range(30)}
        rows = [(i, t, "x") for i, t in texts.items()] + [(None, "l m n o p q r s", "x"), (99, None, "x")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
        out = dedup_lines(docs, min_words)
        assert out.columns == ["doc_id", "text", "n", "removed_lines"]
        got = {r.doc_id: r.text for r in out.collect()}
        assert got.pop(None) == "l m n o p q r s" and got.pop(99) is None
        expected = brute_force(texts, min_words)
        assert {i: [x for x in t.split("\n") if x.strip()] for i, t in got.items()} == expected


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two\nthree"), (1, "one two\nthree")], "doc_id long, text string")
    assert [r.text for r in dedup_lines(docs, 2).collect()] == ["one two\nthree"] * 2
    assert dedup_lines(docs.limit(0), 2).count() == 0


def test_columns_of_any_name_stay(spark):
    names = ["removed", "doc_id", "_doc_id", "text_hash", "text", "column0"]
    docs = spark.createDataFrame([("x", i, 5, "y", "one two\nthree", True) for i in (1, 2)], names)
    out = dedup_lines(docs, 2)
    assert out.columns == [*names, "removed_lines"]
    assert sorted(map(tuple, out.collect())) == [
        ("x", 1, 5, "y", "one two\nthree", True, 0), ("x", 2, 5, "y", "", True, 2)]
