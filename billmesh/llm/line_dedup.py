"""Delete later copies of line runs that repeat across a corpus.

Lines get ids, and the suffixes of the documents' line sequences are ranked by
prefix doubling: ranks of the first 2**k lines come from pairs of ranks of
2**(k-1) lines. Suffixes that tie at a level form an interval of the suffix
array whose common prefix is at least that long. Lines and pairs that occur once
can't be part of a repeat and drop out at once, so later levels are small.

A repeated run counts from ``min_words`` words on. It is the union of the
shortest runs of that many words within it, and those are compared: two
overlapping intervals name a run of any length. Levels are therefore bounded by
``min_words``, however long the copies are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billmesh.operators.ranking import global_row_number
from billmesh.storage import checkpoint_root

_DOC = ["doc_id", "text_hash"]
_LINES = "doc_id long, text_hash long, n int, line binary, lengths array<int>"


def shortest_runs(words: list[int], min_words: int) -> list[list[int]]:
    """For each line, the lengths of the runs from it that reach ``min_words`` and can't lose an end line."""
    lengths: list[set[int]] = [set() for _ in words]
    total = end = 0
    for start in range(len(words)):  # the shortest run from each line on
        while end < len(words) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        lengths[start].add(end - start)
        total -= words[start]
    total, start = 0, len(words)
    for end in range(len(words), 0, -1):  # the shortest run up to each line
        while start and total < min_words:
            start -= 1
            total += words[start]
        if total < min_words:
            break
        lengths[start].add(end - start)
        total -= words[end - 1]
    return [sorted(found) for found in lengths]


def _lines(min_words: int):
    """One row for each line that isn't blank, numbered from 0 within its document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc_id, text_hash, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_hash", "text"))):
                lines = [line for line in text.split("\n") if line.strip()]
                runs = shortest_runs([len(line.split()) for line in lines], min_words)
                columns[0] += [doc_id] * len(lines)
                columns[1] += [text_hash] * len(lines)
                columns[2] += range(len(lines))
                columns[3] += [blake2b(line.strip().encode(), digest_size=16).digest() for line in lines]
                columns[4] += runs
            types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "text_hash", "n", "line", "lengths"]
            )

    return run


def _ranked(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    """``rows`` with the rank of their ``key`` as ``name``; null where the key is null or occurs once."""
    repeated = (
        rows.where(F.col(key[-1]).isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    )
    ranks = global_row_number(repeated.select(*key), [F.col(c) for c in key], name)
    return rows.join(ranks, key, "left")


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_hash, removed): the lines of each document that lie in a later copy of a run."""
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_lines(min_words), _LINES)
    lines = lines.dropDuplicates([*_DOC, "n"])  # of repeated rows
    ranked = _ranked(lines.checkpoint(), ["line"], "rank0").where("rank0 IS NOT NULL").drop("line").checkpoint()
    levels = 1
    while 2**levels <= min_words:
        reach = 2 ** (levels - 1)
        ahead = Window.partitionBy(*_DOC).orderBy("n").rangeBetween(reach, reach)
        low = f"rank{levels - 1}"
        pairs = ranked.withColumn("follower", F.when(F.col(low).isNotNull(), F.first(low).over(ahead)))
        ranked = _ranked(pairs, [low, "follower"], f"rank{levels}").drop("follower").checkpoint()
        levels += 1
        if ranked.where(F.col(f"rank{levels - 1}").isNotNull()).isEmpty():
            break
    ranks = F.array(*(F.col(f"rank{k}") for k in range(levels)))
    level = F.floor(F.log2("length") + F.lit(1e-9)).cast("int")
    runs = (
        ranked.select(*_DOC, "n", ranks.alias("ranks"), F.explode("lengths").alias("length"))
        .withColumn("level", level).where(F.col("level") < levels)
        .withColumn("head", F.get("ranks", F.col("level"))).where("head IS NOT NULL")
        .withColumn("second", F.col("n") + F.col("length") - F.pow(F.lit(2), "level").cast("int"))
        .drop("ranks")
    )
    ends = ranked.select(*_DOC, F.col("n").alias("second"), ranks.alias("ranks"))
    named = (
        runs.join(ends, [*_DOC, "second"])
        .withColumn("tail", F.get("ranks", F.col("level"))).where("tail IS NOT NULL")
        .select(*_DOC, "n", "length", "head", "tail").checkpoint()
    )
    run, place = ["length", "head", "tail"], F.struct(*_DOC, "n")
    first = named.groupBy(*run).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return (
        named.join(first, run).where(place != F.col("first"))
        .select(*_DOC, F.explode(F.sequence("n", F.col("n") + F.col("length") - 1)).alias("n")).distinct()
        .groupBy(*_DOC).agg(F.collect_list("n").alias("removed"))
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their removed lines; blank lines stay where they are."""
    for batch in batches:
        texts = []
        for text, removed in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
            if removed:
                gone, kept, n = set(removed), [], 0
                for line in text.split("\n"):
                    blank = not line.strip()
                    if blank or n not in gone:
                        kept.append(line)
                    n += not blank
                text = "\n".join(kept) if len(gone) < n else ""
            texts.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type))


def dedup_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, and removed_lines, their number.

    A run of consecutive lines that holds at least ``min_words`` words stays at
    its first place, in the order of doc_id and line. Lines are compared without
    surrounding white space; blank lines are passed over and stay, but a document
    whose every line goes ends with an empty text. Each distinct line of a
    corpus survives somewhere. One row per input row: rows with the same doc_id
    and text count as one document, and rows without doc_id or text stay as they
    are. A column named removed_lines is replaced.
    """
    checkpoint_root(docs.sparkSession)
    columns = [c for c in docs.columns if c != "removed_lines"]
    own = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("string").alias("text"),
    )
    removed = repeated_lines(own, min_words)
    # Under other names, so that no column can clash with those added here.
    names = {c: "text" if c == "text" else f"column{i}" for i, c in enumerate(columns)}
    stored = docs.select(*[F.col(c).alias(name) for c, name in names.items()])
    same = (F.col(names["doc_id"]) == F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash"))
    joined = stored.join(removed, same, "left").select(*names.values(), "removed")
    return joined.mapInArrow(_without, joined.schema).select(
        *[F.col(name).alias(c) for c, name in names.items()], F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines")
    )
