"""Exact similarity join of documents on the Jaccard index of their shingle sets.

Only rare shingles are indexed: two sets that are similar enough must share one
of the first ``n - ceil(threshold * n) + 1`` shingles of either set in any fixed
order, and the order puts common shingles last. The lists of that index are cut
into blocks by set size. The position of a shingle in its set bounds what the set
can share from there on, and so the size of its partners: a set is skipped in a
block that holds no set so small.

Sets that meet in a list are first compared on a slice of the hash range: sets
whose slices alone differ by more than similar sets may differ in all are set
apart. The rest are compared whole. Either way one set is counted against the
list, and the answers of all sets highly similar to it are derived from its own by
the shingles in which they differ. Only links that join components are passed
on, so a large group of copies yields a tree, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billmesh.llm.shingles import mix, shingle_sets
from billmesh.operators.graph import component_of
from billmesh.storage import checkpoint_root

#: Shingles counted as common, the most frequent first. They only come last in
#: the order; the limit bounds what is sent to executors and changes no result.
MAX_COMMON = 1_000_000
_SEEN_OFTEN = 4
#: Document ids sent to every executor at most (8 bytes each); beyond, a shuffle join does the same.
_BROADCAST_IDS = 2_000_000
#: The slice of the hash range that is compared first, in 32nds.
_SLICE = 6
#: Index entries, or shingles missing from similar sets, that are counted at once.
_STEP = 2_000_000
#: Members of lists compared in one task group.
_GROUP_MEMBERS = 1_000
#: Sets compared in one block.
_BLOCK = 400


def _profiles(width: int):
    """(doc_id, text) -> (doc_id, n_shingles, set_key, sample): one in eight of the shingles that can be indexed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, samples = [], [], []
            for s in shingle_sets(batch["text"], width):
                key = np.frombuffer(blake2b(s.tobytes(), digest_size=8).digest(), np.int64)[0] if len(s) else None
                counts.append(len(s))
                keys.append(key)
                low = s[: np.searchsorted(s, np.uint64(1 << 62))]
                salt = np.uint64(0 if key is None else int(key) & (2**64 - 1))
                samples.append(low[mix(low ^ salt) < np.uint64(1 << 61)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(samples, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "sample"],
            )

    return run


def _postings(width: int, numerator: int, denominator: int, common):
    """(text) -> (shingle, set_key, n, reach): the indexed shingles of each set.

    ``reach`` is the size of the largest set with which the set can be similar
    enough if they share nothing before this shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        frequent = common.value
        for batch in batches:
            shingles, keys, sizes, repeats, reach = [], [], [], [], []
            for s in shingle_sets(batch["text"], width):
                digest = blake2b(s.tobytes(), digest_size=8).digest()
                if not len(s) or digest in seen:
                    continue
                seen.add(digest)
                length = len(s) + (-numerator * len(s)) // denominator + 1
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    often = frequent[at] == s
                    s = np.concatenate([s[~often], s[often]])
                shingles.append(s[:length])
                keys.append(np.frombuffer(digest, np.int64)[0])
                sizes.append(len(s))
                repeats.append(length)
                left = len(s) - np.arange(length)
                reach.append(left * (numerator + denominator) // numerator - len(s))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.repeat(keys, repeats)),
                     pa.array(np.repeat(np.array(sizes, np.int32), repeats)),
                     pa.array(np.concatenate(reach).astype(np.int32))],
                    names=["shingle", "set_key", "n", "reach"],
                )

    return run


def _sets(width: int, slice_32nds: int):
    """(text) -> (set_key, n, shingles): each set's size and its hashes.

    A slice holds the lowest hashes, cut to 4 bytes: what they share by accident can only keep a set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, sets = [], [], []
            for s in shingle_sets(batch["text"], width):
                if len(s):
                    keys.append(np.frombuffer(blake2b(s.tobytes(), digest_size=8).digest(), np.int64)[0])
                    sizes.append(len(s))
                    if slice_32nds < 32:
                        s = (s[: np.searchsorted(s, np.uint64(slice_32nds << 59))] >> np.uint64(32)).astype(np.uint32)
                    sets.append(s.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary())],
                names=["set_key", "n", "shingles"],
            )

    return run


class _Holders:
    """For each shingle of a list, numbered from 0, the sets that hold it."""

    def __init__(self, tokens: np.ndarray, owners: np.ndarray, n_sets: int):
        self.sets = owners[np.argsort(tokens, kind="stable")]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(tokens))])
        self.n_sets = n_sets

    def count(self, rows: np.ndarray, tokens: np.ndarray, n_rows: int) -> np.ndarray:
        """How many of each row's shingles each set holds, as a table of rows by sets."""
        out = np.zeros(n_rows * self.n_sets, np.int64)
        lengths = self.first[tokens + 1] - self.first[tokens]
        ends = np.cumsum(lengths)
        start = 0
        while start < len(tokens):
            done = ends[start] - lengths[start]
            stop = max(start + 1, int(np.searchsorted(ends, done + _STEP, "right")))
            some = lengths[start:stop]
            shift = np.repeat(self.first[tokens[start:stop]] - (ends[start:stop] - some - done), some)
            cells = np.repeat(rows[start:stop] * self.n_sets, some) + self.sets[shift + np.arange(len(shift))]
            out += np.bincount(cells, minlength=len(out))
            start = stop
        return out.reshape(n_rows, self.n_sets)


def answers(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Positions in ``sets`` with the overlaps of their set and every other.

    Every position but one comes up; what that one shares is in the others' answers.
    The largest set left is counted in full. Sets that differ from it by less than
    half of their size take over its answer, less what they lack and with what they add.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    holders = _Holders(tokens, np.repeat(np.arange(len(sets)), sizes), len(sets))
    place = np.full(tokens.max(initial=-1) + 1, -1)
    waiting = np.argsort(-sizes, kind="stable")
    while len(waiting):
        x, waiting = waiting[0], waiting[1:]
        own = tokens[bounds[x] : bounds[x + 1]]
        answer = holders.count(np.zeros(len(own), np.int64), own, 1)[0]
        yield int(x), answer
        if len(waiting) <= 1:
            return
        near = 2 * (sizes[x] + sizes[waiting] - 2 * answer[waiting]) < sizes[waiting]
        similar, waiting = waiting[near], waiting[~near]
        place[own] = np.arange(len(own))
        step = max(1, _STEP // max(1, len(own)))
        for start in range(0, len(similar), step):
            some = similar[start : start + step]
            rows = np.repeat(np.arange(len(some)), sizes[some])
            theirs = np.concatenate([tokens[bounds[y] : bounds[y + 1]] for y in some])
            at = place[theirs]
            lacks = np.ones((len(some), len(own)), bool)
            lacks[rows[at >= 0], at[at >= 0]] = False
            lacking, gone = np.nonzero(lacks)
            derived = answer - holders.count(lacking, own[gone], len(some))
            derived += holders.count(rows[at < 0], theirs[at < 0], len(some))
            yield from zip(some.tolist(), derived)
        place[own] = -1


def linking_pairs(sets: list[np.ndarray], numerator: int, denominator: int) -> list[tuple[int, int]]:
    """Pairs of positions in ``sets`` that are similar enough, one for each join of two components."""
    sizes = np.array([len(s) for s in sets], np.int64)
    component, pairs = np.arange(len(sets)), []
    for x, answer in answers(sets):
        linked = np.flatnonzero((denominator + numerator) * answer >= numerator * (sizes[x] + sizes))
        if (component[linked] == component[x]).all():
            continue
        labels, at = np.unique(component[linked], return_index=True)
        pairs += [(x, int(linked[i])) for label, i in zip(labels, at) if label != component[x]]
        component[np.isin(component, labels)] = component[x]
    return pairs


def may_have_partner(slices: list[np.ndarray], sizes: np.ndarray, numerator: int, denominator: int) -> np.ndarray:
    """Whether each set, known by a slice and its size, may be similar enough to another one."""
    lengths = np.array([len(s) for s in slices], np.int64)
    possible = np.zeros(len(slices), bool)
    for x, answer in answers(slices):
        apart = lengths[x] + lengths - 2 * answer
        close = (denominator + numerator) * apart <= (denominator - numerator) * (sizes[x] + sizes)
        close[x] = False
        possible |= close
        possible[x] |= close.any()
    return possible


def _lists(group: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The index lists, or pairs of their cuts, that were sent to one task together."""
    keys = ["leader", "block", "a", "b"]
    group = group.sort_values(keys, ignore_index=True)
    changes = np.diff(group[keys].to_numpy(), axis=0).any(axis=1)
    cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(group)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end - start > 1:
            yield group.iloc[start:end]


def _compare(numerator: int, denominator: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        links = []
        for members in _lists(group):
            keys = members["set_key"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
            links += [(keys[a], keys[b]) for a, b in linking_pairs(sets, numerator, denominator)]
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return run


def _sift(numerator: int, denominator: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        kept = [group.iloc[:0]]
        for members in _lists(group):
            slices = [np.frombuffer(s, np.uint32) for s in members["shingles"]]
            possible = may_have_partner(slices, members["n"].to_numpy(), numerator, denominator)
            if possible.any():
                kept.append(members[possible])
        return pd.concat(kept)[["leader", "block", "set_key"]]

    return run


def _common_shingles(profiles: DataFrame) -> np.ndarray:
    counts = profiles.select(F.explode("sample").alias("shingle")).groupBy("shingle").count()
    often = counts.where(F.col("count") >= _SEEN_OFTEN).orderBy(F.desc("count"), "shingle").limit(MAX_COMMON)
    return np.sort(often.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def similar_documents(docs: DataFrame, width: int = 5, numerator: int = 80, denominator: int = 100) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents grouped by links of near copies.

    Two documents link when ``denominator * |intersection| >= numerator * |union|``
    of their sets of ``width``-word shingles. ``component_id`` is the smallest
    doc_id reachable by links, the document itself included.

    One row per input row. A null or empty text has no shingles and links with
    nothing. A row without doc_id is returned with a null component_id. Repeated
    rows count as copies. Sets are identified by 64-bit hashes.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = docs.mapInArrow(
        _profiles(width), "doc_id long, n_shingles long, set_key long, sample array<long>"
    ).checkpoint()
    common = spark.sparkContext.broadcast(_common_shingles(profiles))

    # Blocks of set sizes: partners differ by the threshold at most, so they share one of two blocks.
    ratio = 2 * math.log(denominator / numerator) if numerator < denominator else 1.0
    block = lambda n: F.floor(F.log(n) / F.lit(ratio) + F.lit(1e-9))
    met = Window.partitionBy("shingle")
    met_in_block = Window.partitionBy("shingle", "block")
    least, most = F.min("set_key"), F.max("set_key")
    largest_partner = F.least(F.floor(F.col("n") * denominator / numerator + F.lit(1e-9)), F.col("reach"))
    members = (
        docs.where("doc_id IS NOT NULL").select("text")
        .mapInArrow(_postings(width, numerator, denominator, common), "shingle long, set_key long, n int, reach int")
        .withColumns({"leader": least.over(met), "last": most.over(met)})
        .where("leader != last")
        .withColumn("block", F.explode(F.array_distinct(F.array(
            block(F.col("n")), block(F.greatest(F.col("n"), largest_partner))
        ))))
        .withColumn("smallest", F.min("n").over(met_in_block))
        .where("reach >= smallest")
        .withColumns({"leader": least.over(met_in_block), "last": most.over(met_in_block)})
        .where("leader != last")
        .select("leader", "block", "set_key")
        .distinct()
        .checkpoint()
    )

    def grouped(members: DataFrame, slice_32nds: int):
        """Members with their sets, grouped by list; a large list is cut, and every pair of cuts compared on its own."""
        wanted = members.select("set_key").distinct()
        ids = (
            profiles.where("doc_id IS NOT NULL").join(wanted, "set_key", "left_semi")
            .groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct().checkpoint()
        )
        few = F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids
        sets = (
            docs.join(few, "doc_id", "left_semi").select("text")
            .mapInArrow(_sets(width, slice_32nds), "set_key long, n long, shingles binary")
            .dropDuplicates(["set_key"])
        )
        cuts = members.groupBy("leader", "block").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("cuts"))
        part = F.pmod(F.hash("set_key"), F.col("cuts"))
        other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
        pair = F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")
        return (
            members.join(cuts, ["leader", "block"])
            .withColumn("part", part).withColumn("other", other).select("leader", "block", "set_key", *pair)
            .join(sets, "set_key")
            .withColumn("group", F.pmod(F.xxhash64("leader", "block", "a", "b"), F.lit(1 + members.count() // _GROUP_MEMBERS)))
            .groupBy("group")
        )

    close = grouped(members, _SLICE).applyInPandas(
        _sift(numerator, denominator), "leader long, block long, set_key long"
    ).distinct().checkpoint()
    links = grouped(close, 32).applyInPandas(_compare(numerator, denominator), "src long, dst long")
    components = component_of(links).select(F.col("node").alias("set_key"), "component")

    keys = profiles.groupBy("set_key").agg(F.min("doc_id").alias("first_id")).where("set_key IS NOT NULL")
    labelled = keys.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("set_key", "component_id")
    return profiles.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
