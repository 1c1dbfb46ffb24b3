"""Pack token sequences of a fixed capacity with as little padding as possible.

Pieces are dealt over partitions, and each partition packs its own by best-fit
decreasing. A lower bound from dual-feasible functions certifies its number of
sequences. Partitions above their bound, and the emptiest sequence of every
other one, give up the pieces of their sequences that aren't full; these are
dealt anew and packed again, for as long as that saves sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billmesh.llm.tokenizing import byte_level_encoder
from billmesh.storage import checkpoint_root

#: Pieces packed in one task.
PARTITION_PIECES = 50_000
_IDS_PER_ROW_BATCH = 4_000_000


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, separator: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document as token ids, cut where it exceeds ``capacity``.

    A document is the ids of its text and ``separator``. Only longer documents
    are cut; all their pieces but the first are full. ``ids`` holds little-endian
    unsigned 32-bit numbers. A null or empty text is the separator alone.
    """
    with open(ranks_file, "rb") as f:
        data = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(data.value)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text.as_py() or ""), separator).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append((doc_id.as_py(), piece, start, end - start, ids[start:end].tobytes()))
                held += len(ids)
                if held > _IDS_PER_ROW_BATCH:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that ``lengths`` need, from two families of dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    sizes = np.arange(capacity + 1)
    many, total = np.cumsum(counts), np.cumsum(counts * sizes)
    # Below a cut, lengths count nothing; above capacity minus the cut, they take a whole sequence.
    cut = np.arange(1, capacity // 2 + 1)
    large = many[-1] - many[capacity - cut]
    best = int((large + -(-(total[capacity - cut] - total[cut - 1]) // capacity)).max(initial=0))
    for k in range(1, 21):  # lengths rounded down to k-ths, except where (k + 1) times the length is whole
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length by best-fit decreasing.

    The free space of open sequences is a bit mask, so the tightest fit is its
    lowest bit at or above the length.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = mask >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            target = open_by_space[space].pop()
            if not open_by_space[space]:
                mask ^= 1 << space
        else:
            space, target, used = capacity, used, used + 1
        sequence[i], offset[i] = target, capacity - space
        if space > length:
            open_by_space[space - length].append(target)
            mask |= 1 << (space - length)
    return sequence, offset


def _pack_partition(capacity: int, round_no: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_key")
        lengths = group["length"].to_numpy(np.int64)
        sequence, offset = best_fit(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)
        gap = len(filled) > fewest_sequences(lengths, capacity)
        loose = filled[sequence] < capacity if gap else sequence == filled.argmin()
        base = (round_no << 54) + (int(group["_part"].iloc[0]) << 24)
        return group.assign(sequence_id=base + sequence, offset=offset, _loose=loose & (filled[sequence] < capacity))

    return run


def pack(pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset: its place in sequences of at most ``capacity``.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns stay
    as they are, except that sequence_id and offset are replaced. Sequences have
    no gaps: offsets run on from 0. Sequence ids are unique, not consecutive.
    Repeated rows are packed as often as they occur; no rows give no sequences.
    """
    checkpoint_root(pieces.sparkSession)
    # Under other names, so that no column can clash with those added here.
    columns = {f"column{i}": c for i, c in enumerate(pieces.columns) if c not in ("sequence_id", "offset")}
    stored = [F.col(c).alias(name) for name, c in columns.items()]
    # Numbered, not hashed, so that equal rows spread over the partitions; the checkpoint keeps the numbers.
    pieces = pieces.select(*stored, "length", F.monotonically_increasing_id().alias("_key")).checkpoint()
    schema = T.StructType([*pieces.schema.fields, T.StructField("_part", T.LongType()),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
                           T.StructField("_loose", T.BooleanType())])

    def deal(rows: DataFrame, round_no: int) -> DataFrame:
        parts = max(1, -(-rows.count() // partition_pieces))
        return (
            rows.select(*pieces.columns, F.pmod(F.xxhash64("_key", F.lit(round_no)), F.lit(parts)).alias("_part"))
            .groupBy("_part").applyInPandas(_pack_partition(capacity, round_no), schema)
            .checkpoint()
        )

    def sequences(rows: DataFrame) -> int:
        return rows.select("sequence_id").distinct().count()

    packed, settled, round_no = deal(pieces, 0), [], 0
    while True:
        round_no += 1
        loose = packed.where("_loose")
        again = deal(loose, round_no)
        if sequences(again) >= sequences(loose):
            settled.append(packed)
            return reduce(DataFrame.unionByName, settled).select(*[F.col(name).alias(c) for name, c in columns.items()], "sequence_id", "offset")
        settled.append(packed.where("NOT _loose"))
        packed = again


def packed_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, doc_ids, lengths): the packed pieces of ``token_pieces`` joined into sequences.

    A sequence holds at most its capacity, so each group is small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
