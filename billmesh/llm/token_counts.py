"""Token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billmesh.llm.tokenizing import token_counter

_ROWS = 500  # texts counted together; bounds what their words take in memory


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every text, one row per input row.

    ``tokenizer_file``: a ``tokenizers`` JSON file of a word-based BPE that drops
    white space; the driver reads it once and sends it to the executors. Special
    strings inside a text count as the library counts them. Huge texts are
    encoded in overlapping chunks. A null or empty text has no bytes or tokens.
    """
    with open(tokenizer_file, "rb") as f:
        data = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(data.value)
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS):
                part = batch.slice(i, _ROWS)
                counts = counter.count([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_bytes"], pa.array(counts, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", n_bytes)
    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
