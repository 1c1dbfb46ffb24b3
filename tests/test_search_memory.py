"""The search holds few cosines at once, however many companies a block has."""

import tracemalloc

import numpy as np
import pyarrow as pa

from billmesh.operators.similarity import _block_top_k, similar_companies


def _block(queries: int, companies: int) -> pa.RecordBatch:
    rng = np.random.default_rng(5)
    vectors = {n: [list(v) for v in rng.random((n, 3))] for n in (queries, companies)}
    columns = {
        "q_ids": pa.array([[f"q{i}" for i in range(queries)]]),
        "q_at": pa.array([[[0, 1, 2]] * queries], pa.list_(pa.list_(pa.int32()))),
        "q_values": pa.array([vectors[queries]]),
        "q_excluded": pa.array([[["c0"] if i % 2 else None for i in range(queries)]], pa.list_(pa.list_(pa.string()))),
        "c_ids": pa.array([[f"c{i}" for i in range(companies)]]),
        "c_at": pa.array([[[0, 1, 2]] * companies], pa.list_(pa.list_(pa.int32()))),
        "c_values": pa.array([vectors[companies]]),
        "c_norms": pa.array([[float(np.linalg.norm(v)) for v in vectors[companies]]]),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def test_memory_does_not_grow_with_queries_times_companies():
    block = _block(1000, 20_000)
    tracemalloc.start()
    found = sum(b.num_rows for b in _block_top_k(5, False)([block]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 5000
    assert peak < 120 << 20  # one matrix of all cosines alone takes 160 MB


def test_parts_of_a_block_give_the_same_rows():
    block = _block(50, 40)
    whole, parts = (next(_block_top_k(3, False, size)([block])).to_pydict() for size in (1 << 20, 8 * 40 * 7))
    for column in ("query_id", "company_id", "score9"):
        assert whole[column] == parts[column]
    assert not any(q.endswith(("1", "3", "5", "7", "9")) and c == "c0" for q, c in zip(whole["query_id"], whole["company_id"]))


def test_wide_empty_vectors_are_sent_by_their_filled_places(spark):
    width = 20_000
    vectors = {"a": {0: 3.0, 19_999: 4.0}, "b": {0: 3.0}, "c": {7: 1.0}, "d": {}}
    rows = [(n, [v.get(i, 0.0) for i in range(width)], sum(x * x for x in v.values()) ** 0.5, width) for n, v in vectors.items()]
    index = spark.createDataFrame(rows, "company_id string, embedding array<double>, norm double, vector_dimension int")
    found = similar_companies(index, 3)
    assert {(r.company_id, r.rank): (r.other_company_id, round(r.cosine, 9)) for r in found.collect()} == {
        ("a", 1): ("b", 0.6), ("a", 2): ("c", 0.0), ("a", 3): ("d", 0.0), ("b", 1): ("a", 0.6), ("b", 2): ("c", 0.0), ("b", 3): ("d", 0.0),
        ("c", 1): ("a", 0.0), ("c", 2): ("b", 0.0), ("c", 3): ("d", 0.0), ("d", 1): ("a", 0.0), ("d", 2): ("b", 0.0), ("d", 3): ("c", 0.0)}
    sent = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "collect_list" in line]
    assert sent and not any("embedding" in line or "vector" in line for line in sent)
