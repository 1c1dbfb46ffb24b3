"""Collections that an API returns page by page (``limit`` and ``offset``).

No page tells how many there are: a collection ends with its first page of fewer
records than asked for. Pages are fetched or read from saved answers in any order
and in parallel; then the end of each source's sequence is found, and a page that
is missing before it, or that holds no JSON array of objects, fails the whole scan.

Values come as text, as written: Spark's own JSON functions would turn a number
12.30 into 12.3, so bodies are read in Python workers, one page at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billmesh.schemas import COMPANY_FEED, PAYMENT_FEED
from billmesh.storage import checkpoint_root

# Pages are handled in Python workers; ship this module with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLLECTION_SCHEMAS = {"payments": PAYMENT_FEED, "companies": COMPANY_FEED}
#: Collections that must be asked for with an updated_at lower bound.
BOUNDED = {"payments"}
_PAGE = "source string, page_limit int, page_offset long, body string"

#: Fetches one page: (limit, offset) -> body.
PageFetcher = Callable[[int, int], str]


def _records(body: str) -> list[dict] | None:
    """The records of a page, with numbers as written; None unless it is an array of objects."""
    try:
        found = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    return found if isinstance(found, list) and all(isinstance(r, dict) for r in found) else None


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _parse_pages(pages: DataFrame, names: list[str]) -> DataFrame:
    """(source, page_limit, page_offset, records) with the fields ``names`` as text; null records for a bad body."""
    record = pa.struct([(name, pa.string()) for name in names])
    schema = pa.schema([("source", pa.string()), ("page_limit", pa.int32()), ("page_offset", pa.int64()), ("records", pa.list_(record))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                page = batch.slice(i, 1)
                found = _records(page["body"][0].as_py() or "")
                rows = found and [{name: _text(r.get(name)) for name in names} for r in found]
                yield pa.RecordBatch.from_arrays([*page.columns[:3], pa.array([rows], schema.field("records").type)], schema=schema)

    fields = ", ".join(f"{name}: string" for name in names)
    return pages.select("source", "page_limit", "page_offset", "body").mapInArrow(
        run, f"source string, page_limit int, page_offset long, records array<struct<{fields}>>"
    )


def scan_pages(pages: DataFrame, names: list[str]) -> DataFrame:
    """All records of the sequences in ``pages``, one page per source and offset, as text columns ``names``.

    Pages after the end of a sequence, or between its offsets, are not part of it.
    Raises ValueError if any source has a gap, a bad page or no end.
    """
    checkpoint_root(pages.sparkSession)
    parsed = _parse_pages(pages, names).checkpoint()
    sizes = parsed.select("source", "page_limit", "page_offset", F.when(F.col("records").isNotNull(), F.size("records")).alias("n"))
    ends = sizes.groupBy("source").agg(F.min(F.when(F.col("n") < F.col("page_limit"), F.col("page_offset"))).alias("end")).checkpoint()
    in_sequence = "page_offset % page_limit = 0 AND page_offset <= end"
    broken = (
        ends.join(sizes, "source").groupBy("source", "end")
        .agg(
            F.count(F.when(F.expr(in_sequence) & F.col("n").isNotNull(), 1)).alias("good"),
            (F.col("end") / F.max("page_limit") + 1).alias("needed"),
        )
        .where("end IS NULL OR good != needed")
    )
    faults = [row.source for row in broken.limit(5).collect()]
    if faults:
        raise ValueError(f"incomplete or unreadable pages from {', '.join(map(str, faults))}")
    return parsed.join(ends, "source").where(in_sequence).select(F.inline("records")).select(*names)


def latest_answers(pages: DataFrame, bound: dt.date | None) -> DataFrame:
    """The saved answers to requests for updates since ``bound``: of several to one request, the latest.

    ``pages``: (page_id, source, updated_from, page_limit, page_offset, fetched_at, body).
    """
    if bound is None:
        raise ValueError("a payment scan needs a lower-bound date")
    asked = pages.where(F.col("updated_from") == F.lit(bound))
    latest = asked.groupBy("source", "page_offset").agg(F.max(F.struct("fetched_at", "page_id")).alias("last"))
    return asked.join(latest.select(F.col("last.page_id").alias("page_id")), "page_id", "left_semi")


def http_fetcher(url: str, collection: str, updated_at: str | None = None, timeout: float = 60) -> PageFetcher:
    """Fetches pages from ``{url}/{collection}``; an HTTP error fails the read."""

    def fetch(limit: int, offset: int) -> str:
        params = {"limit": limit, "offset": offset} | ({"updated_at": updated_at} if updated_at else {})
        with urllib.request.urlopen(f"{url.rstrip('/')}/{collection}?{urllib.parse.urlencode(params)}", timeout=timeout) as response:
            return response.read().decode("utf-8")

    return fetch


def fetch_pages(spark: SparkSession, fetch: PageFetcher, limit: int = 1000, tasks: int = 8) -> DataFrame:
    """The pages of one collection, each requested once.

    The first page is requested alone. If it is full, task i of ``tasks`` requests
    the i-th page after it and every ``tasks``-th from there, up to its first short one.
    """
    checkpoint_root(spark)

    def from_page(first: int, step: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in batch["id"].to_pylist():
                    page, full = first + i, True
                    while full:
                        body = fetch(limit, page * limit)
                        yield pa.RecordBatch.from_pylist(
                            [{"source": "api", "page_limit": limit, "page_offset": page * limit, "body": body}],
                            pa.schema([("source", pa.string()), ("page_limit", pa.int32()), ("page_offset", pa.int64()), ("body", pa.string())]))
                        full = step > 0 and len(_records(body) or ()) >= limit
                        page += step

        return run

    first = spark.range(1, numPartitions=1).mapInArrow(from_page(0, 0), _PAGE).checkpoint()
    if len(_records(first.first().body) or ()) < limit:
        return first
    return first.unionByName(spark.range(tasks, numPartitions=tasks).mapInArrow(from_page(1, tasks), _PAGE).checkpoint())


def read_paged_api(
    spark: SparkSession,
    url: str,
    collection: str,
    updated_at: str | None = None,
    limit: int = 1000,
    partitions: int = 8,
    fetch: PageFetcher | None = None,
) -> DataFrame:
    """Read a whole collection; payments need ``updated_at`` (a date, inclusive).

    ``fetch`` takes the place of requests to ``url``.
    """
    if collection in BOUNDED and not updated_at:
        raise ValueError(f"reading {collection} needs an updated_at lower bound")
    schema = COLLECTION_SCHEMAS[collection]
    pages = fetch_pages(spark, fetch or http_fetcher(url, collection, updated_at), limit, partitions)
    return scan_pages(pages, schema.names).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
