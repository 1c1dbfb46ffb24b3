"""Company features and embeddings built from the training payments.

The model describes each company by its mean payment, the mean whole-day gap
between its consecutive payments, its category and top-biller flag, and a
dense co-occurrence vector with one slot per company of the training window.

Scale notes:
- Aggregates run partial-then-final, so a company with a third of all rows
  is combined map-side before any shuffle.
- Gaps need the previous payment of the same company. The rows are cut into
  ordered ranges, however many belong to one company or one instant, and each
  range is told the last payment of the range before it.
- Mean gaps need no single payments: payments of one instant lie zero days
  apart, so they are counted first and only distinct instants are ordered.
- Co-occurrence joins interaction counts on the client. A client that paid
  many companies is split into chunks of ``chunk_size`` companies on one side
  of the join, so no task pairs more than ``chunk_size`` x degree rows, and
  only one triangle of pairs is computed before mirroring.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billmesh.functions.times import whole_days
from billmesh.operators.history import training_window
from billmesh.operators.ranking import in_ranges
from billmesh.storage import checkpoint_root

# Vectors are filled in Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAYMENT_ORDER = ["payment_at", "payment_id", "company_code"]
#: Dense vectors that a Python worker holds at once.
_BATCH_BYTES = 16 << 20


def training_payments(history: DataFrame, dimension: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Training-window payments joined to the company dimension on exact company_code.

    A code held by two companies doubles its payments; a code with none drops
    out. The dimension is small and Spark broadcasts it while its measured
    size stays under the broadcast threshold, falling back to a shuffle join.
    """
    window = training_window(history, cutoff).select(
        "payment_id", "company_code", "payment_at", "amount", "external_client_id"
    )
    dim = dimension.select("company_code", "company_id", "category_id", "is_top_biller")
    return window.join(dim, "company_code", "inner").select(
        "payment_id",
        "company_code",
        "payment_at",
        "amount",
        "external_client_id",
        "company_id",
        "category_id",
        "is_top_biller",
    )


def gaps_within(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` plus ``days_since_last_payment``: whole days since the previous row of ``group``.

    Rows are ordered by payment_at, payment_id, company_code and looked up
    within ranges of that order. A group that goes on from one range into the
    next hands over its last payment: one row for each range at most, so these
    are broadcast.
    """
    ranged = in_ranges(rows, [F.col(c) for c in [group, *PAYMENT_ORDER]])
    ends = ranged.groupBy(group, "_part").agg(F.max("payment_at").alias("_last"))
    carried = ends.select(
        group, "_part", F.lag("_last").over(Window.partitionBy(group).orderBy("_part")).alias("_carried")
    ).where("_carried IS NOT NULL")
    previous = F.lag("payment_at").over(Window.partitionBy("_part", group).orderBy(*PAYMENT_ORDER))
    return (
        ranged.withColumn("_previous", previous)
        .join(F.broadcast(carried), [group, "_part"], "left")
        .withColumn(
            "days_since_last_payment",
            whole_days(F.coalesce("_previous", "_carried"), F.col("payment_at")).cast("bigint"),
        )
        .drop("_part", "_previous", "_carried")
    )


def payment_frequency(rows: DataFrame, group: str) -> DataFrame:
    """Per ``group``: payments, mean whole-day gap between consecutive ones (0.0 with one), first and last time.

    Distinct instants are ordered within each hour; the first of an hour takes
    the last one of the group's previous hour from a summary.
    """
    instants = (
        rows.groupBy(group, "payment_at").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_hour", F.date_trunc("hour", "payment_at"))
    )
    hours = instants.groupBy(group, "_hour").agg(F.max("payment_at").alias("_last"))
    earlier = hours.select(
        group, "_hour", F.lag("_last").over(Window.partitionBy(group).orderBy("_hour")).alias("_earlier")
    )
    previous = F.lag("payment_at").over(Window.partitionBy(group, "_hour").orderBy("payment_at"))
    gaps = (
        instants.withColumn("_previous", previous)
        .join(earlier, [group, "_hour"])
        .withColumn("_days", whole_days(F.coalesce("_previous", "_earlier"), F.col("payment_at")))
    )
    mean = F.try_divide(F.sum("_days").cast("double"), F.sum("_n") - 1)
    return gaps.groupBy(group).agg(
        F.sum("_n").alias("payments"),
        F.coalesce(mean, F.lit(0.0)).alias("average_frequency"),
        F.min("payment_at").alias("first_payment_at"),
        F.max("payment_at").alias("last_payment_at"),
    )


def payment_gaps(training: DataFrame) -> DataFrame:
    """Whole days since the company's previous payment (null for its first)."""
    rows = training.select("payment_id", "company_code", "company_id", "payment_at")
    return gaps_within(rows, "company_id").select(
        "payment_id", "company_code", "company_id", "payment_at", "days_since_last_payment"
    )


def client_payment_frequency(history: DataFrame) -> DataFrame:
    """Per client over current history: payments with a time, and the mean whole-day gap
    between its consecutive payments (across all companies; 0.0 with one payment)."""
    rows = history.where(
        F.col("is_current") & F.col("external_client_id").isNotNull() & F.col("payment_at").isNotNull()
    ).select("external_client_id", "payment_id", "company_code", "payment_at")
    return payment_frequency(rows, "external_client_id")


def average_amount(training: DataFrame) -> DataFrame:
    """Exact decimal sum per company divided by its row count, as a double."""
    return training.groupBy("company_id").agg(
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("average_amount")
    )


def average_frequency(training: DataFrame) -> DataFrame:
    """Mean whole-day gap between a company's consecutive payments; 0.0 for a single one."""
    return payment_frequency(training, "company_id").select("company_id", "average_frequency")


def _first_non_null(col: str):
    ordered = F.when(F.col(col).isNotNull(), F.struct(*PAYMENT_ORDER, F.col(col).alias("v")))
    return F.min(ordered)["v"]


def company_attributes(training: DataFrame) -> DataFrame:
    """First non-null category and top-biller flag per company, in payment order."""
    return training.groupBy("company_id").agg(
        _first_non_null("category_id").alias("category_id"),
        _first_non_null("is_top_biller").alias("is_top_biller"),
    )


def interaction_counts(training: DataFrame) -> DataFrame:
    """Payments per (client, company), clients as exact text; null clients excluded."""
    return (
        training.where(F.col("external_client_id").isNotNull())
        .groupBy("external_client_id", "company_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def co_occurrence(interactions: DataFrame, chunk_size: int = 256) -> DataFrame:
    """w(a, b) = sum over clients of n(u, a) * n(u, b), for a != b, both orders.

    The weight multiplies payment counts; every client counts however many
    companies it paid.
    """
    degree = interactions.groupBy("external_client_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(chunk_size)).cast("int").alias("_chunks")
    )
    counts = interactions.join(degree, "external_client_id")
    left = counts.select(
        "external_client_id",
        F.col("company_id").alias("a"),
        F.col("n").alias("n_a"),
        F.pmod(F.xxhash64("company_id"), F.col("_chunks")).cast("int").alias("_chunk"),
    )
    right = counts.select(
        "external_client_id",
        F.col("company_id").alias("b"),
        F.col("n").alias("n_b"),
        F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"),
    )
    upper = (
        left.join(right, ["external_client_id", "_chunk"])
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum(F.col("n_a") * F.col("n_b")).cast("bigint").alias("weight"))
        .where(F.col("weight") > 0)
    )
    return upper.select(
        F.col("a").alias("company_id"), F.col("b").alias("other_company_id"), "weight"
    ).unionByName(
        upper.select(F.col("b").alias("company_id"), F.col("a").alias("other_company_id"), "weight")
    )


def training_companies(training: DataFrame) -> DataFrame:
    """Distinct company ids of the training rows."""
    return training.select("company_id").distinct()


def company_slots(training: DataFrame) -> DataFrame:
    """(_slots, slot, company_id): every training company's place from 0, sorted as text (code-point order), and their number."""
    companies = training.agg(F.array_sort(F.collect_set("company_id")).alias("_all"))
    return companies.select(F.size("_all").alias("_slots"), F.posexplode("_all").alias("slot", "company_id"))


def sparse_weights(slots: DataFrame, pairs: DataFrame) -> DataFrame:
    """``slots`` with the filled places of each company's vector (``_at``) and their ``_weights``.

    ``pairs`` is a co-occurrence of slots instead of company ids, so that only
    numbers are sorted and sent.
    """
    filled = pairs.groupBy(F.col("company_id").alias("slot")).agg(
        F.array_sort(F.collect_list(F.struct("other_company_id", "weight"))).alias("_w")
    )
    return slots.join(filled, "slot", "left").select(
        "company_id", F.col("_w.other_company_id").alias("_at"), F.col("_w.weight").alias("_weights"), "_slots"
    )


def _filled(batches):
    """Rows of :func:`sparse_weights` with the dense vector, ``_BATCH_BYTES`` of vectors at a time."""
    for batch in batches:
        width = pc.max(batch.column("_slots")).as_py() or 1
        step = max(1, _BATCH_BYTES // (8 * width))
        for first in range(0, batch.num_rows, step):
            some = batch.slice(first, step)
            at, weights = some.column("_at"), some.column("_weights")
            vectors = np.zeros((some.num_rows, width), dtype=np.int64)
            vectors[pc.list_parent_indices(at).to_numpy(), at.flatten().to_numpy()] = weights.flatten().to_numpy()
            ends = pa.array(np.arange(some.num_rows + 1) * width, pa.int32())
            kept = some.drop_columns(["_at", "_weights", "_slots"])
            dense = pa.ListArray.from_arrays(ends, pa.array(vectors.reshape(-1)), mask=some.column("_slots").is_null())
            yield kept.append_column("co_occurrence_vector", dense)


def with_dense_vectors(companies: DataFrame) -> DataFrame:
    """``companies`` with ``co_occurrence_vector`` in place of its sparse weights.

    The vectors are much larger than the weights they come from. So they are made
    last, after every join, and spread over all cores by a number of partitions
    that is not reduced to suit the weights.
    """
    kept = companies.drop("_at", "_weights", "_slots")
    schema = T.StructType([*kept.schema.fields, T.StructField("co_occurrence_vector", T.ArrayType(T.LongType()))])
    parts = 4 * companies.sparkSession.sparkContext.defaultParallelism
    return companies.repartition(parts, "company_id").mapInArrow(_filled, schema)


def co_occurrence_vectors(training: DataFrame, pairs: DataFrame) -> DataFrame:
    """Dense co-occurrence vector per training company, one slot per training company."""
    slots = company_slots(training)
    for name in ("company_id", "other_company_id"):
        pairs = pairs.join(slots.select(F.col("company_id").alias(name), F.col("slot").alias(f"_{name}")), name)
    by_slot = pairs.select(F.col("_company_id").alias("company_id"), F.col("_other_company_id").alias("other_company_id"), "weight")
    return with_dense_vectors(sparse_weights(slots, by_slot))


def sparse_features(training: DataFrame, chunk_size: int = 256) -> DataFrame:
    """One feature record per training company, with sparse weights in place of the co-occurrence vector.

    The training rows and the interaction counts feed several aggregates each,
    so both are computed once and checkpointed.
    """
    checkpoint_root(training.sparkSession)
    training = training.checkpoint()
    interactions = interaction_counts(training).checkpoint()
    amounts_and_attrs = training.groupBy("company_id").agg(
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("average_amount"),
        _first_non_null("category_id").alias("category_id"),
        _first_non_null("is_top_biller").alias("is_top_biller"),
    )
    frequency = average_frequency(training)
    slots = company_slots(training).checkpoint()
    numbered = interactions.join(F.broadcast(slots), "company_id").select("external_client_id", F.col("slot").alias("company_id"), "n")
    weights = sparse_weights(slots, co_occurrence(numbered, chunk_size))
    return (
        amounts_and_attrs.join(frequency, "company_id", "left")
        .join(weights, "company_id", "left")
        .select(
            "company_id",
            "average_amount",
            F.coalesce(F.col("average_frequency"), F.lit(0.0)).alias("average_frequency"),
            "category_id",
            "is_top_biller",
            "_at",
            "_weights",
            "_slots",
        )
    )


def company_features(training: DataFrame, chunk_size: int = 256) -> DataFrame:
    """One feature record per training company."""
    return with_dense_vectors(sparse_features(training, chunk_size))


def sparse_index(features: DataFrame) -> DataFrame:
    """The index of :func:`vector_index` by the filled ``places`` of each embedding and their ``values``.

    ``features`` are those of :func:`sparse_features`.
    """
    slots, none = F.col("_slots"), F.array().cast("array<int>")
    places = F.concat(
        F.array(F.lit(0)), F.transform(F.coalesce("_at", none), lambda at: at + 1), F.array(slots + 1, slots + 2, slots + 3)
    )
    values = F.concat(
        F.array(F.coalesce(F.col("category_id"), F.lit(0)).cast("double")),
        F.coalesce("_weights", none).cast("array<double>"),
        F.array("average_amount", "average_frequency", F.when(F.col("is_top_biller"), 1.0).otherwise(0.0)),
    )
    return features.select(
        "company_id", places.alias("places"), values.alias("values"),
        euclidean_norm(values).alias("norm"), (slots + 4).cast("int").alias("vector_dimension"),
    )


def _dense_embeddings(batches):
    """Rows of :func:`sparse_index` with whole embeddings, ``_BATCH_BYTES`` of them at a time."""
    for batch in batches:
        width = pc.max(batch.column("vector_dimension")).as_py() or 1
        step = max(1, _BATCH_BYTES // (8 * width))
        for first in range(0, batch.num_rows, step):
            some = batch.slice(first, step)
            places, values = some.column("places"), some.column("values")
            vectors = np.zeros((some.num_rows, width))
            vectors[pc.list_parent_indices(places).to_numpy(), places.flatten().to_numpy()] = values.flatten().to_numpy(zero_copy_only=False)
            ends = pa.array(np.arange(some.num_rows + 1) * width, pa.int32())
            dense = pa.ListArray.from_arrays(ends, pa.array(vectors.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [some.column("company_id"), dense, some.column("norm"), some.column("vector_dimension")],
                names=["company_id", "embedding", "norm", "vector_dimension"],
            )


def dense_index(vectors: DataFrame) -> DataFrame:
    """The index with whole embeddings, from that of :func:`sparse_index`."""
    parts = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    return vectors.repartition(parts, "company_id").mapInArrow(
        _dense_embeddings, "company_id string, embedding array<double>, norm double, vector_dimension int"
    )


def _filled_embeddings(batches):
    for batch in batches:
        embeddings = batch.column("embedding")
        values = embeddings.flatten().to_numpy(zero_copy_only=False)
        starts = embeddings.offsets.to_numpy() - embeddings.offsets[0].as_py()
        filled = np.flatnonzero(values)
        ends = np.searchsorted(filled, starts)
        places = filled - np.repeat(starts[:-1], np.diff(ends))
        ends = pa.array(ends, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("company_id"),
                pa.ListArray.from_arrays(ends, pa.array(places, pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(values[filled])),
                batch.column("norm"),
                batch.column("vector_dimension"),
            ],
            names=["company_id", "places", "values", "norm", "vector_dimension"],
        )


def filled_places(index: DataFrame) -> DataFrame:
    """An index with whole embeddings in the form of :func:`sparse_index`."""
    return index.select("company_id", "embedding", "norm", "vector_dimension").mapInArrow(
        _filled_embeddings, "company_id string, places array<int>, values array<double>, norm double, vector_dimension int"
    )


def company_embeddings(features: DataFrame) -> DataFrame:
    """Embedding in fixed order: category (0 if null), co-occurrence slots,
    average amount, average frequency, top-biller flag as 1 or 0. Unscaled."""
    embedding = F.concat(
        F.array(F.coalesce(F.col("category_id"), F.lit(0)).cast("double")),
        F.col("co_occurrence_vector").cast("array<double>"),
        F.array(
            F.col("average_amount").cast("double"),
            F.col("average_frequency").cast("double"),
            F.when(F.col("is_top_biller"), 1.0).otherwise(0.0),
        ),
    )
    return features.select(
        "company_id",
        embedding.alias("embedding"),
        (F.size("co_occurrence_vector") + 4).cast("int").alias("vector_dimension"),
    )


def euclidean_norm(col: str = "embedding"):
    """Square root of the sum of squared elements of an array column."""
    return F.sqrt(F.aggregate(col, F.lit(0.0), lambda acc, x: acc + x * x))


def vector_index(embeddings: DataFrame) -> DataFrame:
    """Each embedding with its Euclidean norm: the searchable company index."""
    return embeddings.select(
        "company_id", "embedding", euclidean_norm("embedding").alias("norm"), "vector_dimension"
    )


def build_index(training: DataFrame, chunk_size: int = 256) -> DataFrame:
    """Training rows to the searchable index."""
    return dense_index(sparse_index(sparse_features(training, chunk_size)))


def company_payment_summary(training: DataFrame) -> DataFrame:
    """Per company: payments, exact total and mean, distinct clients, first and last payment."""
    return training.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("average_amount"),
        F.count_distinct("external_client_id").alias("clients"),
        F.min("payment_at").alias("first_payment_at"),
        F.max("payment_at").alias("last_payment_at"),
    )


def top_co_paid_companies(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Per company, its k heaviest co-occurrence partners (ties by partner id as text)."""
    w = Window.partitionBy("company_id").orderBy(F.col("weight").desc(), F.col("other_company_id"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("company_id", F.col("rank").cast("int"), "other_company_id", "weight")
    )
