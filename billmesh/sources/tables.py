"""Readers for the engine's tables, each with its declared schema.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Declaring the schema avoids inference and lets Catalyst push filters
and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billmesh.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment records, all text."""
    return read_table(spark, data_dir, "payment_feed")


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 payment history."""
    return read_table(spark, data_dir, "payment_history")


def company_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company snapshot."""
    return read_table(spark, data_dir, "company_feed")


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load ledger."""
    return read_table(spark, data_dir, "load_ledger")


def recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for company recommendations."""
    return read_table(spark, data_dir, "recommendation_requests")
