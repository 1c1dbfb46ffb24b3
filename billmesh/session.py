"""A SparkSession with the settings the engine's plans are designed around."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan joins and partition counts from measured stage sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Split skewed join partitions (a hot company or client) at run time.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Arrow for the scoring kernel and for DataFrame <-> pandas conversion.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "billmesh", checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``checkpoint_dir`` must be a folder every executor can reach (HDFS, S3,
    a shared mount); jobs write their work folders and checkpoints there.
    Extra settings are passed as keyword arguments with dots written as
    underscores, for example ``spark_sql_shuffle_partitions="2000"``.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
