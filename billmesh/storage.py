"""Where jobs write, and how a table is published as a new version.

Jobs never overwrite the data a plan is reading. Each write goes to a fresh
version folder; readers take the newest complete one, marked by Spark's
``_SUCCESS`` file. Work folders live under the shared folder the cluster names
in ``spark.checkpoint.dir``, so they survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version="


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a local master with none configured, a fresh temporary folder is set
    once for the session; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="billmesh-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/billmesh/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, used to record that a step finished."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


class VersionedTable:
    """A Parquet table published as numbered, immutable versions under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        fs, complete = _fs(self.spark, f"{self.root}/{_VERSION_PREFIX}*/_SUCCESS")
        names = [str(s.getPath().getParent().getName()) for s in fs.globStatus(complete) or []]
        return sorted(int(name[len(_VERSION_PREFIX):]) for name in names)

    def path_of(self, version: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version:08d}"

    def latest_path(self) -> str | None:
        versions = self.versions()
        return self.path_of(versions[-1]) if versions else None

    def read_latest(self, schema=None) -> DataFrame | None:
        path = self.latest_path()
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path.

        Any folder left by an earlier failed attempt at the same number lacks
        ``_SUCCESS`` and is overwritten; committed versions are never touched.
        """
        versions = self.versions()
        path = self.path_of((versions[-1] + 1) if versions else 1)
        df.write.mode("overwrite").parquet(path)
        return path
