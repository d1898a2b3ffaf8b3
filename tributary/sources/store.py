"""Table storage on plain Parquet: run folders and versioned tables.

Plain Parquet supports neither ``MERGE`` nor ``DELETE``, and Spark cannot
overwrite a path it is reading.  A table maintained by upserts or overwrites
is therefore kept as a folder of immutable versions::

    <table>/version-000001/part-*.parquet  _SUCCESS
    <table>/version-000002/...

A version is written in full by one Spark job; Spark's commit protocol adds
``_SUCCESS`` only when every task has committed, so readers, which take the
newest version with ``_SUCCESS``, never see a partial state.  A failed or
retried write leaves an incomplete folder that readers skip and the next
commit numbers past.  Writing a version also cuts the lineage of iterative
jobs.

Folders are addressed through the Hadoop FileSystem API of the session, so
the same code serves local disks, HDFS and object stores.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

VERSION_PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def work_root(spark: SparkSession) -> str:
    """Shared folder for run outputs: the session's ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system folder, so it is required.
    A local session without one gets a fresh temporary folder, which is also
    registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for run outputs")
    root = tempfile.mkdtemp(prefix="tributary-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema``, planned inside the JVM."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def literal_rows(spark: SparkSession, name: str, values) -> DataFrame:
    """A one-column table of a few literal strings, planned inside the JVM
    (no Python worker is needed to scan it)."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def staged(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to ``path`` and return it read back.

    Used for merge batches that are read twice (their keys and their rows):
    the batch is computed once, its lineage is cut, and its file size tells
    the planner how small it is.
    """
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/tributary/{label}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A table kept as immutable, fully committed versions (see module doc)."""

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType | None = None, sort_by: Sequence[str] = ()
    ):
        """``sort_by`` columns order rows within each written file, so Parquet
        row-group statistics on them let later range filters skip data."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.sort_by = tuple(sort_by)

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.sort_by) if self.sort_by else df

    def _numbers(self, committed_only: bool) -> list[int]:
        """Version numbers present (or committed), from one listing call."""
        if committed_only:
            fs, pattern = _fs(self.spark, f"{self.path}/{VERSION_PREFIX}*/_SUCCESS")
            statuses = fs.globStatus(pattern) or []
            names = [status.getPath().getParent().getName() for status in statuses]
        else:
            names = [n for n in list_names(self.spark, self.path) if n.startswith(VERSION_PREFIX)]
        return sorted(int(name[len(VERSION_PREFIX) :]) for name in names)

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return self._numbers(committed_only=True)

    def version_path(self, number: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{number:06d}"

    def latest_path(self) -> str | None:
        versions = self.versions()
        return self.version_path(versions[-1]) if versions else None

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """The newest committed version; ``default`` (or an empty typed table) if none."""
        latest = self.latest_path()
        if latest is None:
            if default is not None:
                return default
            if self.schema is None:
                raise FileNotFoundError(f"no committed version of {self.path}")
            return empty_table(self.spark, self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(latest)

    def commit(self, df: DataFrame, partition_by: Sequence[str] = (), max_records_per_file: int | None = None) -> str:
        """Write ``df`` as the next version and return its path."""
        numbers = self._numbers(committed_only=False)
        target = self.version_path((numbers[-1] + 1) if numbers else 1)
        writer = self._clustered(df).write.mode("errorifexists").option("compression", "snappy")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        log.info("committed %s", target)
        return target

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a hidden staging folder of this table; see :meth:`publish`."""
        target = f"{self.path}/_staging-{uuid.uuid4().hex[:12]}"
        self._clustered(df).write.mode("errorifexists").option("compression", "snappy").parquet(target)
        return target

    def publish(self, staged: str) -> str:
        """Make a staged write the newest version with one rename."""
        numbers = self._numbers(committed_only=False)
        target = self.version_path((numbers[-1] + 1) if numbers else 1)
        fs, src = _fs(self.spark, staged)
        _, dst = _fs(self.spark, target)
        if not fs.rename(src, dst):
            raise OSError(f"could not publish {staged} as {target}")
        return target

    def commit_and_read(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Commit ``df`` and return the committed data read back."""
        path = self.commit(df, partition_by)
        reader = self.spark.read
        if self.schema is not None and not partition_by:
            reader = reader.schema(self.schema)
        return reader.parquet(path)
