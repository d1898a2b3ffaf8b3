"""Helpers that the corpus operators share."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.sources.store import run_folder, staged

#: White space is U+0020 and U+0009 to U+000D; everything else belongs to words.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def saved(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    return staged(df, run_folder(df.sparkSession, label), compression)


def with_totals_before(df: DataFrame, order: Sequence[str], values: Sequence[str], label: str) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are range-partitioned and written, so their partition numbers hold.
    Each partition sums its own rows; only one total per partition is brought
    together.  ``order`` must tell rows apart well enough to be split.
    """
    ranged = saved(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), label)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(*[F.sum(v).alias(f"_{v}_part") for v in values])
    by_part = earlier.orderBy("_part")
    offsets = parts.select("_part", *[F.coalesce(F.sum(f"_{v}_part").over(by_part), F.lit(0)).alias(f"_{v}_part") for v in values])
    within = earlier.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumns({f"{v}_before": F.col(f"_{v}_part") + F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
        .drop("_part", *[f"_{v}_part" for v in values])
    )


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case: for columns that go again."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sets_aside(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator use names that start with ``_`` for its own columns, whatever columns its table has.

    Columns of such names have others while the operator works on the table.
    """

    @wraps(operator)
    def safe(docs: DataFrame, *args, **options) -> DataFrame:
        aside = {c: unused(docs, f"aside_{i}") for i, c in enumerate(docs.columns) if c.startswith("_")}
        done = operator(docs.withColumnsRenamed(aside) if aside else docs, *args, **options)
        return done.withColumnsRenamed({new: old for old, new in aside.items()}) if aside else done

    return safe


def column_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column of that name in any case, as Spark finds it."""
    return batch.column([n.lower() for n in batch.schema.names].index(name.lower()))


def with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """The batch with ``column`` last, in place of any column of that name in any case."""
    kept = [i for i, n in enumerate(batch.schema.names) if n.lower() != name.lower()]
    return pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], column], [*[batch.schema.names[i] for i in kept], name])


#: Texts reach the Python workers in batches of so many bytes; a longer text is a batch of its own.
BATCH_BYTES = 1 << 20
_shipped: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, so that
    executors run the same code without an installation of their own.

    The session hands rows to them in batches of at most ``BATCH_BYTES`` from
    then on: every task holds some copies of a batch, in Python and in the JVM.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    if spark.sparkContext.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="package-")
    name = os.path.join(folder, os.path.basename(package))
    archive = shutil.make_archive(name, "zip", os.path.dirname(package), os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(spark.sparkContext.applicationId)


def map_batches(df: DataFrame, function: Callable, schema: T.StructType) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers.

    Workers live on after a task; each gives back the memory that Arrow has
    pooled for its batches.
    """
    prepare_workers(df.sparkSession)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(rows)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
