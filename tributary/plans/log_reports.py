"""Queries over the raw (bronze) logs: partitioned scans, incremental file
selection, tolerant reads, compaction, validation and change histories.

Each function takes a session and the folder holding the tables.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import schemas
from tributary.functions.dates import ts_literal
from tributary.operators import audits, history
from tributary.plans.clock import newest_iso
from tributary.sources.logs import balanced, date_range_filter
from tributary.sources.store import VersionedTable, run_folder, staged
from tributary.sources.tables import bronze_log, change_records, silver

log = logging.getLogger(__name__)

DATE_SCAN_COLUMNS = [
    *schemas.LOG_METADATA.names,
    *schemas.ORDER_ATTRIBUTES,
    *schemas.PARTITION_COLUMNS,
]


# Every Parquet file starts and ends with these four bytes.
PARQUET_MAGIC = b"PAR1"


def write_partitioned(
    df: DataFrame,
    path: str,
    partitions: Sequence[str] = schemas.PARTITION_COLUMNS,
) -> None:
    """Write ``df`` as snappy Parquet partitioned by ``partitions``, in few
    files of even size."""
    (
        balanced(df, partitions)
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .partitionBy(*partitions)
        .parquet(path)
    )


def read_date_range(
    spark: SparkSession, path: str, schema, from_date: dt.date, to_date: dt.date
) -> DataFrame:
    """Rows of a year/month/day-partitioned log whose partition date lies in the
    inclusive range; only the matching partition folders are listed and read."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).where(
        date_range_filter(from_date, to_date)
    )


def bronze_date_scan(
    spark: SparkSession, tables: str, from_date: dt.date | None = None, to_date: dt.date | None = None
) -> DataFrame:
    """Write the orders log partitioned by ingest date and read a date range of it
    back with partition pruning.  ``to_date`` defaults to the newest partition
    and ``from_date`` to six days before it."""
    orders = bronze_log(spark, tables, "orders").select(*DATE_SCAN_COLUMNS)
    if to_date is None:
        newest = orders.agg(F.max(F.concat_ws("-", "year", "month", "day")).alias("d")).first()["d"]
        to_date = dt.date.fromisoformat(newest) if newest else dt.date(1970, 1, 1)
    from_date = from_date or to_date - dt.timedelta(days=6)
    path = run_folder(spark, "bronze_orders_log")
    write_partitioned(orders, path)
    schema = schemas.log_schema(schemas.ORDER_ATTRIBUTES)
    return read_date_range(spark, path, schema, from_date, to_date).select(*DATE_SCAN_COLUMNS)


BRONZE_DATE_SCAN_SQL = f"""
WITH r AS (SELECT max(year || '-' || month || '-' || day) AS hi FROM bronze_orders)
SELECT {", ".join(DATE_SCAN_COLUMNS)} FROM bronze_orders CROSS JOIN r
WHERE year || '-' || month || '-' || day BETWEEN
      strftime(CAST(r.hi AS DATE) - 6, '%Y-%m-%d') AND r.hi
"""

ENTITY_LOGS = (("orders", "bronze_orders"), ("products", "bronze_products"), ("customers", "bronze_customers"))


def file_summary(rows: DataFrame, entity: str, since: dt.datetime | None) -> DataFrame:
    """One row per ``.parquet`` log file modified strictly after ``since``."""
    files = rows.where(F.col("_file").endswith(".parquet"))
    if since is not None:
        files = files.where(F.col("_file_modified") > ts_literal(since))
    return files.groupBy("_file").agg(
        F.max("_file_modified").alias("modified"),
        F.count(F.lit(1)).alias("rows"),
        F.min("_seq").alias("min_seq"),
        F.max("_seq").alias("max_seq"),
    ).select(F.lit(entity).alias("entity"), "_file", "modified", "rows", "min_seq", "max_seq")


def incremental_scan(spark: SparkSession, tables: str, since: dt.datetime | None = None) -> DataFrame:
    """Log files of all three entities that arrived after the cursor ``since``.

    ``since`` defaults to the last refresh of the current orders table (its
    newest processing time).  The next cursor is the largest ``modified``
    returned; scanning again with it returns nothing.
    """
    if since is None:
        since = newest_iso(silver(spark, tables, "orders"), "processing_timestamp")
    parts = [file_summary(bronze_log(spark, tables, entity), entity, since) for entity, _ in ENTITY_LOGS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def next_cursor(scan: DataFrame, since: dt.datetime | None) -> dt.datetime | None:
    """Cursor after a scan: the newest modification time seen, else unchanged."""
    newest = scan.agg(F.max("modified").alias("m")).first()["m"]
    return newest or since


INCREMENTAL_SCAN_SQL = "WITH c AS (SELECT max(TRY_CAST(processing_timestamp AS TIMESTAMP)) AS since FROM silver_orders)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, _file, max(_file_modified) AS modified, count(*) AS rows,
       min(_seq) AS min_seq, max(_seq) AS max_seq
FROM {table} CROSS JOIN c WHERE _file LIKE '%.parquet' AND _file_modified > c.since GROUP BY _file"""
    for entity, table in ENTITY_LOGS
)

UNION_COLUMNS = ["_seq", "_table_name", "_event_name", "_event_timestamp", "_file", "OrderID", "ProductID", "CustomerID", "Name"]
UNION_SCHEMA = ", ".join(f"{c} {'long' if c == '_seq' else 'string'}" for c in UNION_COLUMNS)


def read_union_by_name(
    spark: SparkSession, paths: Sequence[str], tolerate_corrupt: bool = True, schema=None
) -> DataFrame:
    """Parquet files whose columns differ, read in one scan as one table.

    A column absent from a file reads as null for its rows.  ``schema`` names
    the columns to read; without it every file's footer is read first to find
    them all.  Unreadable files are skipped with a warning when
    ``tolerate_corrupt`` is set.
    """
    reader = spark.read.option("ignoreCorruptFiles", "true" if tolerate_corrupt else "false")
    reader = reader.option("mergeSchema", "true") if schema is None else reader.schema(schema)
    return reader.parquet(*paths)


def bronze_union_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """The three entity logs read as one table, columns matched by name."""
    paths = [f"{tables.rstrip('/')}/{table}.parquet" for _, table in ENTITY_LOGS]
    return read_union_by_name(spark, paths, schema=UNION_SCHEMA)


BRONZE_UNION_BY_NAME_SQL = f"""
SELECT {", ".join(UNION_COLUMNS)} FROM (
  SELECT * FROM bronze_orders
  UNION ALL BY NAME SELECT * FROM bronze_products
  UNION ALL BY NAME SELECT * FROM bronze_customers
)
"""


def late_changes_outside_window(spark: SparkSession, tables: str, refresh_days: int = 3) -> DataFrame:
    """Order changes ingested after their order day left the refresh window."""
    return history.late_changes(bronze_log(spark, tables, "orders"), refresh_days)


def _order_date_sql(c: str) -> str:
    from tributary.plans.gold_reports import ORDER_DATE_SQL

    return ORDER_DATE_SQL.format(c=c)


LATE_CHANGES_OUTSIDE_WINDOW_SQL = f"""
WITH r AS (
  SELECT {_order_date_sql("OrderDate")} AS order_date,
         CAST(TRY_CAST(_event_timestamp AS TIMESTAMP) AS DATE) AS ingest_date, OrderID
  FROM bronze_orders
)
SELECT order_date, ingest_date, count(*) AS late_rows, count(DISTINCT OrderID) AS orders
FROM r WHERE order_date < ingest_date - 3 GROUP BY order_date, ingest_date
"""


def quarantine_bad_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Raw order rows the reporting layer cannot use, one row per failed check.

    The quarantined rows and the clean rows are written to their own tables;
    the quarantine table is returned.
    """
    bad, clean = audits.split_bad_orders(bronze_log(spark, tables, "orders"))
    root = run_folder(spark, "order_validation")
    quarantine = VersionedTable(spark, f"{root}/quarantine")
    VersionedTable(spark, f"{root}/clean").commit(clean)
    return quarantine.commit_and_read(bad)


QUARANTINE_BAD_ORDERS_SQL = f"""
SELECT _seq, OrderID, _file, reason FROM (
  SELECT _seq, OrderID, _file, 'bad_date' AS reason FROM bronze_orders
  WHERE ({_order_date_sql("OrderDate")}) IS NULL
  UNION ALL SELECT _seq, OrderID, _file, 'no_amount' FROM bronze_orders WHERE TotalAmount IS NULL
  UNION ALL SELECT _seq, OrderID, _file, 'no_customer' FROM bronze_orders WHERE CustomerID IS NULL OR CustomerID = ''
  UNION ALL SELECT _seq, OrderID, _file, 'bad_items' FROM bronze_orders WHERE ProductIDs IS NULL OR len(ProductIDs) = 0
)
"""


def order_status_current(spark: SparkSession, tables: str) -> DataFrame:
    """Current status of every order over the raw log and the feed."""
    return history.order_status_current(bronze_log(spark, tables, "orders"), change_records(spark, tables))


def _entity_sql() -> str:
    from tributary.plans.feed_reports import ENTITY_SQL

    return ENTITY_SQL


ORDER_STATUS_CURRENT_SQL = f"""
WITH c AS (
  SELECT OrderID AS orderid, _seq AS seq, Status AS status FROM bronze_orders
  UNION ALL
  SELECT json_extract_string(new_image, '$."OrderID".S'), seq, json_extract_string(new_image, '$."Status".S')
  FROM change_records
  WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL AND ({_entity_sql()}) = 'orders'
)
SELECT orderid, arg_max_null(status, seq) AS status, max(seq) AS last_seq, count(*) AS changes
FROM c WHERE orderid IS NOT NULL GROUP BY orderid
"""


def stock_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Stock history of every product with the stock of its previous change."""
    return history.stock_change_log(bronze_log(spark, tables, "products"), change_records(spark, tables))


STOCK_CHANGE_LOG_SQL = f"""
WITH c AS (
  SELECT ProductID AS productid, _seq AS seq, StockLevel AS stock FROM bronze_products
  UNION ALL
  SELECT coalesce(json_extract_string(new_image, '$."ProductID".S'), json_extract_string(keys, '$."ProductID".S')),
         seq, TRY_CAST(json_extract_string(new_image, '$."StockLevel".N') AS DOUBLE)
  FROM change_records
  WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL AND ({_entity_sql()}) = 'products'
), d AS (
  SELECT productid, seq, max(stock) AS stock FROM c WHERE productid IS NOT NULL GROUP BY productid, seq
)
SELECT productid, seq, stock, lag(stock) OVER (PARTITION BY productid ORDER BY seq) AS previous_stock FROM d
"""


def product_order_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct current orders per product, with the product's current stock."""
    return history.product_order_counts(bronze_log(spark, tables, "orders"), silver(spark, tables, "products"))


PRODUCT_ORDER_COUNTS_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT OrderID, ProductIDs, row_number() OVER (
      PARTITION BY OrderID ORDER BY _seq DESC, _event_timestamp DESC, _file DESC) AS rn
    FROM bronze_orders WHERE OrderID IS NOT NULL
  ) WHERE rn = 1
), i AS (
  SELECT DISTINCT OrderID, unnest(list_filter(ProductIDs, lambda x: x IS NOT NULL)) AS productid FROM l
), c AS (SELECT productid, count(*) AS orders FROM i GROUP BY productid)
SELECT c.productid, c.orders, p.stocklevel AS current_stock
FROM c LEFT JOIN silver_products p ON p.productid = c.productid
"""


def compact_log(spark: SparkSession, log_path: str, table: VersionedTable, schema=None) -> DataFrame:
    """Rewrite a year/month/day-partitioned log as a new version with few files
    of even size (one for a small partition), and return it read back.

    The new version becomes visible only when every file is committed, so
    readers see either the old files or the compacted ones, never a mix.
    """
    reader = spark.read.option("basePath", log_path)
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.parquet(log_path)
    partitions = schemas.PARTITION_COLUMNS
    compacted = balanced(rows, partitions)
    path = table.commit(compacted, partition_by=partitions)
    back = spark.read.option("basePath", path)
    if schema is not None:
        back = back.schema(schema)
    return back.parquet(path)


def files_per_partition(spark: SparkSession, path: str) -> DataFrame:
    """Data files per year/month/day partition of a log folder."""
    rows = spark.read.option("basePath", path).parquet(path).select(
        *schemas.PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file")
    )
    return rows.groupBy(*schemas.PARTITION_COLUMNS).agg(F.count_distinct("file").alias("files"))


@contextmanager
def many_folders_a_task(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks per core; Spark's default is a task for each of up to 10,000 folders."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_tolerant(spark: SparkSession, path: str, schema) -> tuple[DataFrame, DataFrame]:
    """Rows of the readable Parquet files under ``path`` and the files skipped.

    Unreadable files are skipped by the reader (each logged as a warning) and
    never retried.  A listed file that yields no row is skipped unless it is a
    valid, empty Parquet file: only those few candidates are read as bytes to
    check the Parquet magic number at both ends.  The listing itself uses the
    binary-file source without reading contents.  The names of skipped files are
    written to a run folder, so that using them doesn't open the log's files again.
    """
    with many_folders_a_task(spark):
        return _rows_and_skipped(spark, path, schema)


def _rows_and_skipped(spark: SparkSession, path: str, schema) -> tuple[DataFrame, DataFrame]:
    rows = (
        spark.read.schema(schema)
        .option("ignoreCorruptFiles", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(path)
        .withColumn("_source_file", F.col("_metadata.file_path"))
    )
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("_source_file"))
    )
    read_files = rows.select("_source_file").distinct()
    candidates = staged(listed.join(read_files, "_source_file", "left_anti"), run_folder(spark, "files-without-rows"))
    paths = [r["_source_file"] for r in candidates.collect()]
    if not paths:
        return rows, candidates
    magic = F.lit(bytearray(PARQUET_MAGIC))
    contents = spark.read.format("binaryFile").option("ignoreCorruptFiles", "true").load(paths)
    valid = (F.col("length") >= 8) & (F.substring("content", 1, 4) == magic) & (
        F.substring("content", -4, 4) == magic
    )
    empty_but_valid = contents.where(valid).select(F.col("path").alias("_source_file"))
    skipped = candidates.join(empty_but_valid, "_source_file", "left_anti")
    return rows, staged(skipped, run_folder(spark, "skipped-files"))


def warn_skipped(skipped: DataFrame) -> None:
    """Log a warning for each skipped file, reading their names partition by partition."""
    for row in skipped.toLocalIterator():
        log.warning("skipped unreadable file %s", row["_source_file"])



def product_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Price history of every product over the raw log and the feed, with the
    price of the product's previous change."""
    return history.attribute_history(
        bronze_log(spark, tables, "products"), change_records(spark, tables), "products", "ProductID", "Price", "N"
    )


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH c AS (
  SELECT ProductID AS productid, _seq AS seq, Price AS price FROM bronze_products
  UNION ALL
  SELECT coalesce(json_extract_string(new_image, '$."ProductID".S'), json_extract_string(keys, '$."ProductID".S')),
         seq, TRY_CAST(json_extract_string(new_image, '$."Price".N') AS DOUBLE)
  FROM change_records
  WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL AND ({_entity_sql()}) = 'products'
), d AS (
  SELECT productid, seq, max(price) AS price FROM c WHERE productid IS NOT NULL GROUP BY productid, seq
)
SELECT productid, seq, price, lag(price) OVER (PARTITION BY productid ORDER BY seq) AS previous_price FROM d
"""


def customer_region_history(spark: SparkSession, tables: str) -> DataFrame:
    """Region history of every customer over the raw log and the feed, with the
    region of the customer's previous change: where region drift starts."""
    return history.attribute_history(
        bronze_log(spark, tables, "customers"), change_records(spark, tables), "customers", "CustomerID", "Region"
    )


CUSTOMER_REGION_HISTORY_SQL = f"""
WITH c AS (
  SELECT CustomerID AS customerid, _seq AS seq, Region AS region FROM bronze_customers
  UNION ALL
  SELECT coalesce(json_extract_string(new_image, '$."CustomerID".S'), json_extract_string(keys, '$."CustomerID".S')),
         seq, json_extract_string(new_image, '$."Region".S')
  FROM change_records
  WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL AND ({_entity_sql()}) = 'customers'
), d AS (
  SELECT customerid, seq, max(region) AS region FROM c WHERE customerid IS NOT NULL GROUP BY customerid, seq
)
SELECT customerid, seq, region, lag(region) OVER (PARTITION BY customerid ORDER BY seq) AS previous_region FROM d
"""


def order_revenue_by_status(spark: SparkSession, tables: str) -> DataFrame:
    """Current orders and revenue per current order status (null when no change
    of the order carries one), for the cancellations and returns panel."""
    statuses = history.order_status_current(bronze_log(spark, tables, "orders"), change_records(spark, tables))
    return history.revenue_by_status(statuses, silver(spark, tables, "orders"))


ORDER_REVENUE_BY_STATUS_SQL = f"""
WITH s AS ({ORDER_STATUS_CURRENT_SQL})
SELECT s.status, count(*) AS orders, CAST(sum(CAST(o.totalamount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM silver_orders o LEFT JOIN s ON s.orderid = o.orderid
GROUP BY s.status
"""


def category_orders_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct orders and ordered items per order date and product category,
    from the latest order item lists and the latest product categories."""
    return history.category_orders_by_day(bronze_log(spark, tables, "orders"), bronze_log(spark, tables, "products"))


CATEGORY_ORDERS_BY_DAY_SQL = f"""
WITH o AS (
  SELECT * FROM (
    SELECT OrderID, OrderDate, ProductIDs, row_number() OVER (
      PARTITION BY OrderID ORDER BY _seq DESC, _event_timestamp DESC, _file DESC) AS rn
    FROM bronze_orders WHERE OrderID IS NOT NULL
  ) WHERE rn = 1
), i AS (
  SELECT DISTINCT OrderID, {_order_date_sql("OrderDate")} AS order_date,
         unnest(list_filter(ProductIDs, lambda x: x IS NOT NULL)) AS productid
  FROM o
), p AS (
  SELECT ProductID AS productid, Category AS category FROM (
    SELECT ProductID, Category, row_number() OVER (
      PARTITION BY ProductID ORDER BY _seq DESC, _event_timestamp DESC, _file DESC) AS rn
    FROM bronze_products WHERE ProductID IS NOT NULL
  ) WHERE rn = 1
)
SELECT i.order_date, p.category, count(DISTINCT i.OrderID) AS orders, count(*) AS items
FROM i LEFT JOIN p ON p.productid = i.productid
WHERE i.order_date IS NOT NULL
GROUP BY i.order_date, p.category
"""
