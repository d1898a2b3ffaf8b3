"""Current-state (silver) queries: conform, enrich, last change per key, upserts,
rebuilds and audits.

Each function takes a session and the folder holding the tables.  ``run_ts``
defaults to the newest ingest time of the raw log being applied (see
:mod:`tributary.plans.clock`).  Functions that maintain a table write it as a
new committed version under the session's work folder and return the
committed table read back.  The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import schemas
from tributary.operators import audits, silver as ops
from tributary.operators.feed import decode_images, distinct_changes, entity_changes
from tributary.operators.history import state_cutoff
from tributary.plans.clock import newest, resolve_run_ts
from tributary.schemas import ORDER_ATTRIBUTES
from tributary.sources.store import VersionedTable, run_folder, staged
from tributary.sources.tables import bronze_log, change_records, silver

ISO_SQL = "strftime({c}, '%Y-%m-%dT%H:%M:%S.%f')"


def _clock_sql(table: str) -> str:
    return f"SELECT max(TRY_CAST(_event_timestamp AS TIMESTAMP)) AS run_ts FROM {table}"


def _latest_sql(table: str, key: str, where: str = "") -> str:
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY _seq DESC, _event_timestamp DESC, _file DESC) AS rn FROM {table} "
        f"WHERE {key} IS NOT NULL {where}) WHERE rn = 1"
    )


# Customers usable for lookups, and a conformed order batch, in DuckDB SQL.
CUSTOMER_LOOKUP_SQL = "SELECT customerid, name, region FROM {customers} WHERE customerid IS NOT NULL AND customerid <> ''"
CONFORMED_ORDERS_SQL = f"""
  SELECT l.OrderID AS orderid, l.CustomerID AS customerid, l.OrderDate AS orderdate,
         coalesce(l.TotalAmount, 0) AS totalamount,
         coalesce(c.name, '') AS customer_name, coalesce(c.region, '') AS customer_region,
         l._event_timestamp AS event_timestamp, {ISO_SQL.format(c="p.run_ts")} AS processing_timestamp
  FROM {{log}} l LEFT JOIN ({CUSTOMER_LOOKUP_SQL}) c ON c.customerid = l.CustomerID CROSS JOIN p
"""
UPSERT_SQL = """
SELECT t.* FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.{key} = t.{key})
UNION ALL
SELECT * FROM batch
"""


def _log_clock(spark, tables, entity, run_ts):
    log = bronze_log(spark, tables, entity)
    return log, resolve_run_ts(run_ts, log, "_event_timestamp")


def conform_orders(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every raw order row shaped as a current-state row with customer name and region."""
    log, run_ts = _log_clock(spark, tables, "orders", run_ts)
    return ops.conform_orders(log, silver(spark, tables, "customers"), run_ts)


CONFORM_ORDERS_SQL = (
    f"WITH p AS ({_clock_sql('bronze_orders')})\n"
    + CONFORMED_ORDERS_SQL.format(log="bronze_orders", customers="silver_customers")
)


def conform_products(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every raw product row shaped as a current-state row."""
    log, run_ts = _log_clock(spark, tables, "products", run_ts)
    return ops.conform_products(log, run_ts)


_CONFORMED_PRODUCTS_SQL = f"""
  SELECT ProductID AS productid, Name AS name, coalesce(Price, 0) AS price,
         coalesce(CAST(trunc(StockLevel) AS INTEGER), 0) AS stocklevel,
         _event_timestamp AS event_timestamp, {ISO_SQL.format(c="p.run_ts")} AS processing_timestamp
  FROM {{log}} CROSS JOIN p
"""

CONFORM_PRODUCTS_SQL = f"WITH p AS ({_clock_sql('bronze_products')})\n" + _CONFORMED_PRODUCTS_SQL.format(
    log="bronze_products"
)


def conform_customers(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every raw customer row shaped as a current-state row, without defaults."""
    log, run_ts = _log_clock(spark, tables, "customers", run_ts)
    return ops.conform_customers(log, run_ts)


_CONFORMED_CUSTOMERS_SQL = f"""
  SELECT CustomerID AS customerid, Name AS name, Region AS region,
         _event_timestamp AS event_timestamp, {ISO_SQL.format(c="p.run_ts")} AS processing_timestamp
  FROM {{log}} CROSS JOIN p
"""

CONFORM_CUSTOMERS_SQL = f"WITH p AS ({_clock_sql('bronze_customers')})\n" + _CONFORMED_CUSTOMERS_SQL.format(
    log="bronze_customers"
)


def enrich_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Every current order with its customer's current name and region."""
    orders = silver(spark, tables, "orders").select("orderid", "customerid")
    enriched = ops.enrich(orders, silver(spark, tables, "customers"))
    return enriched.select(
        "orderid", "customerid", F.col("customer_name").alias("name"), F.col("customer_region").alias("region")
    )


ENRICH_ORDERS_SQL = f"""
SELECT o.orderid, o.customerid, coalesce(c.name, '') AS name, coalesce(c.region, '') AS region
FROM silver_orders o LEFT JOIN ({CUSTOMER_LOOKUP_SQL.format(customers="silver_customers")}) c
  ON c.customerid = o.customerid
"""


def latest_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """The last change of every order in the raw log, with its number of changes."""
    log = bronze_log(spark, tables, "orders")
    return ops.latest_per_key(
        log,
        "OrderID",
        columns=["_seq", "_event_timestamp", "_file", "Status", "TotalAmount", "OrderDate"],
        count_as="changes",
    )


LATEST_PER_KEY_SQL = """
SELECT OrderID, _seq, _event_timestamp, _file, Status, TotalAmount, OrderDate, changes
FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY _seq DESC, _event_timestamp DESC, _file DESC) AS rn,
         count(*) OVER (PARTITION BY OrderID) AS changes
  FROM bronze_orders WHERE OrderID IS NOT NULL
) WHERE rn = 1
"""


def _commit(spark: SparkSession, label: str, schema, df: DataFrame) -> DataFrame:
    sort_by = ("orderdate",) if "orderdate" in schema.names else ()
    return VersionedTable(spark, run_folder(spark, label), schema, sort_by=sort_by).commit_and_read(df)


def upsert_orders(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge the last raw change per order into the current orders table."""
    log, run_ts = _log_clock(spark, tables, "orders", run_ts)
    batch = staged(ops.order_batch(log, silver(spark, tables, "customers"), run_ts), run_folder(spark, "orders_batch"))
    merged = ops.upsert(silver(spark, tables, "orders"), batch, "orderid")
    return _commit(spark, "silver_orders", schemas.SILVER_ORDERS, merged)


UPSERT_ORDERS_SQL = (
    f"WITH p AS ({_clock_sql('bronze_orders')}),\n"
    f"l AS ({_latest_sql('bronze_orders', 'OrderID')}),\n"
    f"batch AS ({CONFORMED_ORDERS_SQL.format(log='l', customers='silver_customers')})\n"
    + UPSERT_SQL.format(target="silver_orders", key="orderid")
)


def upsert_products(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge the last raw change per product into the current products table."""
    log, run_ts = _log_clock(spark, tables, "products", run_ts)
    batch = staged(ops.product_batch(log, run_ts), run_folder(spark, "products_batch"))
    merged = ops.upsert(silver(spark, tables, "products"), batch, "productid")
    return _commit(spark, "silver_products", schemas.SILVER_PRODUCTS, merged)


UPSERT_PRODUCTS_SQL = (
    f"WITH p AS ({_clock_sql('bronze_products')}),\n"
    f"l AS ({_latest_sql('bronze_products', 'ProductID')}),\n"
    f"batch AS ({_CONFORMED_PRODUCTS_SQL.format(log='l')})\n"
    + UPSERT_SQL.format(target="silver_products", key="productid")
)


def upsert_customers(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge the last raw change per customer into the current customers table."""
    log, run_ts = _log_clock(spark, tables, "customers", run_ts)
    batch = staged(ops.customer_batch(log, run_ts), run_folder(spark, "customers_batch"))
    merged = ops.upsert(silver(spark, tables, "customers"), batch, "customerid")
    return _commit(spark, "silver_customers", schemas.SILVER_CUSTOMERS, merged)


UPSERT_CUSTOMERS_SQL = (
    f"WITH p AS ({_clock_sql('bronze_customers')}),\n"
    f"l AS ({_latest_sql('bronze_customers', 'CustomerID')}),\n"
    f"batch AS ({_CONFORMED_CUSTOMERS_SQL.format(log='l')})\n"
    + UPSERT_SQL.format(target="silver_customers", key="customerid")
)


def silver_orders_rebuild(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the current orders table from the complete raw log alone and replace it."""
    log, run_ts = _log_clock(spark, tables, "orders", run_ts)
    batch = ops.order_batch(log, silver(spark, tables, "customers"), run_ts)
    return _commit(spark, "silver_orders", schemas.SILVER_ORDERS, batch)


SILVER_ORDERS_REBUILD_SQL = (
    f"WITH p AS ({_clock_sql('bronze_orders')}),\n"
    f"l AS ({_latest_sql('bronze_orders', 'OrderID')})\n"
    + CONFORMED_ORDERS_SQL.format(log="l", customers="silver_customers")
)


def orders_state_as_of(
    spark: SparkSession, tables: str, upto: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """The orders table as it stood at sequence point ``upto``: the stored state
    with every raw change up to and including ``upto`` applied.  ``upto``
    defaults to the middle of the raw log's sequence range."""
    log, run_ts = _log_clock(spark, tables, "orders", run_ts)
    if upto is None:
        bounds = log.agg(F.min("_seq").alias("lo"), F.max("_seq").alias("hi")).first()
        upto = (int(bounds["lo"]) + int(bounds["hi"])) // 2 if bounds["lo"] is not None else 0
    batch = ops.order_batch(state_cutoff(log, upto), silver(spark, tables, "customers"), run_ts)
    batch = staged(batch, run_folder(spark, "orders_batch"))
    return ops.upsert(silver(spark, tables, "orders"), batch, "orderid")


ORDERS_STATE_AS_OF_SQL = (
    f"WITH p AS ({_clock_sql('bronze_orders')}),\n"
    "u AS (SELECT (min(_seq) + max(_seq)) // 2 AS upto FROM bronze_orders),\n"
    f"l AS ({_latest_sql('bronze_orders', 'OrderID', 'AND _seq <= (SELECT upto FROM u)')}),\n"
    f"batch AS ({CONFORMED_ORDERS_SQL.format(log='l', customers='silver_customers')})\n"
    + UPSERT_SQL.format(target="silver_orders", key="orderid")
)


def feed_order_batch(changes: DataFrame, customers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The latest order change per order straight from the feed, conformed:
    event time is the record's arrival."""
    records = entity_changes(changes, "orders").where(F.col("event_name").isin("INSERT", "MODIFY"))
    decoded = decode_images(
        distinct_changes(records, ["arrived_at", "new_image"]),
        {k: ORDER_ATTRIBUTES[k] for k in ("OrderID", "CustomerID", "OrderDate", "TotalAmount")},
        keep=("seq", "arrived_at"),
    )
    latest = ops.latest_per_key(decoded, "OrderID", order=("seq",))
    log_like = latest.select(
        "OrderID",
        "CustomerID",
        "OrderDate",
        "TotalAmount",
        F.date_format("arrived_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("_event_timestamp"),
    )
    return ops.conform_orders(log_like, customers, run_ts)


def silver_from_feed(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Current orders built straight from the change feed on top of the stored state."""
    changes = change_records(spark, tables)
    run_ts = run_ts or newest(changes, F.col("arrived_at")) or dt.datetime(1970, 1, 1)
    batch = feed_order_batch(changes, silver(spark, tables, "customers"), run_ts)
    batch = staged(batch, run_folder(spark, "orders_batch"))
    return ops.upsert(silver(spark, tables, "orders"), batch, "orderid")


def _feed_orders_sql() -> str:
    from tributary.plans.feed_reports import ENTITY_SQL

    return f"""
  SELECT * FROM (
    SELECT json_extract_string(new_image, '$."OrderID".S') AS OrderID,
           json_extract_string(new_image, '$."CustomerID".S') AS CustomerID,
           json_extract_string(new_image, '$."OrderDate".S') AS OrderDate,
           TRY_CAST(json_extract_string(new_image, '$."TotalAmount".N') AS DOUBLE) AS TotalAmount,
           strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%f') AS _event_timestamp,
           row_number() OVER (PARTITION BY json_extract_string(new_image, '$."OrderID".S') ORDER BY seq DESC) AS rn
    FROM change_records
    WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL AND ({ENTITY_SQL}) = 'orders'
  ) WHERE rn = 1 AND OrderID IS NOT NULL
"""


SILVER_FROM_FEED_SQL = (
    "WITH p AS (SELECT max(arrived_at) AS run_ts FROM change_records),\n"
    f"l AS ({_feed_orders_sql()}),\n"
    f"batch AS ({CONFORMED_ORDERS_SQL.format(log='l', customers='silver_customers')})\n"
    + UPSERT_SQL.format(target="silver_orders", key="orderid")
)


def file_groups(log: DataFrame, k: int) -> DataFrame:
    """One row per log file with ``_group``: files ordered by their largest
    ``_seq`` and cut into ``k`` consecutive groups at approximate quantiles of
    that order.

    The per-file maximum is an aggregate combined map-side, so even a file
    holding a large share of the log is never gathered in one task; the cut
    points come from a distributed sketch.
    """
    files = log.groupBy("_file").agg(F.max("_seq").alias("_file_max"))
    if k <= 1:
        return files.withColumn("_group", F.lit(0))
    cuts = files.agg(
        F.percentile_approx("_file_max", [i / k for i in range(1, k)], 10_000).alias("q")
    ).first()["q"] or []
    group = sum((F.col("_file_max") > F.lit(int(c))).cast("int") for c in cuts)
    return files.withColumn("_group", group)


def silver_replay_in_batches(
    spark: SparkSession, tables: str, k: int = 4, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Apply the raw orders log in ``k`` consecutive file batches, committing the
    table after each, as repeated scheduled runs would.  The larger ``_seq``
    wins across batches too, so the result does not depend on ``k``.

    The log is written once, partitioned by batch, so each batch reads its own
    rows only."""
    log, run_ts = _log_clock(spark, tables, "orders", run_ts)
    customers = silver(spark, tables, "customers")
    root = run_folder(spark, "silver_orders_replay")
    batches = log.join(file_groups(log, k), "_file").select(*log.columns, "_group")
    batches.write.partitionBy("_group").parquet(f"{root}/log")
    batches = spark.read.schema(batches.schema).parquet(f"{root}/log")
    state_table = VersionedTable(spark, f"{root}/table", sort_by=("orderdate",))
    state = silver(spark, tables, "orders")
    for group in range(max(1, k)):
        batch_rows = batches.where(F.col("_group") == group).drop("_group")
        batch = ops.order_batch(batch_rows, customers, run_ts, keep_order=True)
        merged = ops.merge_latest(state, batch, "orderid", stage_dir=f"{root}/merge-{group}")
        state = state_table.commit_and_read(merged)
    return state.select(*schemas.SILVER_ORDERS.names)


SILVER_REPLAY_IN_BATCHES_SQL = UPSERT_ORDERS_SQL


def stale_region_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Current orders whose stored region differs from the customer's current region."""
    return audits.stale_regions(silver(spark, tables, "orders"), silver(spark, tables, "customers"))


STALE_REGION_AUDIT_SQL = """
SELECT o.orderid, o.customerid, o.customer_region AS stored_region, c.region AS current_region
FROM silver_orders o JOIN silver_customers c ON c.customerid = o.customerid
WHERE o.customer_region IS DISTINCT FROM c.region
"""


def orphan_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Current orders whose customer is missing, grouped by customer id."""
    return audits.orphan_orders(silver(spark, tables, "orders"), silver(spark, tables, "customers"))


ORPHAN_ORDERS_SQL = """
SELECT customerid, count(*) AS orders, CAST(sum(CAST(totalamount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM silver_orders o
WHERE customerid IS NULL OR customerid = ''
   OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customerid = o.customerid)
GROUP BY customerid
"""

ENTITY_LOG_KEYS = (("orders", "OrderID", "orderid"), ("products", "ProductID", "productid"), ("customers", "CustomerID", "customerid"))


def merge_match_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per entity, how a merge of the raw log splits into updates and inserts."""
    parts = [
        ops.merge_counts(bronze_log(spark, tables, entity), silver(spark, tables, entity), log_key, key).select(
            F.lit(entity).alias("entity"), "updated", "inserted", "unchanged"
        )
        for entity, log_key, key in ENTITY_LOG_KEYS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


MERGE_MATCH_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{entity}' AS entity,
       count(*) FILTER (WHERE b.k IS NOT NULL AND t.k IS NOT NULL) AS updated,
       count(*) FILTER (WHERE b.k IS NOT NULL AND t.k IS NULL) AS inserted,
       count(*) FILTER (WHERE b.k IS NULL AND t.k IS NOT NULL) AS unchanged
FROM (SELECT DISTINCT {log_key} AS k FROM bronze_{entity} WHERE {log_key} IS NOT NULL) b
FULL OUTER JOIN (SELECT DISTINCT {key} AS k FROM silver_{entity} WHERE {key} IS NOT NULL) t ON b.k = t.k"""
    for entity, log_key, key in ENTITY_LOG_KEYS
)


def silver_run_counts(spark: SparkSession, tables: str, since: dt.datetime | None = None) -> DataFrame:
    """Per entity: files and rows read since ``since`` and keys after keeping the
    last change per key."""
    from tributary.functions.dates import ts_literal

    parts = []
    for entity, log_key, _ in ENTITY_LOG_KEYS:
        log = bronze_log(spark, tables, entity)
        if since is not None:
            log = log.where(F.col("_file_modified") > ts_literal(since))
        parts.append(
            log.agg(
                F.count_distinct("_file").alias("files_read"),
                F.count(F.lit(1)).alias("rows_read"),
                F.count_distinct(log_key).alias("keys_after_dedup"),
                F.count_if(F.col(log_key).isNull()).alias("null_keys"),
            ).select(F.lit(entity).alias("entity"), "*")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SILVER_RUN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, count(DISTINCT _file) AS files_read, count(*) AS rows_read,
       count(DISTINCT {log_key}) AS keys_after_dedup, count(*) FILTER (WHERE {log_key} IS NULL) AS null_keys
FROM bronze_{entity}"""
    for entity, log_key, _ in ENTITY_LOG_KEYS
)
