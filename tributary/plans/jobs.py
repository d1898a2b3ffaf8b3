"""The pipeline's batch jobs: bronze ingest, incremental silver refresh, gold
refresh, and the end-to-end run from change feed to daily mart.

Jobs take DataFrames and storage locations, so the same code runs over the
stored tables of a folder, over files a stream has landed, or over data a
test builds.  Each job writes complete, committed table versions (see
:mod:`tributary.sources.store`) and returns what it wrote.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary import schemas
from tributary.functions.dates import ts_literal
from tributary.operators import feed, gold, silver as ops
from tributary.plans.clock import newest, resolve_as_of
from tributary.sources import logs as logstore
from tributary.sources.store import VersionedTable, run_folder, staged
from tributary.sources.tables import bronze_log, change_records, daily_sales_history, silver

log = logging.getLogger(__name__)

T_ = TypeVar("T_")
ENTITY_KEYS = {"orders": "OrderID", "products": "ProductID", "customers": "CustomerID"}
PROCESSED_SCHEMA = T.StructType([T.StructField("_file", T.StringType())])


def ingest_changes(
    changes: DataFrame, logs: str, run_ts: dt.datetime, columns: Sequence[feed.LogColumn] | None = None
) -> int:
    """Bronze ingest: keep inserts and modifies with an image, decode them, stamp
    metadata and append date-partitioned snappy Parquet, one log per table.

    Without ``columns`` every attribute that the images hold is decoded, each into
    the column that earlier runs under ``logs`` gave it.
    Returns the number of records written, counted by an observation on the
    write itself rather than by a second pass.
    """
    rows = feed.to_bronze(changes, run_ts, columns or logstore.log_columns(changes, logs))
    written = Observation("bronze_ingest")
    logstore.write_logs(rows.observe(written, F.count(F.lit(1)).alias("rows")), logs)
    try:
        return int(written.get.get("rows", 0))
    except Exception:
        # A write of no rows runs no task, so no metrics are reported.
        if rows.isEmpty():
            return 0
        raise


def bronze_ingest(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Ingest the change feed into per-table raw logs and return the logs read back."""
    changes = change_records(spark, tables)
    run_ts = run_ts or newest(changes, F.col("arrived_at")) or dt.datetime(1970, 1, 1)
    logs = run_folder(spark, "bronze")
    count = ingest_changes(changes, logs, run_ts)
    log.info("bronze ingest wrote %d records to %s", count, logs)
    return read_ingested(spark, logs)


def read_ingested(spark: SparkSession, logs: str) -> DataFrame:
    """All raw-log rows under ``logs`` with every known attribute column."""
    attributes = schemas.all_attributes()
    rows = logstore.read_logs(spark, logs, attributes)
    return rows.select(
        *schemas.LOG_METADATA.names, *attributes, *schemas.PARTITION_COLUMNS
    )


@dataclass
class CurrentState:
    """The current-state tables of a silver job and its record of processed files."""

    root: str
    spark: SparkSession
    initial: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, entity: str) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.root}/silver_{entity}",
            schemas.SILVER_SCHEMAS[entity],
            sort_by=schemas.SILVER_SORT[entity],
        )

    def read(self, entity: str) -> DataFrame:
        default = self.initial.get(entity)
        return self.table(entity).read(default=default)

    def processed(self) -> VersionedTable:
        """Names of the log files that earlier runs have merged."""
        return VersionedTable(self.spark, f"{self.root}/_processed_files", PROCESSED_SCHEMA)


def together(*jobs: Callable[[], T_]) -> list[T_]:
    """Run independent Spark jobs at the same time, so that small ones don't leave cores idle.

    All are waited for; the first error is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(job) for job in jobs]]


def merge_logs(state: CurrentState, logs: dict[str, DataFrame], run_ts: dt.datetime) -> None:
    """Merge the last change per key of each entity's log rows into the current state.

    Customers go first, as orders take their name and region.  Merging the same
    rows again changes nothing, so a run that failed can be repeated.
    """
    batches = f"{state.root}/_batches/{uuid.uuid4().hex[:12]}"
    shaped = {
        "customers": lambda rows: ops.customer_batch(rows, run_ts),
        "orders": lambda rows: ops.order_batch(rows, state.read("customers"), run_ts),
        "products": lambda rows: ops.product_batch(rows, run_ts),
    }

    def merge(*entities: str) -> None:
        for entity in entities:
            if entity in logs:
                batch = staged(shaped[entity](logs[entity]), f"{batches}/{entity}")
                state.table(entity).commit(ops.upsert(state.read(entity), batch, schemas.SILVER_KEYS[entity]))

    together(lambda: merge("customers", "orders"), lambda: merge("products"))


def refresh_silver(
    state: CurrentState,
    logs: dict[str, DataFrame],
    run_ts: dt.datetime,
    since: dt.datetime | None = None,
    first_run_lookback: dt.timedelta | None = None,
) -> dict[str, dict[str, int]]:
    """Incremental silver job over raw-log DataFrames (with ``_file`` and
    ``_file_modified``): read the rows of files that no earlier run has read,
    keep the last change per key, upsert customers first, then orders enriched
    with the upserted customers, then products; record the files.

    Files are told apart by name, not by time: a slow writer may publish a file
    that is older than one already read.  ``since`` reads the files modified
    after it instead, processed or not; older files stay for a later run.
    ``first_run_lookback`` limits a first run to files modified within that span
    before ``run_ts`` and leaves older ones out for good.
    Entities without new rows are skipped, and a rerun with no new files
    changes nothing.  Returns per-entity counts: files and rows read, keys
    after keeping the last change.
    """
    processed = state.processed()
    first_run = processed.latest_path() is None
    skip_older = since is None and first_run and first_run_lookback is not None
    if skip_older:
        since = run_ts - first_run_lookback
    new = {}
    summaries = []
    for entity, rows in logs.items():
        if since is not None:
            rows = rows.where(F.col("_file_modified") > ts_literal(since))
        elif not first_run:
            rows = rows.join(processed.read(), "_file", "left_anti")
        new[entity] = rows
        summaries.append(
            rows.agg(
                F.count_distinct("_file").alias("files_read"),
                F.count(F.lit(1)).alias("rows_read"),
                F.count_distinct(ENTITY_KEYS[entity]).alias("keys_after_dedup"),
            ).select(F.lit(entity).alias("entity"), "*")
        )
    # One job computes every entity's counts.
    combined = summaries[0]
    for summary in summaries[1:]:
        combined = combined.unionByName(summary)
    counts = {
        row["entity"]: {k: int(row[k]) for k in ("files_read", "rows_read", "keys_after_dedup")} for row in combined.collect()
    }
    merge_logs(state, {entity: rows for entity, rows in new.items() if counts[entity]["rows_read"]}, run_ts)
    if first_run or any(count["files_read"] for count in counts.values()):
        files = processed.read()
        for rows in logs.values() if skip_older else new.values():
            files = files.unionByName(rows.select("_file"))
        processed.commit(files.where("_file is not null").distinct())
    log.info("silver refresh counts %s", counts)
    return counts


def silver_refresh(
    spark: SparkSession,
    tables: str,
    since: dt.datetime | None = None,
    run_ts: dt.datetime | None = None,
    state_folder: str | None = None,
) -> DataFrame:
    """Run the incremental silver job over the stored raw logs and return the
    orders table after the run.

    With ``state_folder`` the job goes on where its last run there ended;
    without, it starts from the stored current-state tables in a new folder.
    Log files that can't be read are skipped; each is named in a warning.
    """
    logs = {entity: bronze_log(spark, tables, entity, tolerate_corrupt=True) for entity in ("customers", "orders", "products")}
    run_ts = run_ts or newest(logs["orders"], F.col("_event_timestamp").try_cast("timestamp_ntz")) or dt.datetime(
        1970, 1, 1
    )
    state = CurrentState(
        state_folder or run_folder(spark, "silver"), spark, {e: silver(spark, tables, e) for e in ("customers", "orders", "products")}
    )
    refresh_silver(state, logs, run_ts, since)
    return state.read("orders")


def refresh_gold(
    spark: SparkSession,
    orders: DataFrame,
    products: DataFrame,
    history: DataFrame,
    marts_root: str,
    as_of: dt.date,
    run_ts: dt.datetime,
    refresh_days: int = gold.REFRESH_DAYS,
) -> dict[str, str]:
    """Gold refresh: the daily mart's trailing window, the product snapshot and
    the key metrics, all with one ``as_of`` and ``run_ts``.

    All three marts are written to staging folders first; only when every one
    has been computed and written are they published, each with one rename.
    Any failure raises before a mart changes, so no mart is left with a gap.
    """
    cutoff = gold.refresh_cutoff(as_of, refresh_days)
    marts = {
        "daily_sales_by_region": (
            gold.replace_window(history, gold.daily_sales(orders, run_ts, cutoff), cutoff),
            schemas.DAILY_SALES,
        ),
        "product_performance": (gold.product_snapshot(products, run_ts), schemas.PRODUCT_PERFORMANCE),
        "key_metrics": (gold.key_metrics(orders, as_of, run_ts), schemas.KEY_METRICS),
    }
    tables = {
        name: VersionedTable(spark, f"{marts_root}/{name}", schema, sort_by=("order_date",) if "order_date" in schema.names else ())
        for name, (_, schema) in marts.items()
    }
    written = together(*[lambda name=name: tables[name].stage(marts[name][0]) for name in marts])
    return {name: tables[name].publish(path) for name, path in zip(marts, written)}


def gold_refresh(
    spark: SparkSession,
    tables: str,
    as_of: dt.date | None = None,
    refresh_days: int = gold.REFRESH_DAYS,
    run_ts: dt.datetime | None = None,
    marts_folder: str | None = None,
) -> DataFrame:
    """Refresh all three marts from the stored current-state tables and return
    the daily mart after the refresh.

    With ``marts_folder`` the trailing window is replaced in the daily mart that
    the last run left there; a first run starts from the stored history.
    """
    orders = silver(spark, tables, "orders")
    run_ts = run_ts or newest(orders, F.col("event_timestamp").try_cast("timestamp_ntz")) or dt.datetime(1970, 1, 1)
    as_of = resolve_as_of(as_of, run_ts)
    root = marts_folder or run_folder(spark, "gold")
    mart = VersionedTable(spark, f"{root}/daily_sales_by_region", schemas.DAILY_SALES)
    history = mart.read(default=daily_sales_history(spark, tables))
    paths = refresh_gold(
        spark, orders, silver(spark, tables, "products"), history, root, as_of, run_ts, refresh_days
    )
    return spark.read.schema(schemas.DAILY_SALES).parquet(paths["daily_sales_by_region"])


def cdc_to_gold(
    spark: SparkSession,
    tables: str,
    as_of: dt.date | None = None,
    refresh_days: int = gold.REFRESH_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """End to end: ingest the change feed into raw logs, upsert customers and
    then orders into the current-state tables, and refresh the trailing window
    of the daily mart.  Returns the refreshed daily mart.  Deletes at the
    source never delete."""
    changes = change_records(spark, tables)
    run_ts = run_ts or newest(changes, F.col("arrived_at")) or dt.datetime(1970, 1, 1)
    as_of = resolve_as_of(as_of, run_ts)
    root = run_folder(spark, "cdc_to_gold")
    logs = f"{root}/bronze"
    ingest_changes(changes, logs, run_ts, feed.declared_columns())
    entity_logs = {
        entity: logstore.read_entity_logs(spark, logs, entity) for entity in ("customers", "orders")
    }
    state = CurrentState(
        f"{root}/silver", spark, {e: silver(spark, tables, e) for e in ("customers", "orders")}
    )
    refresh_silver(state, entity_logs, run_ts)
    mart = VersionedTable(spark, f"{root}/gold/daily_sales_by_region", schemas.DAILY_SALES)
    cutoff = gold.refresh_cutoff(as_of, refresh_days)
    fresh = gold.daily_sales(state.read("orders"), run_ts, cutoff)
    return mart.commit_and_read(gold.replace_window(daily_sales_history(spark, tables), fresh, cutoff))


def _bronze_ingest_sql() -> str:
    from tributary.plans.feed_reports import TABLE_NAME_SQL, _b, _l, _n, _s

    decoders = {"string": _s, "double": _n, "boolean": _b, "array<string>": _l}
    columns = ", ".join(decoders[t.simpleString()](name) for name, t in schemas.all_attributes().items())
    iso = "strftime(p.run_ts, '%Y-%m-%dT%H:%M:%S.%f')"
    return f"""
WITH p AS (SELECT max(arrived_at) AS run_ts FROM change_records)
SELECT seq AS _seq, event_name AS _event_name, {iso} AS _event_timestamp, {TABLE_NAME_SQL} AS _table_name,
       {columns},
       strftime(p.run_ts, '%Y') AS year, strftime(p.run_ts, '%m') AS month, strftime(p.run_ts, '%d') AS day
FROM change_records CROSS JOIN p
WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL
"""


BRONZE_INGEST_SQL = _bronze_ingest_sql()


def _silver_refresh_sql() -> str:
    from tributary.plans.silver_reports import CONFORMED_ORDERS_SQL, UPSERT_SQL, _clock_sql, _latest_sql

    return (
        f"WITH p AS ({_clock_sql('bronze_orders')}),\n"
        f"lc AS ({_latest_sql('bronze_customers', 'CustomerID')}),\n"
        "cust AS (\n"
        "  SELECT customerid, name, region FROM silver_customers s\n"
        "  WHERE NOT EXISTS (SELECT 1 FROM lc WHERE lc.CustomerID = s.customerid)\n"
        "  UNION ALL SELECT CustomerID, Name, Region FROM lc\n"
        "),\n"
        f"l AS ({_latest_sql('bronze_orders', 'OrderID')}),\n"
        f"batch AS ({CONFORMED_ORDERS_SQL.format(log='l', customers='cust')})\n"
        + UPSERT_SQL.format(target="silver_orders", key="orderid")
    )


SILVER_REFRESH_SQL = _silver_refresh_sql()


def _gold_refresh_sql() -> str:
    from tributary.plans.gold_reports import WINDOW_REFRESH_SQL

    return WINDOW_REFRESH_SQL


GOLD_REFRESH_SQL = _gold_refresh_sql()


def _cdc_to_gold_sql() -> str:
    from tributary.plans.feed_reports import ENTITY_SQL
    from tributary.plans.gold_reports import EXACT_SUM_SQL, ORDER_DATE_SQL

    def s(attr: str) -> str:
        return f"""json_extract_string(new_image, '$."{attr}".S')"""

    return f"""
WITH p AS (SELECT max(arrived_at) AS run_ts FROM change_records),
k AS (
  SELECT seq, new_image, {ENTITY_SQL} AS entity FROM change_records
  WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL
), lc AS (
  SELECT * FROM (
    SELECT {s('CustomerID')} AS customerid, {s('Name')} AS name, {s('Region')} AS region,
           row_number() OVER (PARTITION BY {s('CustomerID')} ORDER BY seq DESC) AS rn
    FROM k WHERE entity = 'customers'
  ) WHERE rn = 1 AND customerid IS NOT NULL
), cust AS (
  SELECT customerid, name, region FROM silver_customers s
  WHERE NOT EXISTS (SELECT 1 FROM lc WHERE lc.customerid = s.customerid)
  UNION ALL SELECT customerid, name, region FROM lc
), lo AS (
  SELECT * FROM (
    SELECT {s('OrderID')} AS orderid, {s('CustomerID')} AS customerid, {s('OrderDate')} AS orderdate,
           TRY_CAST(json_extract_string(new_image, '$."TotalAmount".N') AS DOUBLE) AS amount,
           row_number() OVER (PARTITION BY {s('OrderID')} ORDER BY seq DESC) AS rn
    FROM k WHERE entity = 'orders'
  ) WHERE rn = 1 AND orderid IS NOT NULL
), batch AS (
  SELECT lo.orderid, lo.customerid, lo.orderdate, coalesce(lo.amount, 0) AS totalamount,
         coalesce(c.region, '') AS customer_region
  FROM lo LEFT JOIN (SELECT * FROM cust WHERE customerid IS NOT NULL AND customerid <> '') c
    ON c.customerid = lo.customerid
), ord AS (
  SELECT orderid, customerid, orderdate, totalamount, customer_region FROM silver_orders s
  WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.orderid = s.orderid)
  UNION ALL SELECT orderid, customerid, orderdate, totalamount, customer_region FROM batch
), o AS (
  SELECT {ORDER_DATE_SQL.format(c='orderdate')} AS order_date, customer_region AS region, totalamount, customerid
  FROM ord
), fresh AS (
  SELECT order_date, region, count(*) AS order_count,
         {EXACT_SUM_SQL.format(c='totalamount')} AS total_revenue,
         {EXACT_SUM_SQL.format(c='totalamount')} / count(*) AS avg_order_value,
         count(DISTINCT customerid) AS unique_customers, any_value(p.run_ts) AS computed_at
  FROM o CROSS JOIN p
  WHERE order_date IS NOT NULL AND region IS NOT NULL AND order_date >= CAST(p.run_ts AS DATE) - 3
  GROUP BY order_date, region
)
SELECT h.* FROM daily_sales_history h CROSS JOIN p WHERE h.order_date < CAST(p.run_ts AS DATE) - 3
UNION ALL SELECT * FROM fresh
"""


CDC_TO_GOLD_SQL = _cdc_to_gold_sql()
