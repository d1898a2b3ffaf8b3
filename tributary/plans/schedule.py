"""The whole chain as a schedule runs it: one run per day of arrivals, each
going on with the tables that the last one left.

A run ingests its day's change records into a raw log, merges that log into the
current-state tables, and refreshes the three marts from these.  Only then is
it entered in the progress record.  A run that failed on the way is repeated as
a whole: its unfinished log is not in the record, so nobody reads it, and
merging and refreshing again give the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary import schemas
from tributary.functions.dates import date_literal, ts_literal
from tributary.operators import gold
from tributary.operators.feed import LogColumn
from tributary.plans.feed_reports import ENTITY_SQL
from tributary.plans.gold_reports import EXACT_SUM_SQL, ORDER_DATE_SQL
from tributary.plans.jobs import CurrentState, ingest_changes, merge_logs, refresh_gold
from tributary.sources import logs as logstore
from tributary.sources.store import VersionedTable, run_folder
from tributary.sources.tables import change_records, daily_sales_history, silver

log = logging.getLogger(__name__)

ENTITIES = ("customers", "orders", "products")
#: One row per successful run: its day, the newest arrival it read, its raw log and the records in it.
RUNS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("read_to", T.TimestampNTZType()),
    T.StructField("log", T.StringType()),
    T.StructField("records", T.LongType()),
])


@dataclass
class Chain:
    """All tables of a scheduled chain under one folder.

    ``initial`` holds the current-state tables by entity, and ``history`` the
    daily mart, that a first run starts from.
    """

    spark: SparkSession
    root: str
    initial: dict[str, DataFrame] = field(default_factory=dict)
    history: DataFrame | None = None

    @property
    def state(self) -> CurrentState:
        return CurrentState(f"{self.root}/silver", self.spark, self.initial)

    @property
    def runs(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/_runs", RUNS)

    def mart(self, name: str = "daily_sales_by_region", schema: T.StructType = schemas.DAILY_SALES) -> DataFrame:
        return VersionedTable(self.spark, f"{self.root}/gold/{name}", schema).read(self.history if name == "daily_sales_by_region" else None)

    def raw_log(self, entity: str) -> DataFrame:
        """An entity's raw log over all successful runs."""
        parts = [logstore.read_entity_logs(self.spark, row["log"], entity) for row in self.runs.read().orderBy("read_to").collect()]
        if not parts:
            raise FileNotFoundError(f"no run has finished in {self.root}")
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole

    def run_day(
        self, changes: DataFrame, day: dt.date, read_to: dt.datetime, columns: Sequence[LogColumn], refresh_days: int = gold.REFRESH_DAYS
    ) -> None:
        """One run over ``changes``, which arrived on ``day``, the newest at ``read_to``."""
        done = self.runs.read()
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        raw = f"{self.root}/bronze/{day}-{uuid.uuid4().hex[:12]}"  # another folder for each attempt
        records = ingest_changes(changes, raw, midnight, columns)
        if records:
            merge_logs(self.state, {e: logstore.read_entity_logs(self.spark, raw, e, tolerate_corrupt=False) for e in ENTITIES}, midnight)
        orders, products = self.state.read("orders"), self.state.read("products")
        refresh_gold(self.spark, orders, products, self.mart(), f"{self.root}/gold", day, midnight, refresh_days)
        row = self.spark.range(1).select(
            date_literal(day).alias("run_date"), ts_literal(read_to).alias("read_to"), F.lit(raw).alias("log"), F.lit(records).cast("long").alias("records")
        )
        self.runs.commit(done.unionByName(row).coalesce(1))
        log.info("run of %s: %d records", day, records)

    def catch_up(self, changes: DataFrame, refresh_days: int = gold.REFRESH_DAYS) -> list[dt.date]:
        """Run once for each day with records that arrived after the newest one read so far; returns these days.

        Without such records nothing is written.
        """
        read_to = self.runs.read().agg(F.max("read_to")).first()[0]
        new = changes if read_to is None else changes.where(F.col("arrived_at") > ts_literal(read_to))
        days = new.groupBy(F.to_date("arrived_at").alias("day")).agg(F.max("arrived_at").alias("read_to")).orderBy("day").collect()
        columns = logstore.log_columns(new, f"{self.root}/bronze") if days else []
        for day, last in days:
            midnight = date_literal(day).cast("timestamp_ntz")
            self.run_day(new.where((F.col("arrived_at") >= midnight) & (F.col("arrived_at") <= ts_literal(last))), day, last, columns, refresh_days)
        return [day for day, _ in days]


def scheduled_daily_runs(spark: SparkSession, tables: str, chain_folder: str | None = None) -> DataFrame:
    """Run the chain once per day of the change feed and return the daily mart after the last run.

    With ``chain_folder`` it goes on after the last successful run there.
    """
    initial = {entity: silver(spark, tables, entity) for entity in ENTITIES}
    chain = Chain(spark, chain_folder or run_folder(spark, "chain"), initial, daily_sales_history(spark, tables))
    chain.catch_up(change_records(spark, tables))
    return chain.mart()


# A mart row stays as the last run left it whose window reached its day, so each run's
# state only matters for the days that no later run replaces.
SCHEDULED_DAILY_RUNS_SQL = f"""
WITH k AS (
  SELECT CAST(arrived_at AS DATE) AS run, seq, new_image, {ENTITY_SQL} AS entity
  FROM change_records WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL
), runs AS (
  SELECT run, lead(run) OVER (ORDER BY run) AS next_run FROM (SELECT DISTINCT CAST(arrived_at AS DATE) AS run FROM change_records)
), customers AS (
  SELECT customerid, region, DATE '0001-01-01' AS run FROM silver_customers
  UNION ALL
  SELECT id, region, run FROM (
    SELECT json_extract_string(new_image, '$.CustomerID.S') AS id, json_extract_string(new_image, '$.Region.S') AS region, run,
           row_number() OVER (PARTITION BY run, json_extract_string(new_image, '$.CustomerID.S') ORDER BY seq DESC) AS place
    FROM k WHERE entity = 'customers'
  ) WHERE place = 1
), changed AS (
  SELECT * FROM (
    SELECT json_extract_string(new_image, '$.OrderID.S') AS orderid, json_extract_string(new_image, '$.CustomerID.S') AS customerid,
           json_extract_string(new_image, '$.OrderDate.S') AS orderdate,
           coalesce(TRY_CAST(json_extract_string(new_image, '$.TotalAmount.N') AS DOUBLE), 0) AS totalamount, run,
           row_number() OVER (PARTITION BY run, json_extract_string(new_image, '$.OrderID.S') ORDER BY seq DESC) AS place
    FROM k WHERE entity = 'orders'
  ) WHERE place = 1 AND orderid IS NOT NULL
), versions AS (
  SELECT orderid, customerid, orderdate, totalamount, customer_region AS region, DATE '0001-01-01' AS run FROM silver_orders
  UNION ALL
  SELECT o.orderid, o.customerid, o.orderdate, o.totalamount, coalesce(c.region, ''), o.run
  FROM changed o ASOF LEFT JOIN (SELECT * FROM customers WHERE customerid <> '') c ON o.customerid = c.customerid AND o.run >= c.run
), spans AS (
  SELECT *, lead(run) OVER (PARTITION BY orderid ORDER BY run) AS replaced, {ORDER_DATE_SQL.format(c="orderdate")} AS order_date FROM versions
), fresh AS (
  SELECT s.order_date, s.region, count(*) AS order_count, {EXACT_SUM_SQL.format(c="totalamount")} AS total_revenue,
         {EXACT_SUM_SQL.format(c="totalamount")} / count(*) AS avg_order_value, count(DISTINCT customerid) AS unique_customers,
         CAST(r.run + 1 AS TIMESTAMP) AS computed_at
  FROM runs r JOIN spans s ON s.run <= r.run AND (s.replaced IS NULL OR s.replaced > r.run)
   AND s.order_date >= r.run - 3 AND (r.next_run IS NULL OR s.order_date < r.next_run - 3)
  WHERE s.region IS NOT NULL GROUP BY s.order_date, s.region, r.run
)
SELECT * FROM daily_sales_history WHERE order_date < coalesce((SELECT min(run) FROM runs) - 3, DATE '9999-01-01')
UNION ALL SELECT * FROM fresh
"""
