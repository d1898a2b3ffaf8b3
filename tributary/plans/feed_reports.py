"""Reports over the raw change feed (``change_records``).

Each function takes a session and the folder holding the tables, and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary import schemas
from tributary.operators import feed as ops
from tributary.operators import fulfilment
from tributary.operators.audits import removed_still_present as removed_present
from tributary.sources.store import VersionedTable, run_folder, staged
from tributary.sources.tables import change_records, read_table, silver

# Table name and entity of a change record in DuckDB SQL.
TABLE_NAME_SQL = "CASE WHEN contains(source_arn, '/') THEN split_part(source_arn, '/', 2) END"
ENTITY_SQL = (
    "CASE WHEN contains(lower({t}), 'orders') THEN 'orders' "
    "WHEN contains(lower({t}), 'products') THEN 'products' "
    "WHEN contains(lower({t}), 'customers') THEN 'customers' END"
).format(t=TABLE_NAME_SQL)


def filter_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Inserts and modifies with a new image, the records the raw layer stores."""
    return ops.filter_changes(change_records(spark, tables)).select(
        "seq", "event_id", "event_name", "source_arn", "new_image"
    )


FILTER_CHANGES_SQL = """
SELECT seq, event_id, event_name, source_arn, new_image
FROM change_records
WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL
"""


def extract_table_name(spark: SparkSession, tables: str) -> DataFrame:
    """Source table name and routed entity of every distinct change."""
    changes = ops.distinct_changes(change_records(spark, tables), ["source_arn"])
    return ops.with_routing(changes).select("seq", "table_name", "entity")


EXTRACT_TABLE_NAME_SQL = f"""
SELECT DISTINCT seq, {TABLE_NAME_SQL} AS table_name, {ENTITY_SQL} AS entity
FROM change_records
"""


def decode_order_images(spark: SparkSession, tables: str) -> DataFrame:
    """Typed order columns decoded from the new images of order changes."""
    return ops.decode_entity_images(change_records(spark, tables), "orders")


def decode_product_images(spark: SparkSession, tables: str) -> DataFrame:
    """Typed product columns decoded from the new images of product changes."""
    return ops.decode_entity_images(change_records(spark, tables), "products")


def decode_customer_images(spark: SparkSession, tables: str) -> DataFrame:
    """Typed customer columns decoded from the new images of customer changes."""
    return ops.decode_entity_images(change_records(spark, tables), "customers")


def _s(attr: str, image: str = "new_image") -> str:
    return f"""json_extract_string({image}, '$."{attr}".S') AS {attr}"""


def _n(attr: str, image: str = "new_image") -> str:
    return f"""TRY_CAST(json_extract_string({image}, '$."{attr}".N') AS DOUBLE) AS {attr}"""


def _b(attr: str, image: str = "new_image") -> str:
    return f"""TRY_CAST(json_extract({image}, '$."{attr}".BOOL') AS BOOLEAN) AS {attr}"""


def _l(attr: str, image: str = "new_image") -> str:
    return (
        f"""list_transform(CAST(json_extract({image}, '$."{attr}".L') AS JSON[]), """
        "lambda e: CASE WHEN json_type(e) = 'OBJECT' "
        "THEN json_extract_string(e, '$.\"' || json_keys(e)[1] || '\"') END)"
        f" AS {attr}"
    )


_DECODE_FROM = """
FROM (SELECT DISTINCT ON (seq) seq, new_image FROM change_records
      WHERE new_image IS NOT NULL AND ({entity}) = '{name}')
"""

DECODE_ORDER_IMAGES_SQL = (
    "SELECT seq, "
    + ", ".join(
        [
            _s("OrderID"),
            _s("CustomerID"),
            _s("OrderDate"),
            _s("Status"),
            _n("TotalAmount"),
            _n("ItemCount"),
            _l("ProductIDs"),
            _s("ShippingAddress"),
            _b("IsGift"),
        ]
    )
    + _DECODE_FROM.format(entity=ENTITY_SQL, name="orders")
)

DECODE_PRODUCT_IMAGES_SQL = (
    "SELECT seq, "
    + ", ".join(
        [_s("ProductID"), _s("Name"), _s("Category"), _n("Price"), _n("StockLevel"), _s("Description"), _s("SKU")]
    )
    + _DECODE_FROM.format(entity=ENTITY_SQL, name="products")
)

DECODE_CUSTOMER_IMAGES_SQL = (
    "SELECT seq, "
    + ", ".join(
        [_s("CustomerID"), _s("Name"), _s("Email"), _s("Region"), _s("JoinDate"), _s("Phone"), _s("Address")]
    )
    + _DECODE_FROM.format(entity=ENTITY_SQL, name="customers")
)


def attribute_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Attributes and type tags per source table, counted over delivered rows."""
    return ops.attribute_inventory(change_records(spark, tables))


ATTRIBUTE_INVENTORY_SQL = f"""
WITH a AS (
  SELECT {TABLE_NAME_SQL} AS table_name, unnest(json_keys(new_image)) AS attribute, new_image
  FROM change_records WHERE new_image IS NOT NULL
), t AS (
  SELECT table_name, attribute,
         unnest(json_keys(json_extract(new_image, '$."' || attribute || '"'))) AS tag
  FROM a
)
SELECT table_name, attribute, tag, count(*) AS records,
       tag IN ('S', 'N', 'BOOL', 'L', 'NULL') AS decoded
FROM t GROUP BY table_name, attribute, tag
"""


def change_record_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct change with its number of deliveries."""
    deduped = ops.dedup_changes(change_records(spark, tables))
    return deduped.select(*ops.CHANGE_COLUMNS, "copies")


CHANGE_RECORD_DEDUP_SQL = """
SELECT seq, any_value(event_id) AS event_id, any_value(event_name) AS event_name,
       any_value(source_arn) AS source_arn, any_value(created_at) AS created_at,
       any_value(arrived_at) AS arrived_at, any_value(keys) AS keys,
       any_value(new_image) AS new_image, any_value(old_image) AS old_image,
       count(*) AS copies
FROM change_records GROUP BY seq
"""


def busiest_keys(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The most frequently changed item keys per entity, exposing hot keys."""
    return ops.busiest_keys(change_records(spark, tables), top)


BUSIEST_KEYS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) seq, source_arn, keys FROM change_records),
c AS (
  SELECT {ENTITY_SQL} AS entity, keys AS item_key, count(*) AS records
  FROM d GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY entity ORDER BY records DESC, item_key ASC) AS rank
  FROM c WHERE entity IS NOT NULL
)
SELECT entity, CAST(rank AS INTEGER) AS rank, item_key, records FROM r WHERE rank <= 10
"""


def feed_lag_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Delivery delay per table and arrival day."""
    return ops.feed_lag_by_day(change_records(spark, tables))


FEED_LAG_BY_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM change_records),
l AS (
  SELECT {TABLE_NAME_SQL} AS table_name, CAST(arrived_at AS DATE) AS arrival_date,
         epoch_us(arrived_at) - epoch_us(created_at) AS lag_us
  FROM d
)
SELECT table_name, arrival_date, count(*) AS records,
       CAST(sum(lag_us) AS DOUBLE) / count(*) / 1e6 AS mean_lag_s,
       CAST(max(lag_us) AS DOUBLE) / 1e6 AS max_lag_s,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late
FROM l GROUP BY table_name, arrival_date
"""


def feed_volume_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries and distinct changes per table, event type and arrival hour."""
    return ops.feed_volume_by_hour(change_records(spark, tables))


FEED_VOLUME_BY_HOUR_SQL = f"""
SELECT {TABLE_NAME_SQL} AS table_name, event_name, date_trunc('hour', arrived_at) AS hour,
       count(*) AS records, count(DISTINCT seq) AS distinct_records
FROM change_records GROUP BY ALL
"""


def late_feed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Change records delivered more than an hour late, per table and arrival
    hour, with the number of distinct items they touch."""
    return ops.late_records_by_hour(change_records(spark, tables))


LATE_FEED_RECORDS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM change_records),
l AS (
  SELECT {TABLE_NAME_SQL} AS table_name, date_trunc('hour', arrived_at) AS hour, keys,
         epoch_us(arrived_at) - epoch_us(created_at) AS lag_us
  FROM d
)
SELECT table_name, hour, count(*) AS late_records, count(DISTINCT keys) AS items,
       CAST(max(lag_us) AS DOUBLE) / 1e6 AS max_lag_s
FROM l WHERE lag_us > 3600000000 GROUP BY table_name, hour
"""


def approx_feed_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 99th percentile delivery delay per table."""
    return ops.lag_quantiles(change_records(spark, tables), (0.5, 0.99))


def feed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Validate change records before ingest: records failing a check are
    written to a quarantine table (one row per distinct change and failed
    check), the others to the table of records passed on to ingest.  Returns
    the quarantine table."""
    reasons, good = ops.split_quarantine(change_records(spark, tables))
    root = run_folder(spark, "feed_validation")
    VersionedTable(spark, f"{root}/passed").commit(good)
    return VersionedTable(spark, f"{root}/quarantine").commit_and_read(reasons)


FEED_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM change_records),
a AS (
  SELECT seq, unnest(json_keys(new_image)) AS attr, new_image FROM d WHERE new_image IS NOT NULL
), t AS (
  SELECT seq, json_keys(json_extract(new_image, '$."' || attr || '"'))[1] AS tag,
         json_extract_string(new_image, '$."' || attr || '".N') AS nval
  FROM a
), r AS (
  SELECT seq, 'no_image' AS reason FROM d
  WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NULL
  UNION ALL
  SELECT seq, 'unknown_table' FROM d WHERE ({ENTITY_SQL}) IS NULL
  UNION ALL
  SELECT DISTINCT seq, 'undecoded_attribute' FROM t
  WHERE tag NOT IN ('S', 'N', 'BOOL', 'L', 'NULL')
  UNION ALL
  SELECT DISTINCT seq, 'bad_number' FROM t
  WHERE tag = 'N'
    AND NOT coalesce(regexp_full_match(nval, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*'), false)
)
SELECT r.seq, r.reason, {TABLE_NAME_SQL} AS table_name FROM r JOIN d USING (seq)
"""


def route_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Records and table names routed to each entity."""
    return ops.route_summary(change_records(spark, tables))


ROUTE_ENTITIES_SQL = f"""
WITH e(entity) AS (VALUES ('orders'), ('products'), ('customers')),
r AS (SELECT {ENTITY_SQL} AS entity, {TABLE_NAME_SQL} AS table_name FROM change_records),
c AS (
  SELECT entity, count(*) AS records, list_sort(list_distinct(list(table_name))) AS tables
  FROM r WHERE entity IS NOT NULL GROUP BY entity
)
SELECT e.entity, coalesce(c.records, 0) AS records, coalesce(c.tables, []::VARCHAR[]) AS tables
FROM e LEFT JOIN c USING (entity)
"""


def bronze_run_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-table counts an ingest run reports: received, kept, removed, without image."""
    return ops.bronze_run_counts(change_records(spark, tables))


BRONZE_RUN_COUNTS_SQL = f"""
SELECT {TABLE_NAME_SQL} AS table_name,
       count(*) AS received,
       count(*) FILTER (WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL) AS kept,
       count(*) FILTER (WHERE event_name = 'REMOVE') AS removed,
       count(*) FILTER (WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NULL) AS no_image,
       count(DISTINCT seq) FILTER (WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL)
         AS distinct_seq_kept
FROM change_records GROUP BY 1
"""


def order_status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Order status changes counted from modify records' old and new images."""
    return ops.status_transitions(change_records(spark, tables))


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (seq) * FROM change_records
  WHERE event_name = 'MODIFY' AND old_image IS NOT NULL AND new_image IS NOT NULL
    AND ({ENTITY_SQL}) = 'orders'
), p AS (
  SELECT json_extract_string(old_image, '$."Status".S') AS from_status,
         json_extract_string(new_image, '$."Status".S') AS to_status
  FROM d
)
SELECT from_status, to_status, count(*) AS transitions
FROM p WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
"""


def price_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Product price changes with old price, new price and relative change."""
    return ops.price_changes(change_records(spark, tables))


PRICE_CHANGE_LOG_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (seq) * FROM change_records
  WHERE event_name = 'MODIFY' AND old_image IS NOT NULL AND new_image IS NOT NULL
    AND ({ENTITY_SQL}) = 'products'
), p AS (
  SELECT json_extract_string(keys, '$."ProductID".S') AS productid, seq,
         TRY_CAST(json_extract_string(old_image, '$."Price".N') AS DOUBLE) AS old_price,
         TRY_CAST(json_extract_string(new_image, '$."Price".N') AS DOUBLE) AS new_price
  FROM d
)
SELECT productid, seq, old_price, new_price,
       CASE WHEN old_price <> 0 THEN new_price / old_price - 1 END AS change
FROM p WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND old_price <> new_price
"""


def removed_still_present(spark: SparkSession, tables: str) -> DataFrame:
    """Orders deleted at the source that the current orders table still holds."""
    return removed_present(change_records(spark, tables), silver(spark, tables, "orders"))


REMOVED_STILL_PRESENT_SQL = f"""
WITH r AS (
  SELECT json_extract_string(keys, '$."OrderID".S') AS orderid, max(seq) AS removed_seq
  FROM change_records
  WHERE event_name = 'REMOVE' AND ({ENTITY_SQL}) = 'orders'
  GROUP BY 1
)
SELECT r.orderid, r.removed_seq, s.totalamount
FROM r JOIN silver_orders s ON s.orderid = r.orderid
"""


def order_fulfilment_times(spark: SparkSession, tables: str) -> DataFrame:
    """Hours from an order's insert to its first delivered status, per day of
    delivery and over both shops.  The times of single orders are written too."""
    outlet = read_table(spark, tables, "outlet_change_records", schemas.CHANGE_RECORD)
    times = fulfilment.fulfilment_times(change_records(spark, tables).unionByName(outlet))
    return fulfilment.daily_percentiles(staged(times, run_folder(spark, "fulfilment-times")))


ORDER_FULFILMENT_TIMES_SQL = """
WITH r AS (
  SELECT json_extract_string(keys, '$."OrderID".S') AS orderid, event_name, created_at,
         json_extract_string(new_image, '$."Status".S') AS status
  FROM (SELECT source_arn, keys, event_name, created_at, new_image FROM change_records
        UNION ALL SELECT source_arn, keys, event_name, created_at, new_image FROM outlet_change_records)
  WHERE lower(split_part(source_arn, '/', 2)) LIKE '%orders%'
), o AS (
  SELECT min(created_at) FILTER (WHERE event_name = 'INSERT') AS inserted,
         min(created_at) FILTER (WHERE status = 'delivered') AS delivered
  FROM r WHERE orderid IS NOT NULL GROUP BY orderid
), t AS (
  SELECT CAST(delivered AS DATE) AS delivered_date, (epoch_us(delivered) - epoch_us(inserted)) / 3600000000.0 AS hours
  FROM o WHERE delivered > inserted
), c AS (
  SELECT *, count(*) OVER (PARTITION BY delivered_date ORDER BY hours) AS upto, count(*) OVER (PARTITION BY delivered_date) AS n FROM t
)
SELECT delivered_date, count(*) AS orders, min(hours) FILTER (WHERE 100 * upto >= 50 * n) AS p50_hours,
       min(hours) FILTER (WHERE 100 * upto >= 95 * n) AS p95_hours, max(hours) AS max_hours
FROM c GROUP BY delivered_date
"""
