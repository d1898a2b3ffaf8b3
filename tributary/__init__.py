"""tributary: change-data-capture analytics on Spark.

Change records from a key-value store flow through three layers:

* bronze: inserts and modifies are decoded from their tagged row images and
  appended to a date-partitioned Parquet log per source table;
* silver: new log rows are routed, conformed, enriched with customer data,
  reduced to the last change per key and upserted into current-state tables;
* gold: daily sales by region, a product stock snapshot and headline revenue
  figures are refreshed from the current-state tables.

Every transformation is a plain ``DataFrame -> DataFrame`` function, shared by
batch jobs (``tributary.plans``) and Structured Streaming jobs
(``tributary.streaming``).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
