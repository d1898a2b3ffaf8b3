"""Reading the pipeline's tables from a folder.

A table ``name`` lives at ``<folder>/<name>.parquet``, which may be a single
Parquet file or a folder of Parquet files.  Declared schemas are used where
the layout is fixed, so no file footers need to be inferred and column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tributary import schemas
from tributary.sources.store import is_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table's files as a stream, all available ones at once unless limited.

    A table that is a folder is streamed as such.  Spark streams no single file,
    so a table that is one file is picked by name from the folder around it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def change_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_records", schemas.CHANGE_RECORD)


def bronze_log(spark: SparkSession, folder: str, entity: str, tolerate_corrupt: bool = False) -> DataFrame:
    """A stored raw log with its provenance (``_file``, ``_file_modified``) columns.

    ``tolerate_corrupt`` skips files that can't be read, each with a warning in
    the executor log.
    """
    schema = schemas.log_schema(schemas.ENTITY_ATTRIBUTES[entity], provenance=True)
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", str(tolerate_corrupt).lower())
    return reader.parquet(table_path(folder, f"bronze_{entity}"))


def silver(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    return read_table(spark, folder, f"silver_{entity}", schemas.SILVER_SCHEMAS[entity])


def daily_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_sales_history", schemas.DAILY_SALES)


TABLE_SCHEMAS = {
    "change_records": schemas.CHANGE_RECORD,
    "silver_orders": schemas.SILVER_ORDERS,
    "silver_products": schemas.SILVER_PRODUCTS,
    "silver_customers": schemas.SILVER_CUSTOMERS,
    "daily_sales_history": schemas.DAILY_SALES,
}


def register_views(spark: SparkSession, folder: str, names: list[str] | None = None) -> list[str]:
    """Register the folder's tables as temporary views named after them, for
    ad hoc SQL (dashboards, exploration).  Returns the registered names."""
    names = names or [*TABLE_SCHEMAS, "bronze_orders", "bronze_products", "bronze_customers"]
    for name in names:
        if name.startswith("bronze_"):
            df = bronze_log(spark, folder, name[len("bronze_") :])
        else:
            df = read_table(spark, folder, name, TABLE_SCHEMAS.get(name))
        df.createOrReplaceTempView(name)
    return names
