"""Declared schemas of every table the pipeline reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B, I, L = T.StringType(), T.DoubleType(), T.BooleanType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()

# The change feed as delivered: one row per change record.
CHANGE_RECORD = T.StructType(
    [
        T.StructField("seq", L),
        T.StructField("event_id", S),
        T.StructField("event_name", S),
        T.StructField("source_arn", S),
        T.StructField("created_at", TS),
        T.StructField("arrived_at", TS),
        T.StructField("keys", S),
        T.StructField("new_image", S),
        T.StructField("old_image", S),
    ]
)

# Item attributes of each entity and their decoded types.
ORDER_ATTRIBUTES: dict[str, T.DataType] = {
    "OrderID": S,
    "CustomerID": S,
    "OrderDate": S,
    "Status": S,
    "TotalAmount": D,
    "ItemCount": D,
    "ProductIDs": T.ArrayType(S),
    "ShippingAddress": S,
    "IsGift": B,
}
PRODUCT_ATTRIBUTES: dict[str, T.DataType] = {
    "ProductID": S,
    "Name": S,
    "Category": S,
    "Price": D,
    "StockLevel": D,
    "Description": S,
    "SKU": S,
}
CUSTOMER_ATTRIBUTES: dict[str, T.DataType] = {
    "CustomerID": S,
    "Name": S,
    "Email": S,
    "Region": S,
    "JoinDate": S,
    "Phone": S,
    "Address": S,
}
ENTITY_ATTRIBUTES = {
    "orders": ORDER_ATTRIBUTES,
    "products": PRODUCT_ATTRIBUTES,
    "customers": CUSTOMER_ATTRIBUTES,
}


def all_attributes() -> dict[str, T.DataType]:
    """Union of the entity attributes, in entity order, each name once."""
    merged: dict[str, T.DataType] = {}
    for attributes in ENTITY_ATTRIBUTES.values():
        for name, dtype in attributes.items():
            merged.setdefault(name, dtype)
    return merged


# Metadata columns stamped on every raw-log row, before the attributes.
LOG_METADATA = T.StructType(
    [
        T.StructField("_seq", L),
        T.StructField("_event_name", S),
        T.StructField("_event_timestamp", S),
        T.StructField("_table_name", S),
    ]
)
PARTITION_COLUMNS = ("year", "month", "day")
LOG_PARTITIONS = T.StructType([T.StructField(name, S) for name in PARTITION_COLUMNS])
# Provenance columns of stored raw-log tables: the file holding the row.
LOG_PROVENANCE = T.StructType([T.StructField("_file", S), T.StructField("_file_modified", TS)])


def log_schema(attributes: dict[str, T.DataType], provenance: bool = False) -> T.StructType:
    """Schema of a raw log: metadata, attributes, optionally provenance, partitions."""
    fields = list(LOG_METADATA.fields)
    fields += [T.StructField(name, dtype) for name, dtype in attributes.items()]
    if provenance:
        fields += list(LOG_PROVENANCE.fields)
    fields += list(LOG_PARTITIONS.fields)
    return T.StructType(fields)


# Current-state tables, one row per key.
SILVER_ORDERS = T.StructType(
    [
        T.StructField("orderid", S),
        T.StructField("customerid", S),
        T.StructField("orderdate", S),
        T.StructField("totalamount", D),
        T.StructField("customer_name", S),
        T.StructField("customer_region", S),
        T.StructField("event_timestamp", S),
        T.StructField("processing_timestamp", S),
    ]
)
SILVER_PRODUCTS = T.StructType(
    [
        T.StructField("productid", S),
        T.StructField("name", S),
        T.StructField("price", D),
        T.StructField("stocklevel", I),
        T.StructField("event_timestamp", S),
        T.StructField("processing_timestamp", S),
    ]
)
SILVER_CUSTOMERS = T.StructType(
    [
        T.StructField("customerid", S),
        T.StructField("name", S),
        T.StructField("region", S),
        T.StructField("event_timestamp", S),
        T.StructField("processing_timestamp", S),
    ]
)
SILVER_KEYS = {"orders": "orderid", "products": "productid", "customers": "customerid"}
# Columns each current-state table is sorted by within its files: orders by
# order date text, which the trailing-window reports filter on.
SILVER_SORT = {"orders": ("orderdate",), "products": (), "customers": ()}
SILVER_SCHEMAS = {"orders": SILVER_ORDERS, "products": SILVER_PRODUCTS, "customers": SILVER_CUSTOMERS}

# Reporting marts.
DAILY_SALES = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("region", S),
        T.StructField("order_count", L),
        T.StructField("total_revenue", D),
        T.StructField("avg_order_value", D),
        T.StructField("unique_customers", L),
        T.StructField("computed_at", TS),
    ]
)
PRODUCT_PERFORMANCE = T.StructType(
    [
        T.StructField("productid", S),
        T.StructField("product_name", S),
        T.StructField("current_price", D),
        T.StructField("current_stock", I),
        T.StructField("stock_status", S),
        T.StructField("computed_at", TS),
    ]
)
KEY_METRICS = T.StructType(
    [
        T.StructField("metric_name", S),
        T.StructField("metric_value", D),
        T.StructField("computed_at", TS),
    ]
)
