"""Column expressions used by the operators: image decoding, table naming,
date parsing, exact money sums and the stock status band."""

from tributary.functions.dates import iso_text, order_date, parse_iso, partition_parts
from tributary.functions.images import (
    DECODED_TAGS,
    IMAGE_STRUCT_FIELD,
    attribute_tags,
    decode_attribute,
    image_schema,
    parse_image,
)
from tributary.functions.naming import ENTITIES, entity_of, table_name
from tributary.functions.stock import stock_status

__all__ = [
    "DECODED_TAGS",
    "ENTITIES",
    "IMAGE_STRUCT_FIELD",
    "attribute_tags",
    "decode_attribute",
    "entity_of",
    "image_schema",
    "iso_text",
    "order_date",
    "parse_image",
    "parse_iso",
    "partition_parts",
    "stock_status",
    "table_name",
]
