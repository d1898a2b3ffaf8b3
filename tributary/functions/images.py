"""Decoding of tagged row images.

A row image maps each attribute name to a one-key object whose key is the
value's type tag, e.g. ``{"OrderID": {"S": "ORD-1"}, "TotalAmount": {"N": "12.5"}}``.
Only these tags are decoded; any other tag (maps, sets, binary) decodes to
null:

* ``S``    -> the text unchanged
* ``N``    -> the decimal text as a double
* ``BOOL`` -> the boolean
* ``L``    -> the list of its elements' values as text, element tags dropped
* ``NULL`` -> null

Images arrive as JSON text.  They are parsed once per row with ``from_json``
into a struct that declares only the wanted attributes, so unknown attributes
are skipped by the JSON reader and attribute names match exactly (case
matters).  Everything stays inside the JVM and whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The type tags that carry a decodable value, in the order they are documented.
DECODED_TAGS = ("S", "N", "BOOL", "L", "NULL")

# One tagged value: each decodable tag is a field; other tags leave all null.
IMAGE_STRUCT_FIELD = T.StructType(
    [
        T.StructField("S", T.StringType()),
        T.StructField("N", T.StringType()),
        T.StructField("BOOL", T.BooleanType()),
        T.StructField("L", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("NULL", T.BooleanType()),
    ]
)

# Attribute -> tag -> raw value text; used to discover attributes and tags.
TAGGED_MAP = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))


def image_schema(attributes: Mapping[str, T.DataType] | list[str]) -> T.StructType:
    """Parsing schema for an image holding the given attribute names."""
    names = list(attributes)
    return T.StructType([T.StructField(name, IMAGE_STRUCT_FIELD) for name in names])


def parse_image(image: Column | str, attributes: Mapping[str, T.DataType] | list[str]) -> Column:
    """Parse JSON image text into a struct of tagged values, one field per attribute."""
    return F.from_json(image, image_schema(attributes))


def decode_attribute(parsed: Column, name: str, data_type: T.DataType) -> Column:
    """Decode one attribute of a parsed image into ``data_type``.

    Absent attributes, ``NULL`` tags and undecoded tags give null.  Numbers
    that are not decimal text also give null instead of failing the query.
    """
    value = parsed.getField(name)
    if isinstance(data_type, T.StringType):
        return value.getField("S")
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType, T.LongType, T.IntegerType)):
        number = value.getField("N")
        return F.when(number_is_valid(number), number.try_cast(data_type))
    if isinstance(data_type, T.BooleanType):
        return value.getField("BOOL")
    if isinstance(data_type, T.ArrayType):
        return F.transform(value.getField("L"), lambda element: F.get(F.map_values(element), 0))
    raise TypeError(f"no decoding rule for {name}: {data_type.simpleString()}")


def decoded_columns(parsed: Column, attributes: Mapping[str, T.DataType]) -> list[Column]:
    """All attributes of ``attributes`` decoded and named after themselves."""
    return [decode_attribute(parsed, name, dtype).alias(name) for name, dtype in attributes.items()]


def attribute_tags(image: Column | str) -> Column:
    """Parse an image into ``map<attribute, map<tag, raw value text>>``.

    Used where the attributes are not known up front (schema discovery,
    validation); the typed decode uses :func:`parse_image`.
    """
    return F.from_json(image, TAGGED_MAP)


def decode_tagged(tags: Column, attribute: str, tag: str) -> Column:
    """The value that ``attribute`` has under ``tag`` in a map made by :func:`attribute_tags`."""
    text = tags[attribute][tag]
    if tag == "N":
        return F.when(number_is_valid(text), text.try_cast("double"))
    if tag == "BOOL":
        return text.try_cast("boolean")
    if tag == "L":
        return F.transform(F.from_json(text, "array<map<string,string>>"), lambda element: F.get(F.map_values(element), 0))
    return text


def number_is_valid(text: Column) -> Column:
    """True when an ``N`` value is decimal number text."""
    return text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
