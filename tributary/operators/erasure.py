"""Erase persons from tables, raw logs and tagged JSON images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Attributes of an image that tell who a customer is.
PERSONAL = ("CustomerID", "Name", "Email", "Phone", "Address", "JoinDate", "ShippingAddress")


def without_person(image: Column, ids: Column, personal: Sequence[str] = PERSONAL) -> Column:
    """A JSON image without its personal attributes and without any other attribute that holds one of ``ids``.

    What is left keeps its text.  A null image stays null.
    """
    entries = F.map_entries(F.from_json(image, "map<string,string>"))
    kept = F.filter(entries, lambda e: ~e["key"].isin(*personal) & ~F.arrays_overlap(texts_in(e["value"]), ids))
    name = lambda e: F.substring(F.to_json(F.array(e["key"])), 2, 1 << 30)  # '"key"]'
    parts = F.transform(kept, lambda e: F.concat(F.regexp_replace(name(e), r"\]$", ""), F.lit(":"), F.coalesce(e["value"], F.lit("null"))))
    return F.when(image.isNotNull(), F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}")))


def texts_in(image: Column) -> Column:
    """Every quoted text of a JSON value, names included, without escaped characters.  What stands between the texts comes along."""
    return F.coalesce(F.split(F.regexp_replace(image, r"\\.", ""), '"'), F.array().cast("array<string>"))


def holding(table: DataFrame, ids: Column) -> DataFrame:
    """Rows of ``table`` in which a text column is, or a JSON column contains, one of ``ids``."""
    found = F.lit(False)
    for name, kind in table.dtypes:
        if kind == "string":
            column = F.col(f"`{name}`")
            found = found | F.coalesce(F.array_contains(ids, column), F.lit(False)) | F.when(column.startswith("{"), F.arrays_overlap(texts_in(column), ids)).otherwise(False)
    return table.where(found)
