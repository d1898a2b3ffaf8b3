"""Source table names and entity routing.

A stream identifier looks like ``arn:...:table/<table name>/stream/<label>``;
the table name is its second ``/`` segment.  A table belongs to the first
entity, tested in the order below, whose name it contains case-insensitively;
tables matching none (returns, carts, ...) are not routed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities in routing order: the first one contained in the table name wins.
ENTITIES = ("orders", "products", "customers")

# Key attribute of each entity's item images.
ENTITY_KEYS = {"orders": "OrderID", "products": "ProductID", "customers": "CustomerID"}


def table_name(source_arn: Column | str) -> Column:
    """Second ``/`` segment of a stream identifier, case kept; null without ``/``."""
    arn = F.col(source_arn) if isinstance(source_arn, str) else source_arn
    return F.when(arn.contains("/"), F.split_part(arn, F.lit("/"), F.lit(2)))


def entity_of(name: Column) -> Column:
    """Entity of a table name by the ordered, case-insensitive substring rule."""
    lowered = F.lower(name)
    routed = F.when(lowered.contains(ENTITIES[0]), F.lit(ENTITIES[0]))
    for entity in ENTITIES[1:]:
        routed = routed.when(lowered.contains(entity), F.lit(entity))
    return routed
