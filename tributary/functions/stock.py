"""Stock status band of a product."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock status bands: below 10 is Critical, below 50 is Low, anything else Good.
CRITICAL_BELOW = 10
LOW_BELOW = 50
STOCK_BANDS = ("Critical", "Low", "Good")


def stock_status(stock: Column) -> Column:
    """Band of a stock level; a null stock is ``Good``."""
    return (
        F.when(stock < CRITICAL_BELOW, F.lit("Critical"))
        .when(stock < LOW_BELOW, F.lit("Low"))
        .otherwise(F.lit("Good"))
    )
