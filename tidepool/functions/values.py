"""Money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column


def line_total(quantity: Column, price: Column) -> Column:
    """Quantity times price, exact in cents (decimal arithmetic, no floating point)."""
    return (quantity.cast("decimal(10,0)") * price.cast("decimal(10,2)")).cast("decimal(21,2)")
