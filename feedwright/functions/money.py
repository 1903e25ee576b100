"""Exact monetary sums and price formatting. Amounts stay decimal throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_number, lit

MONEY = "decimal(22,2)"


def to_money(amount: Column | str) -> Column:
    """Cast the amount to the decimal type used for all reported totals, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, treating nulls and empty groups as 0."""
    return to_money(F.sum(amount))


def format_price(price: Column | str) -> Column:
    """Format a price like '-1,234.50', using half-even rounding. Nulls are preserved."""
    return format_number(price, 2)
