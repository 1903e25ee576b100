"""Helpers for aliasing computed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**exprs: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for use in ``agg`` and ``select``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]
