"""The source tables and their declared schemas."""

from feedwright.sources.schemas import SCHEMAS
from feedwright.sources.tables import Sources

__all__ = ["SCHEMAS", "Sources"]
