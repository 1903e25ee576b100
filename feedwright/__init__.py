"""Incremental loads, outbound feeds and customer analytics for a pet retailer's CRM, on PySpark."""

__version__ = "0.1.0"
