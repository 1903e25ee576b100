"""Data quality audits for sources and feeds: which records the loads drop, duplicate or miss, and why."""
