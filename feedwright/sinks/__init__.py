"""Output sinks: keyed tables, delimited feeds, and plain tables that are overwritten on each run."""
