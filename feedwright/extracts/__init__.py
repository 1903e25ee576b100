"""Individual load steps, each applied to full source tables.

Use them to debug a feed: see how a rule transforms real values, which rows a step selects, and how a
batch would change a target table.
"""
