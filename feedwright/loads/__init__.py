"""Load jobs that update the four target tables and deliver their feeds."""
