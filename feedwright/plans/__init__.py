"""Lazy DataFrame definitions for the four feeds. ``feedwright.loads`` writes and delivers them."""
