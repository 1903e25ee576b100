"""Customer-level records, scores and audiences for campaigns."""
