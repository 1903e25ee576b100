"""Master data management: version histories, golden records and entity resolution."""
