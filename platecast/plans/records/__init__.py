"""Jobs that consolidate restaurant records and their evidence (reviews and tips)."""
