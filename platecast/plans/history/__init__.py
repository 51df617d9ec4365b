"""Jobs that enrich each inspection with point-in-time history as of its inspection date."""
