"""Jobs that produce the source tables for charts, maps and statistical summaries."""
