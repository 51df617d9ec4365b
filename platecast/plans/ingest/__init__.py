"""Jobs that ingest incremental data deliveries."""
