"""Table readers, ingest jobs and sinks."""
