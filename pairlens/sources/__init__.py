"""Table readers, response-file ingest and sinks."""
