"""Sources and sinks: declared raw schemas, table readers, ingestion, sampling."""
