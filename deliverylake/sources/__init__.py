"""Raw readers, silver ingest jobs, file readers and table sinks."""
