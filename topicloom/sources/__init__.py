"""Data sources and sinks: schema-validated reads, saved tables, ingestion and exports."""
