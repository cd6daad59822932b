"""Read-only quality audits of the data and its ingestion pipeline."""
