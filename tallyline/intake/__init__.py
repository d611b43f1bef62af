"""Data ingestion: validate incoming batches, load them into typed tables and merge them into aggregates."""
