"""Batch jobs that write tables: ingestion, audits, graph exports and merges."""
