"""Ingestion jobs that fetch API pages and load their records into bronze."""
