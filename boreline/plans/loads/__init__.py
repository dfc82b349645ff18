"""Data ingestion and incremental updates."""
