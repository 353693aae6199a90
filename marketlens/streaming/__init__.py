"""Streaming jobs: validated order ingestion and a continuously updated monthly GMV table."""
