"""Measurement events and their checkpointed incremental ingestion."""
