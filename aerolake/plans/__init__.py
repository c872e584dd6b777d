"""Composite dataflows: bronze ingestion, silver, gold and the daily run."""
