"""Crop yield pipelines: ingestion, profiling, model comparison and scoring."""
