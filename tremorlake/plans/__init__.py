"""Batch jobs that load events from the feed into the star schema. Each job is safe to rerun."""
