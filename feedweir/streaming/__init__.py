"""Structured Streaming versions of the pipeline steps, with exactly-once writes."""
