"""Structured Streaming jobs: the batch jobs kept current as input arrives."""
