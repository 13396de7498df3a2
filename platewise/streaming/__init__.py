"""Structured Streaming versions of the cleaning and report jobs."""
