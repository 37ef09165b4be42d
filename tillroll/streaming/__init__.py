"""Structured Streaming versions of the reports and the upsert table they write."""
