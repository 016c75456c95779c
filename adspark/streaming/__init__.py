"""Structured Streaming versions of the region report, hourly report and user profiles."""
