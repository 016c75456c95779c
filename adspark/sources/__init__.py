"""Readers for the log and its side tables, sinks, and snapshot stores."""
