"""adspark: batch and streaming analytics for mobile advertising logs on Spark.

The package turns raw ad logs into typed tables, reports funnel and spend
measures, tags events into audience profiles, resolves device identities
through a graph of shared IDs, and attaches business areas by geocell.

Layout:
    functions/  Column expressions (parsing, device IDs, KPI rules, geohash).
    sources/    Readers for the log and side tables, sinks and snapshot stores.
    operators/  DataFrame-to-DataFrame building blocks.
    plans/      End-to-end jobs that read a data folder and return a result.
    streaming/  Structured Streaming versions of the reports and profiles.
"""

__version__ = "0.1.0"
