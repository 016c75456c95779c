"""End-to-end jobs. Each job takes a session and a data folder holding the
log and side tables as ``<name>.parquet``, and returns its result DataFrame.
Jobs that store or export data also write to the output root (see
``adspark.session``). Beside each job sits, where one can state the result,
a DuckDB SQL constant computing the same rows over the same tables."""
