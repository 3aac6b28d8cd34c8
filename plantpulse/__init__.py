"""plantpulse: Spark jobs over production-machine telemetry logs.

Machines report one comma-separated reading per line. The package turns raw
topic messages, spool-folder log files and typed archives into readings, keeps
per-device totals (items produced, anomalies, temperature, line count), derives
report tables from them, and runs the same logic as Structured Streaming jobs.

Layout:
    functions/  column expressions (decoding, field access, number and time parsing)
    sources/    readers for topic messages, spool files, archives, counters
    sinks/      writers for snapshots, quarantine folders, log files, counters
    operators/  DataFrame -> DataFrame building blocks
    plans/      named batch jobs that read a folder of tables
    streaming/  continuous versions of the metrics jobs
"""

__all__ = ["session", "schema"]
