"""trafficlens: web access-log and course-order analytics on Spark.

The package turns raw access-log lines into deduplicated, enriched visit
tables, reports on them, keeps a keyed cell store of visits, and measures
course orders in batch and with Structured Streaming.  Every job is a
DataFrame plan; lookups (IP ranges, user-agent rules) arrive as tables.

Layout:
    functions/  column expressions (parsing, time, addresses, rules)
    operators/  DataFrame -> DataFrame building blocks
    sources/    table schemas, log files, JDBC and message sinks
    plans/      whole jobs: daily ETL, backfill, reports, exports
    streaming/  Structured Streaming jobs over orders and log lines
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
