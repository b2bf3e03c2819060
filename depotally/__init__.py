"""depotally: daily deposit-snapshot analytics on Apache Spark.

The library loads dated extracts of a retail bank's deposit book, detects
changes between daily snapshots, keeps current and history dimension tables,
builds the daily deposit fact and its month-, quarter- and year-to-date
summary, reconciles targets against their sources and reports on load logs
and table-ready message streams.  Every job is a DataFrame plan; the only
actions are the sinks and the explicit checks.
"""

__version__ = "0.1.0"
