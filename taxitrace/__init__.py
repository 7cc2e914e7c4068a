"""Taxi GPS analytics on Spark.

Parses wire messages into GPS points, keeps keyed point tables, enriches
points from code lookups, rebuilds each trip from its time-ordered points,
measures great-circle trip lengths and rolls them up per taxi, in batch and
in Structured Streaming.  Every job is a DataFrame plan: Catalyst pushes the
filters into the scans and the heavy lifting stays inside the JVM.
"""

__all__ = ["functions", "operators", "plans", "schemas", "sources", "streaming"]
