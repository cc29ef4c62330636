"""playmart: a PySpark library that turns a music app's raw event log and
song catalog into an analytical star schema, checks the load and reports on
listening.

Layout:

* ``functions``  column expressions (text cleaning, time parts, JSON values)
* ``sources``    readers for the raw feeds (parquet tables, JSON files)
* ``operators``  DataFrame -> DataFrame steps (staging, star schema, checks,
  reports, sketches, graph and model jobs)
* ``plans``      catalog tables and the load jobs that write them
* ``streaming``  Structured Streaming versions of the load and reports
* ``jobs``       ready-made jobs that read a folder of input tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
