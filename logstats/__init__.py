"""Access-log analytics on Spark.

Turns raw web server lines into a clean, day-partitioned fact table, looks up
each visitor's region with an IP-range join, ranks content per day, per city
and by traffic, and publishes the rankings to a SQL database so that a rerun
replaces a day instead of duplicating it.  Around that pipeline it offers the
usual table work (text, delimited, CSV, JSON, Parquet, catalog and JDBC
sources; projections, filters, joins, aggregations, sorts and SQL) written with
built-in DataFrame expressions that Catalyst can optimize.

Subpackages:

* ``functions`` - column expressions (log-line parsing, IPv4 numbers).
* ``sources``   - readers and writers for files, catalog tables and JDBC.
* ``operators`` - DataFrame-to-DataFrame building blocks (region lookup,
  top-k per group, sessions, graph ranks, ...).
* ``plans``     - the named jobs and queries, each a function of
  ``(spark, data_dir)`` over the input tables.
* ``streaming`` - Structured Streaming versions of the ingest and counters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
