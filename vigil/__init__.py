"""vigil: monitoring analytics on Spark.

Turns a monitoring server's inventory, alert events and metric history into
a topology graph held as keyed Spark tables, keeps that graph current with
idempotent batch and Structured Streaming upserts, and reports on CPU, memory
and disk health.

Layout:

* ``vigil.sources``   typed reads of the monitoring source tables.
* ``vigil.functions`` column expressions shared by the operators
  (metric classification, exact decimal rounding, load bands, time windows).
* ``vigil.operators`` DataFrame-in, DataFrame-out operators: extracts,
  classified samples, reports, alert rules, audits and graph node/edge builders.
* ``vigil.plans``     stored graph tables and the jobs that compose operators
  over a source directory.
* ``vigil.streaming`` Structured Streaming versions of the continuous jobs.
"""

DEFAULT_AS_OF = 1796083200
