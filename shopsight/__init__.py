"""shopsight: funnel, retention and cohort analytics for e-commerce clickstreams on Spark.

The library turns a nested daily event log (one row per tracked event, with an open
key/value parameter list) into a session table and the analyses built on it: purchase
funnels, next-action counts, daily and weekly retention, cohort revenue, high-intent
segments and the tables behind a KPI dashboard.  Every operator is a lazy
``DataFrame -> DataFrame`` function made of Spark built-ins, so Catalyst prunes the
nested columns, pushes filters into the Parquet scan and plans the shuffles.

Layout:

* ``shopsight.functions`` -- schemas, stage lists and shared column expressions.
* ``shopsight.sources``   -- readers and writers: event shards, user snapshots,
  the channel lookup, CSV export, versioned snapshots.
* ``shopsight.operators`` -- the session table and the analyses over it.
* ``shopsight.plans``     -- runnable jobs ``job(spark, data_dir)`` that read the
  tables under ``data_dir``, run an analysis and write its result.
* ``shopsight.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
