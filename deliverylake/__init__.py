"""Food-delivery analytics on Apache Spark.

The package loads raw order, menu, driver, restaurant-report, weather and
KPI-feed records into typed silver tables, builds a star schema and daily
KPI marts from them, computes the dashboard panels and insights, keeps
live figures current with Structured Streaming, and trains a
delivery-time (ETA) model with MLlib.

Layout:

* ``functions``  -- column expressions (time buckets, SLA flags, rounding).
* ``sources``    -- raw readers, silver ingest jobs and table sinks.
* ``operators``  -- DataFrame-to-DataFrame building blocks (keys, star
  schema, marts, panels, insights, ETA model).
* ``plans``      -- whole jobs and the query functions ``f(spark, root)``
  that read the raw tables under ``root``.
* ``streaming``  -- Structured Streaming jobs and their query functions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
