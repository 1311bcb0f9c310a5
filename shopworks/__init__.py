"""shopworks: e-commerce and weather analytics as PySpark DataFrame jobs.

Layers:

* ``sources``   -- declared raw schemas, raw readers, staging views, seeds, sinks.
* ``functions`` -- column expressions (classification, flags, dates, keys).
* ``operators`` -- reusable DataFrame operators (dedupe, pivots, skew-safe
  sequencing, upserts, change history, data-quality checks).
* ``plans``     -- the analytics models as pure DataFrame -> DataFrame transforms.
* ``streaming`` -- Structured Streaming forms of the recurring batch loads.
* ``jobs``      -- runnable jobs ``(spark, source_dir) -> DataFrame`` that read the
  raw tables, run a plan and publish its result.
"""

__version__ = "0.1.0"
