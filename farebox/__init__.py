"""farebox: trip analytics on Spark.

Monthly ride files are loaded idempotently into schema-evolving raw tables,
staged into one trip model for both fleets, deduplicated into a
month-partitioned fact table and rolled up into revenue, demand, driver and
customer marts, with data-quality checks alongside.  Every step is a
DataFrame transformation that Catalyst plans; nothing runs row by row in
Python.

Layout:

* ``functions``  -- Column builders (fare sums, code decoders, time slots, keys)
* ``sources``    -- table readers, landing layout, schema evolution, raw tables
* ``operators``  -- staging, dimensions, fact, marts, checks, reports, analytics
* ``streaming``  -- Structured Streaming jobs over arriving files
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
