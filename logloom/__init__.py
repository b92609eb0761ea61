"""logloom: log analytics and data movement as Spark DataFrame jobs.

The package is organised by role:

* ``functions`` - column expressions (IP folding, log-time parsing, JVM-style splitting).
* ``sources``   - readers that turn raw inputs (rule files, CSV, XML, workbooks, region trees)
                  into typed DataFrames.
* ``operators`` - DataFrame-to-DataFrame building blocks (range join, funnels, keyed-table
                  changes, sketches, connected components).
* ``plans``     - end-to-end jobs over named input tables; every public job takes
                  ``(spark, base_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming jobs that reuse the batch operators inside
                  ``foreachBatch`` with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
