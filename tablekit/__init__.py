"""tablekit: exploratory analysis of large tables as plain functions over Spark DataFrames.

Every operator takes and returns a ``pyspark.sql.DataFrame`` (or ``Column``), so Spark's
optimizer plans the work and the cluster runs it.  Sub-packages:

* ``sources``   - readers and writers, and the decoders for device messages, billing CSV
                  export lines and decoded workbook cells.
* ``functions`` - column-level helpers (text, numbers, timestamps).
* ``operators`` - generic table operators: cleaning, joins (as-of), aggregates, exact
                  quantiles, reshaping, ordered windows that survive hot keys, chart data
                  and user-defined functions.
* ``plans``     - the energy-meter analyses built from the operators, one function per job.
* ``streaming`` - Structured Streaming versions of the message ingest and hourly report.
"""

__version__ = "0.1.0"
