"""tillroll: customer analytics for retail invoice lines on Apache Spark.

The package turns a table of invoice lines into monthly business metrics,
recency / frequency / monetary (RFM) segments, lifetime-value tiers,
purchase-cadence features and next-purchase classes, and keeps the invoice
table itself loaded from daily CSV export files.

Layout:

* ``sources``   -- table schemas, readers, the CSV export parser and table sinks.
* ``functions`` -- column expressions shared by every analysis.
* ``operators`` -- reusable DataFrame operators (k-means tiers, quantiles,
  correlations, splits, classification metrics, upserts).
* ``plans``     -- the analyses themselves, as DataFrame -> DataFrame functions.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one entry point per analysis taking ``(spark, tables_dir)``;
  ``python -m tillroll`` lists and runs them from the command line.
"""

__version__ = "0.1.0"
