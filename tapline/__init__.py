"""tapline: a Spark-native daily load for transit fare taps.

Two tap feeds (on-board bus validators and shelter gates) are landed in a raw
layer, deduplicated and cleaned into one row per tap, attributed to routes and
rolled up into daily ridership and revenue summaries that are merged into a
stored layer and exported as CSV reports.

Subpackages:

* ``functions`` - column expressions (trimming, identifier normalisation, parsers).
* ``operators`` - generic DataFrame -> DataFrame building blocks (conforming
  union, keep-first dedup, selective upsert, summaries, constraint checks).
* ``sources``   - readers and writers: project tables, CSV, JDBC and the stored
  layers of the warehouse.
* ``plans``     - the daily load's stages and the reports built on them.
* ``streaming`` - Structured Streaming versions of landing, dedup and summaries.
"""

__all__ = ["schemas"]
