"""rateloom: exchange-rate and daily time-series analytics on Spark.

The library turns landed JSON snapshots of rate feeds into typed observations,
keeps the latest revision of each, aligns series on a daily calendar, carries
values forward for a bounded number of days with traceability flags, computes
percentage spreads, flags statistical outliers and runs graded data checks.

Every operator is a plain function from DataFrames (or Columns) to DataFrames
(or Columns) and takes optional series ``keys`` so the work spreads over a
cluster.  Only sinks, streams and the check gate run Spark actions.

Subpackages:

* ``functions``  - column-level scalar functions (JSON paths, casts, clocks).
* ``operators``  - generic keyed DataFrame operators (flatten, dedupe, align,
  fill, statistics, checks).
* ``sources``    - landing-folder scans, raw tables, publishing.
* ``plans``      - the exchange-rate pipeline built from the operators.
* ``streaming``  - Structured Streaming ingestion and latest-wins state.
* ``jobs``       - ready-to-run jobs over a folder of raw tables.
"""

from rateloom.session import configure

__all__ = ["configure"]
