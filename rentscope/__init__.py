"""Rental listing ranking and monitoring on Spark.

The package turns landed search result pages into typed listing tables, scores
each listing on cost, size, rooms, location and amenities, ranks the listings of
every search run, and carries a per-url state between runs so that alerts go
out only for listings that are new or clearly improved.

Subpackages:

* ``functions``  column expressions (text, numbers, money, HTML, JSON kinds)
* ``operators``  DataFrame -> DataFrame steps (ingest, scoring, ranking, alerts, state, market views)
* ``sources``    readers and writers for tables, state, reports, run logs
* ``plans``      whole jobs over a data folder, one per named query
* ``streaming``  Structured Streaming versions of the daily job
"""

from rentscope.profile import ScoringProfile, DEFAULT_PROFILE

__all__ = ["ScoringProfile", "DEFAULT_PROFILE"]
