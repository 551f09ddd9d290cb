"""The platform's jobs kept current with Structured Streaming.

* ``io``    file sources, an exactly-once keyed sink for aggregations (with
  compaction), and append-mode Parquet sinks
* ``jobs``  the rollup, sums, daily counts, quarantine, profile, year-on-year and
  dedup streams, each with ``start_*`` and ``read_*`` functions
"""
