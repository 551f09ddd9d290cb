"""Table operators built from DataFrame calls.

* ``aggregates``  latest value per key, plain and salted sums, period sums, growth
* ``layout``      hash order, global row positions, hash buckets, rebalancing
* ``transforms``  the constant expansion and the exclusive date-range filter
* ``udfs``        wrappers that let users bring their own scalar and aggregate
  functions to the DataFrame API and SQL
"""
