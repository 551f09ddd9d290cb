"""Where data comes from and goes to.

* ``collector``  collector lines: parsing rules, well-formed and malformed lines,
  and reading raw collector text files in file order
* ``tables``     the platform's Parquet tables
* ``sinks``      text lines and Parquet tables that a rerun rewrites in place
"""
