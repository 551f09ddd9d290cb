"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a DataFrame interface and a ``*_job(spark, data_dir)``
function that applies it to a whole table.  Nothing else in the library imports this package.
"""
