"""Users' own functions: scalar and aggregate, from the DataFrame API and from SQL.

The library's operators are native expressions; these wrappers are the door for
logic a user writes in Python.  Scalar functions move rows to Python in Arrow
batches.  Aggregates are pandas grouped-aggregate UDFs: they have no partial phase,
so every call site should reduce the rows natively first (for example to one row
per key, per day or per salted part) and give the Python aggregate only the
reduced groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def scalar_function(fn: Callable, return_type: DataType | str, *,
                    vectorized: bool = False) -> Callable[..., Column]:
    """Wrap ``fn`` as a column function of any number of columns or literals.

    With ``vectorized`` the function takes and returns pandas Series; otherwise it is
    called per row and Arrow carries the rows in batches.
    """
    if vectorized:
        return F.pandas_udf(fn, return_type)
    return F.udf(fn, return_type, useArrow=True)


def register_scalar(spark: SparkSession, name: str, fn: Callable,
                    return_type: DataType | str, *, vectorized: bool = False
                    ) -> Callable[..., Column]:
    """Register ``fn`` by ``name`` for SQL text and filter strings."""
    wrapped = scalar_function(fn, return_type, vectorized=vectorized)
    spark.udf.register(name, wrapped)
    return wrapped


def aggregate_function(fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Wrap ``fn(*series) -> scalar`` as an aggregate usable under ``groupBy`` or SQL."""
    return F.pandas_udf(fn, return_type)


def register_aggregate(spark: SparkSession, name: str, fn: Callable,
                       return_type: DataType | str) -> Callable[..., Column]:
    """Register an aggregate by ``name`` so SQL can call it under ``GROUP BY``."""
    wrapped = aggregate_function(fn, return_type)
    spark.udf.register(name, wrapped)
    return wrapped
