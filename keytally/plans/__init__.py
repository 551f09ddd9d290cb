"""End-to-end jobs over the activity, learner and sales tables.

Each module has column/DataFrame-level functions and ``*_job(spark, data_dir)``
entry points that read the tables from a data folder.  Beside the modules lie
``.sql`` files: DuckDB statements, one per result, that state the same results in
plain SQL over views named after the tables; the test suite compares the jobs with
them.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str, package: str = "keytally.plans") -> str:
    """The DuckDB statement ``<name>.sql`` stored beside the jobs of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
