"""Session helpers: a local session for development, and the shared work folder.

Jobs that cut lineage or keep state (global row numbering, upserts, streams) need a
folder that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; the library reads it from the session and never picks a
machine-local folder there.  Only a ``local[...]`` master, where driver and
executors share one machine, may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "keytally") -> SparkSession:
    """A ``local[cores]`` session with AQE on and the web UI off."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``DataFrame.checkpoint``.

    Uses the folder the session already has, else ``spark.checkpoint.dir`` from the
    configuration.  Only in local mode, where every task runs on this machine, does it
    fall back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="keytally-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Have ``folder``, which this run has written, removed when the application ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which ``job`` keeps its output and progress for ``data_dir``.

    It is the same in every session with the same ``spark.checkpoint.dir``, so a stopped
    job finds its progress again.  Callers log it or pass a folder of their own instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    folder = os.path.join(base, "jobs", f"{job}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}")
    logging.getLogger("keytally").info("%s keeps its output in %s", job, folder)
    return folder
