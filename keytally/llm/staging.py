"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.session import work_folder
from keytally.sources.tables import read_table


def stage(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation.  The folder is new in every call and is removed when the Spark
    application ends, since the returned DataFrame may be read until then.
    """
    spark = df.sparkSession
    folder = work_folder(spark, name)
    df.write.option("compression", compression).parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The given columns of the ``documents`` table."""
    return read_table(spark, data_dir, "documents").select(*columns)
