"""Relational-database round trip through Spark's JDBC source.

Writes go out in batched inserts from every task; reads split a numeric key
range into parallel partitions.  A database and its driver jar must be
provided by the deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append", batch_size: int = 10_000) -> None:
    """Insert ``df`` into ``table`` in batches of ``batch_size`` rows per statement batch."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    key: str,
    partitions: int,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the numeric ``key``.

    The key's bounds come from one small aggregate query pushed to the
    database.
    """
    bounds = (
        spark.read.jdbc(url, table, properties=properties)
        .agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
        .first()
    )
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=properties,
    )
