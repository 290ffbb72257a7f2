"""Session settings for operators that hand whole texts to Python."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession

from starloom.session import prepare

# Rows and bytes that a Python worker is given at a time; texts may be long.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def prepare_texts(spark: SparkSession) -> SparkSession:
    """Apply the settings of every job and keep batches of texts small, so Python's memory stays bounded."""
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)
    return prepare(spark)


def keep_long_lived() -> None:
    """Let Python's garbage collector look for unused objects rarely.

    Tokenizers remember very many small objects for as long as a worker lives, and
    to look at all of them again and again takes a good part of its time.
    """
    gc.set_threshold(1_000_000)
