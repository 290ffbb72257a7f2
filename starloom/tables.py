"""Input tables: names, schemas and readers.

The marts read eight raw tables, stored as one Parquet dataset each in a
folder: ``<folder>/<name>.parquet``.  Their column names follow the raw
sources (JSON field names of the listening log, SAS variable names of the
arrival records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTEN_EVENTS = "listen_events"
SONG_RECORDS = "song_records"
LOG_LINES = "log_lines"
ARRIVALS = "arrivals"
CITY_DEMOGRAPHICS = "city_demographics"
GINI_VALUES = "gini_values"
COUNTRY_MAPPING = "country_mapping"
CODE_LABELS = "code_labels"

INPUT_TABLES = (
    LISTEN_EVENTS,
    SONG_RECORDS,
    LOG_LINES,
    ARRIVALS,
    CITY_DEMOGRAPHICS,
    GINI_VALUES,
    COUNTRY_MAPPING,
    CODE_LABELS,
)

# Listening-log record: JSON field names in the order of the log's staging table.
LOG_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.LongType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.LongType()),
    ]
)

# Song catalogue record, as one JSON object per line of a song file.
SONG_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
