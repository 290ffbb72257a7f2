"""Profiling queries over the input tables: row counts, distinct counts,
value ranges and the sparse-column report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.tables import INPUT_TABLES, read_table


def table_row_counts(spark: SparkSession, tables_dir: str, names=INPUT_TABLES) -> DataFrame:
    """One row per input table: (table_name, rows)."""
    parts = [
        read_table(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), F.col("rows").cast("bigint")
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def arrival_distinct_counts(arrivals: DataFrame) -> DataFrame:
    """Exact distinct counts of the main arrival code columns (NULL excluded)."""
    return arrivals.agg(
        F.count_distinct("i94res").alias("residence_codes"),
        F.count_distinct("i94cit").alias("birth_codes"),
        F.count_distinct("i94port").alias("ports"),
        F.count_distinct("i94addr").alias("states"),
        F.count_distinct("visatype").alias("visa_classes"),
        F.count_distinct("i94visa", "visatype").alias("visa_pairs"),
    )


def arrival_period_ranges(arrivals: DataFrame) -> DataFrame:
    """Minimum and maximum of arrival year, month and day number."""
    return arrivals.agg(
        F.min("i94yr").alias("min_year"),
        F.max("i94yr").alias("max_year"),
        F.min("i94mon").alias("min_month"),
        F.max("i94mon").alias("max_month"),
        F.min("arrdate").alias("min_arrdate"),
        F.max("arrdate").alias("max_arrdate"),
    )


def city_state_counts(spark: SparkSession, cities: DataFrame, view: str = "city_demographics") -> DataFrame:
    """Distinct state codes and states, by SQL over a registered view.

    The view name is quoted, so it may hold spaces.
    """
    cities.createOrReplaceTempView(f"`{view}`")
    return spark.sql(
        f"SELECT count(DISTINCT state_code) AS state_codes, count(DISTINCT state) AS states FROM `{view}`"
    )
