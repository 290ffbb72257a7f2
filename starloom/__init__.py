"""starloom: star-schema ETL and analytics on Spark.

Builds two dimensional marts from raw inputs with DataFrames and Spark SQL:

* a music listening mart (songplays fact; users, songs, artists and time
  dimensions) in three load profiles that differ in how they match plays to
  songs, deduplicate dimensions and key the fact;
* an international arrivals mart (arrivals and Gini-index facts; state,
  residence-country, visa and date dimensions).

Subpackages:

``functions``  column expressions (epoch and SAS dates, calendar parts, keys)
``sources``    readers and stagers for JSON, CSV, SAS, Parquet and JDBC
``operators``  cleaning, joins, loads into stored tables, quality checks
``plans``      the mart builders, analytical queries and whole-job entry points
``streaming``  incremental loads driven by Structured Streaming
"""

__version__ = "0.1.0"
