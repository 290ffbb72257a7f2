"""Daily arrivals dashboard, kept current as new arrival records come in.

A record counts once for its day and state, whenever and however often it
comes.  The stream drops repeats by keeping what it has counted in its state
store, partitioned by hash on the executors' disks, so a batch touches only the
records it brings.  It then updates the totals of the groups that changed and
appends these to the stored dashboard under the batch's number.  The latest
totals of a group are the valid ones, so a replayed batch, which writes the same
totals again, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.time import sas_date
from starloom.operators.cleaning import clean_arrivals
from starloom.plans.visitors import with_state_code
from starloom.session import new_workspace, prepare
from starloom.tables import ARRIVALS, CODE_LABELS, read_table, table_path

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
VISA_CATEGORIES = {1: "business", 2: "pleasure", 3: "student"}
COUNTS = ("arrivals", *VISA_CATEGORIES.values())
DASHBOARD_SCHEMA = T.StructType(
    [T.StructField("arrival_date", T.DateType()), T.StructField("state_code", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in COUNTS]
    + [T.StructField("batch", T.LongType())]
)


def count_arrivals(arrivals: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Distinct records per arrival date and state, in all and by visa category.

    ``arrivals`` may be a stream or a table.  A record's id is ``cicid``; rows
    without one don't count.  A record with rows of several visa categories counts
    in each of them, and once in all.
    """
    known = clean_arrivals(arrivals).where(F.col("cicid").isNotNull() & ~F.isnan("cicid"))
    category = F.element_at(F.create_map(*[F.lit(x) for pair in VISA_CATEGORIES.items() for x in pair]), F.col("i94visa").try_cast("int"))
    category = F.when(F.col("i94visa").isin(*VISA_CATEGORIES), category)
    counted = known.select(
        sas_date("arrdate").alias("arrival_date"), "i94addr", "cicid", F.explode(F.array_compact(F.array(F.lit("arrivals"), category))).alias("counts_as")
    )
    once = with_state_code(counted, code_labels).dropDuplicates(["arrival_date", "state_code", "cicid", "counts_as"])
    return once.groupBy("arrival_date", "state_code").agg(*[F.count_if(F.col("counts_as") == name).alias(name) for name in COUNTS])


class ArrivalsDashboard:
    """The dashboard stored below ``location``, fed from Parquet files below ``source``.

    ``spark.sql.shuffle.partitions`` at the first start sets over how many
    partitions the state is dealt; later starts keep that number.
    """

    def __init__(self, spark: SparkSession, source: str, code_labels: DataFrame, location: str, files_per_batch: int | None = None):
        self.spark = spark
        self.source = source
        self.code_labels = code_labels
        self.location = location.rstrip("/")
        self.files_per_batch = files_per_batch

    def store_batch(self, changed: DataFrame, batch: int) -> None:
        """Write the new totals of the groups that a batch changed, replacing those of an earlier try."""
        changed.write.mode("overwrite").parquet(f"{self.location}/totals/batch={batch}")

    def run(self) -> None:
        """Count every file not counted before, then stop."""
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        reader = self.spark.readStream.schema(self.spark.read.parquet(self.source).schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        query = (
            count_arrivals(reader.parquet(self.source), self.code_labels)
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
            .option("checkpointLocation", f"{self.location}/progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read(self) -> DataFrame:
        """The dashboard: the latest totals of every group."""
        totals = self.spark.read.schema(DASHBOARD_SCHEMA).parquet(f"{self.location}/totals")
        latest = totals.groupBy("arrival_date", "state_code").agg(F.max(F.struct("batch", *COUNTS)).alias("latest"))
        return latest.select("arrival_date", "state_code", *[f"latest.{name}" for name in COUNTS])


def arrivals_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the arrivals as a stream into a new dashboard and return it."""
    prepare(spark)
    labels = read_table(spark, tables_dir, CODE_LABELS)
    folder, name = table_path(tables_dir, ARRIVALS).rsplit("/", 1)
    # a stream reads a table that is a single file only by a pattern
    source = f"{folder}/{{{name}}}"
    dashboard = ArrivalsDashboard(spark, source, labels, new_workspace(spark, "arrivals_dashboard"))
    dashboard.run()
    return dashboard.read()
