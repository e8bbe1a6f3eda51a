"""The historical event archive and the tables an earlier deployment published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionflow.schemas import ACTIVITY, ARCHIVE, MESSAGE, RECORD_KEY, SESSION, TIMELINE
from sessionflow.settings import ensure_checkpoint_dir


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Parsed historical events, one row per delivered event (copies share ``seq``)."""
    return spark.read.schema(ARCHIVE).parquet(path)


def read_session_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SESSION).parquet(path)


def read_activity_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ACTIVITY).parquet(path)


def read_timeline_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TIMELINE).parquet(path)


# What an archived row was in the message log.
_NOTE = StructType([f for f in MESSAGE.fields if f.name in RECORD_KEY] + ARCHIVE.fields)
_RUN = "first long, folder string"


def _numbered(events: DataFrame, order: list[str], first: int) -> DataFrame:
    """Add ``seq``, counting from ``first`` in the given total order, in any number of tasks."""
    ranged = events.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ensure_checkpoint_dir(events.sparkSession)
    ranged = ranged.checkpoint()
    held = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_held"))
    before = F.sum("_held").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(F.broadcast(starts), "_range").withColumn("seq", F.col("_before") + place + F.lit(first - 1))


def append_events(events: DataFrame, path: str, notes: str) -> int:
    """Append events to the archive at ``path``, each message record once ever.

    ``events`` has the parsed fields, the record key, ingest_ts and batchId, each record
    once.  New rows are numbered in order of arrival from above the archive's greatest
    ``seq``.  They are first written under ``notes``, with the records they came from, and
    then appended; a call that broke off is completed by the next one, and a repeated
    call adds nothing.  Only one call may run at a time.  Returns the first new ``seq``.
    """
    spark = events.sparkSession
    spark.createDataFrame([], _RUN).write.mode("append").parquet(f"{notes}/runs")
    runs = spark.read.schema(_RUN).parquet(f"{notes}/runs").orderBy("first").collect()
    if runs:
        _append_missing(spark, runs[-1].folder, runs[-1].first, path)
        noted = spark.read.schema(_NOTE).parquet(*[r.folder for r in runs])
        events = events.join(noted.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    last = read_archive(spark, path).agg(F.max("seq")).first()[0]
    first = 0 if last is None else last + 1
    folder = f"{notes}/first={first}"
    order = ["ingest_ts", *RECORD_KEY]
    _numbered(events, order, first).select(*_NOTE.names).write.mode("overwrite").parquet(folder)
    if not spark.read.schema(_NOTE).parquet(folder).isEmpty():
        spark.createDataFrame([(first, folder)], _RUN).coalesce(1).write.mode("append").parquet(f"{notes}/runs")
        _append_missing(spark, folder, first, path)
    return first


def _append_missing(spark: SparkSession, folder: str, first: int, path: str) -> None:
    """Append those noted rows that the archive does not hold yet."""
    held = read_archive(spark, path).where(F.col("seq") >= first).select("seq")
    rows = spark.read.schema(_NOTE).parquet(folder).join(held, "seq", "left_anti")
    rows.select(*ARCHIVE.names).write.mode("append").parquet(path)
