"""Load the message log into the sessions table one day at a time.

Every run starts from the table that the run before it left, and notes what it did
once its own table is written.  A run that breaks off has left no note and is done
again from the same start; a run that is repeated gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.status import batch_of, epoch_ms, utc_day
from sessionflow.operators.events import with_validity
from sessionflow.operators.sessions import PUBLISHED_BATCH, finalize_sessions
from sessionflow.plans.common import messages, session_snapshot
from sessionflow.plans.upsert import merge_sessions
from sessionflow.schemas import RECORD_KEY
from sessionflow.settings import BATCH_MS, TIMEOUT_MS, scratch_path
from sessionflow.sources import tables
from sessionflow.sources.messages import subscribe

REPORT = (
    "records long, valid long, new_sessions long, updated_sessions long, "
    "total_sessions long, active_sessions long, folder string, day date"
)
_EPOCH = date(1970, 1, 1)


def load_day(old: DataFrame, records: DataFrame, day: date, root: str, timeout_ms: int = TIMEOUT_MS) -> dict:
    """Merge one day's parsed records into the sessions table and write it; returns the report.

    ``old`` has the table's rows before the run.  ``records`` is read twice and comes from
    :func:`stage_records`.  The clock is the next UTC midnight.
    """
    midnight = (day - _EPOCH + timedelta(days=1)) // timedelta(milliseconds=1)
    known = old.select("sessionId").distinct().count()
    checked = records.groupBy(*RECORD_KEY).agg(F.max("valid").alias("valid"))
    read = checked.agg(F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid")).first()

    state = merge_sessions(old, records.where("valid").withColumn("batchId", batch_of(F.col("ingest_ts"), BATCH_MS)))
    # Counted while the table is written.
    written = Observation(f"sessions of {day}")
    touched = F.count_if(F.col("lastBatch") > PUBLISHED_BATCH).alias("touched")
    rows = finalize_sessions(state.observe(written, F.count(F.lit(1)).alias("total"), touched), midnight, timeout_ms)
    folder = tables.publish_sessions(rows, root, version=day.isoformat())
    active = old.sparkSession.read.parquet(folder).where("status = 'active'").count()
    total, new = written.get["total"], written.get["total"] - known
    return {
        "records": read.records, "valid": read.valid, "new_sessions": new, "updated_sessions": written.get["touched"] - new,
        "total_sessions": total, "active_sessions": active, "folder": folder, "day": day,
    }


def stage_records(log: DataFrame, days: Iterable[date], folder: str) -> DataFrame:
    """Parse the records of the given days once, and store them by ``day`` under ``folder``.

    A log is mostly stored in order of arrival, so a single day lies in few of its files;
    all days together keep every core busy.
    """
    day = utc_day(epoch_ms(F.col("ingest_ts")))
    parsed = with_validity(log.where(day.isin(list(days))).select(*RECORD_KEY, "ingest_ts", "value"))
    parsed.drop("value").withColumn("day", day).write.partitionBy("day").parquet(folder)
    return log.sparkSession.read.parquet(folder)


def run_daily_loads(spark: SparkSession, data_dir: str, root: str, again: date | None = None) -> DataFrame:
    """Do every day's load that ``root`` has no note of, oldest first; returns all notes.

    ``again`` names a day whose load is repeated.
    """
    log = subscribe(messages(spark, data_dir))
    day = utc_day(epoch_ms(F.col("ingest_ts")))
    spark.createDataFrame([], REPORT).write.mode("append").parquet(f"{root}/runs")
    noted = {r.day: r.folder for r in spark.read.schema(REPORT).parquet(f"{root}/runs").where("day IS NOT NULL").collect()}
    days = sorted(r.day for r in log.select(day.alias("day")).distinct().where("day IS NOT NULL").collect())
    due = [at for at in days if at not in noted or at == again]
    records = stage_records(log, due, scratch_path(spark, "daily-records")) if due else None
    for at in due:
        before = max((d for d in noted if d < at), default=None)
        old = spark.read.parquet(noted[before]) if before else session_snapshot(spark, data_dir)
        report = load_day(old, records.where(F.col("day") == F.lit(at)), at, root)
        note = spark.createDataFrame([tuple(report.values())], REPORT)
        note.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/runs")
        noted[at] = report["folder"]
    return spark.read.schema(REPORT).parquet(f"{root}/runs").where("day IS NOT NULL")


def daily_session_loads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per daily load of the message log into the sessions table."""
    runs = run_daily_loads(spark, data_dir, root or scratch_path(spark, "daily-loads"))
    counts = ["records", "valid", "new_sessions", "updated_sessions", "total_sessions", "active_sessions"]
    return runs.select("day", *counts)
