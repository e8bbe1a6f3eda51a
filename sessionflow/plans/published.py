"""Batch jobs that leave a table behind: computed, written by column name, read back.

The functions of the same names in the neighbouring modules only compute the rows.
Each write replaces the table's contents at once; ``root`` is the folder for its
versions, by default a new one under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.sessions import session_columns
from sessionflow.plans import archive, backfill, snapshots, upsert
from sessionflow.settings import scratch_path
from sessionflow.sources import tables


def _sessions(spark: SparkSession, rows: DataFrame, root: str | None) -> DataFrame:
    return spark.read.parquet(tables.publish_sessions(rows, root or scratch_path(spark, "tables")))


def _activities(spark: SparkSession, rows: DataFrame, root: str | None) -> DataFrame:
    return spark.read.parquet(tables.publish_activities(rows, root or scratch_path(spark, "tables")))


def backfill_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _sessions(spark, backfill.backfill_sessions(spark, data_dir), root)


def backfill_activities(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _activities(spark, backfill.backfill_activities(spark, data_dir), root)


def archive_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _sessions(spark, archive.archive_sessions(spark, data_dir), root)


def archive_activities(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _activities(spark, archive.archive_activities(spark, data_dir), root)


def upsert_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _sessions(spark, upsert.upsert_sessions(spark, data_dir), root)


def upsert_activities(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _activities(spark, upsert.upsert_activities(spark, data_dir), root)


def upsert_timelines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The merged state, from which :func:`sessionflow.plans.upsert.merge_timelines` can go on."""
    merged = upsert.upsert_timelines(spark, data_dir)
    return spark.read.parquet(tables.publish_timelines(merged, root or scratch_path(spark, "tables")))


def repair_swapped_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The repaired rows, each with whether it was swapped; the table holds them without that."""
    repaired = snapshots.repair_swapped_sessions(spark, data_dir)
    _sessions(spark, session_columns(repaired), root)
    return repaired
