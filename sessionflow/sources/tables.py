"""The published tables: created once, replaced atomically, matched by name.

Each publish writes a complete new version into its own folder and then
points the catalog table at it (``ALTER TABLE ... SET LOCATION``), so:

* columns are matched by name, never by position;
* a reader sees either the old or the new contents, never a mix;
* a retried publish of the same version rewrites the same folder, so it is
  idempotent;
* the new version may be computed from the current one (no read/overwrite
  conflict on the same files).

Old version folders are left in place for readers still on them; retention
belongs to the storage layer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sessionflow.schemas import ACTIVITY, SESSION, TIMELINE


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create the external parquet table if it is absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'"
    )


def ensure_tables(
    spark: SparkSession,
    root: str,
    sessions: str = "sessions",
    activities: str = "sessionevents",
) -> None:
    """Create the sessions and sessionevents tables under ``root`` if absent."""
    ensure_table(spark, sessions, SESSION, f"{root}/{sessions}/v=initial")
    ensure_table(spark, activities, ACTIVITY, f"{root}/{activities}/v=initial")


def publish(
    df: DataFrame,
    table: str,
    schema: T.StructType,
    root: str,
    version: str | int | None = None,
) -> str:
    """Replace ``table``'s contents with ``df`` (columns by name); returns the folder.

    ``version`` names the folder; pass a stable one (such as a streaming
    epoch id) to make a retry rewrite the same folder.
    """
    spark = df.sparkSession
    ensure_table(spark, table, schema, f"{root}/{table}/v=initial")
    folder = f"{root}/{table}/v={version if version is not None else uuid.uuid4().hex}"
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
        "overwrite"
    ).parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return folder


def publish_sessions(df: DataFrame, root: str, table: str = "sessions", version=None) -> str:
    return publish(df, table, SESSION, root, version)


def publish_activities(
    df: DataFrame, root: str, table: str = "sessionevents", version=None
) -> str:
    return publish(df, table, ACTIVITY, root, version)


def publish_timelines(df: DataFrame, root: str, table: str = "timelines", version=None) -> str:
    return publish(df, table, TIMELINE, root, version)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """``SELECT *`` of a published table."""
    return spark.table(table)
