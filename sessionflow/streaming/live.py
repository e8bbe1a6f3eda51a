"""Keep the sessions table current by writing only the parts that change.

The table is the job's state: one row per session, dealt into folders by a hash of
the session id.  A micro-batch rewrites the folders that hold one of its sessions or
an active session that has gone idle by now, and no others.  Rows carry the time at
which they are due to go idle, sorted within their folder, so that Parquet
statistics tell which folders matter and a tick without messages reads next to
nothing.

Merging the same events twice changes nothing, so a micro-batch that is redone after
a failure, or after only some of its folders were replaced, ends with the same table.

Each micro-batch also leaves one row per session and ingest batch.  From these rows
every version of the table can be told, idle endings included.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.functions.status import batch_of, session_status
from sessionflow.operators.events import EVENT_ORDER, parse_events
from sessionflow.operators.sessions import (
    as_summaries,
    batch_history,
    fold_states,
    published_as_state,
    session_state,
    session_versions,
)
from sessionflow.schemas import SESSION_COLUMNS
from sessionflow.settings import BATCH_MS, DEFAULT_TOPICS, TIMEOUT_MS
from sessionflow.streaming.expiry import with_ticks

_KEY = "struct<timestamp:bigint,ingest_ts:timestamp,topic:string,kpartition:int,koffset:bigint>"
_STATE = f"sessionId string, startTime long, endTime long, lastBatch long, lastEnded boolean, firstKey {_KEY}, userId string"
_TABLE = f"{_STATE}, status string, due long, bucket int"


@dataclass
class LiveSessionsJob:
    """Per-micro-batch logic of the live sessions table, for use with ``foreachBatch``.

    ``root`` is a folder every executor can reach.  The clock is the end of the newest
    ingest batch, which replays history exactly, or with ``wall_clock`` the present.
    ``buckets`` must stay the same for the life of a table.
    """

    root: str
    topics: Iterable[str] | None = DEFAULT_TOPICS
    timeout_ms: int = TIMEOUT_MS
    batch_ms: int = BATCH_MS
    wall_clock: bool = False
    buckets: int = 32

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("sessionId"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_TABLE).parquet(f"{self.root}/sessions").where("bucket IS NOT NULL")

    def _write(self, state: DataFrame, clock: int) -> None:
        """Replace the folders that ``state`` has rows for."""
        status = session_status(F.col("lastEnded"), F.col("endTime"), clock, self.timeout_ms)
        due = F.when(F.col("status") == "active", F.try_add("endTime", F.lit(self.timeout_ms)))
        rows = state.withColumn("status", status).withColumn("due", due).withColumn("bucket", self._bucket())
        rows = rows.repartition("bucket").sortWithinPartitions("bucket", "due")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(f"{self.root}/sessions")

    def seed(self, sessions: DataFrame) -> None:
        """Start from published or rebuilt session rows, before the first micro-batch."""
        self._write(published_as_state(sessions, _KEY).dropDuplicates(["sessionId"]), 0)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        ticks = f"{self.root}/ticks"
        newest = batch.select(F.max(batch_of(F.col("ingest_ts"), self.batch_ms))).first()[0]
        if self.wall_clock:
            newest = int(time.time() * 1000) // self.batch_ms - 1
        spark.createDataFrame([(newest,)], "tick long").coalesce(1).write.mode("overwrite").parquet(f"{ticks}/epoch={epoch_id}")
        tick = self.last_tick(spark)
        if tick is None:
            return
        clock = (tick + 1) * self.batch_ms

        events = parse_events(batch, self.topics, self.batch_ms)
        path = f"{self.root}/batches/epoch={epoch_id}"
        session_state(events, "batchId", EVENT_ORDER, ("batchId", "sessionId")).write.mode("overwrite").parquet(path)
        fresh = fold_states(spark.read.parquet(path))

        # At most one row per bucket comes back.
        due = self._table(spark).where(F.col("due") < clock).select("bucket")
        changed = [r.bucket for r in fresh.select(self._bucket()).union(due).distinct().collect()]
        if changed:
            old = self._table(spark).where(F.col("bucket").isin(changed)).select(*fresh.columns)
            self._write(fold_states(old.unionByName(fresh)), clock)

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the query; default trigger: a micro-batch every 5 seconds.

        With the wall clock it also ticks when no message arrives.
        """
        spark = messages.sparkSession
        # The table exists from the start, so that every micro-batch can read it.
        spark.createDataFrame([], _TABLE).write.mode("append").partitionBy("bucket").parquet(f"{self.root}/sessions")
        endless = not (trigger or {}).get("availableNow")
        stream = with_ticks(messages) if self.wall_clock and endless else messages
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(**(trigger or {"processingTime": f"{self.batch_ms // 1000} seconds"})).start()

    def run_available(self, messages: DataFrame) -> None:
        """Process everything available now, then stop."""
        self.start(messages, {"availableNow": True}).awaitTermination()

    def last_tick(self, spark: SparkSession) -> int | None:
        return spark.read.schema("tick long, epoch long").parquet(f"{self.root}/ticks").agg(F.max("tick")).first()[0]

    def sessions(self, spark: SparkSession) -> DataFrame:
        """The sessions table as of the last tick."""
        return self._table(spark).select(*SESSION_COLUMNS)

    def history(self, spark: SparkSession) -> DataFrame:
        """Every version of each session's row so far, with the ticks it held.

        A batch that came in several micro-batches counts as one.
        """
        rows = spark.read.schema(f"batchId long, {_STATE}, epoch long").parquet(f"{self.root}/batches").drop("epoch")
        states = fold_states(rows, ("batchId", "sessionId"))
        history = batch_history(as_summaries(states), self.timeout_ms, self.batch_ms)
        return session_versions(history, self.last_tick(spark) or 0, self.timeout_ms, self.batch_ms)
