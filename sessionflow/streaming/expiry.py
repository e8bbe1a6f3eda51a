"""Push a session-ended notice when an active session goes idle, without new input.

Every micro-batch folds its events into one state row per session and applies
the notice rule to all sessions, touched or not.  The clock is the end of the
newest ingest batch, which replays history exactly, or the wall clock.  State
and notices are written in folders named by the epoch, so a micro-batch that is
redone writes the same notices again in the same place.  Records may arrive
any amount late.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.events import EVENT_ORDER, parse_events
from sessionflow.operators.sessions import (
    as_summaries,
    batch_history,
    fold_states,
    idle_notices,
    session_state,
)
from sessionflow.settings import BATCH_MS, DEFAULT_TOPICS, TIMEOUT_MS
from sessionflow.streaming.pipeline import delete_folder, live_clock

NOTICE_SCHEMA = "sessionId string, userId string, endTime long, expiredAt long"


def with_ticks(messages: DataFrame) -> DataFrame:
    """The message stream, kept moving when no message arrives.

    Adds one row a second without a topic, which every subscription drops.
    """
    ticks = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in messages.schema.fields]
    return messages.unionByName(ticks.select(*empty))


@dataclass
class IdleExpiryJob:
    """Per-micro-batch logic of the notices, for use with ``foreachBatch``.

    ``root`` is a folder every executor can reach.  A session gets one notice
    each time it goes idle, and none older than the last one it got.
    """

    root: str
    topics: Iterable[str] | None = DEFAULT_TOPICS
    timeout_ms: int = TIMEOUT_MS
    batch_ms: int = BATCH_MS
    wall_clock: bool = False
    _states: list[str] = field(default_factory=list)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        events = parse_events(batch, self.topics, self.batch_ms)
        rows = session_state(events, "batchId", EVENT_ORDER, group=("batchId", "sessionId"))
        given = spark.createDataFrame([], "_sid string, notified long")
        if epoch_id > 0:
            previous = spark.read.parquet(f"{self.root}/state/epoch={epoch_id - 1}")
            given = previous.select(F.col("sessionId").alias("_sid"), "notified")
            known = previous.drop("notified").withColumn("batchId", F.col("lastBatch"))
            rows = fold_states(rows.unionByName(known), ("batchId", "sessionId"))
        rows = rows.persist()

        newest = rows.agg(F.max("batchId")).first()[0]
        clock = live_clock() if self.wall_clock else F.lit(None if newest is None else (newest + 1) * self.batch_ms)
        history = batch_history(as_summaries(rows), self.timeout_ms, self.batch_ms)
        due = idle_notices(history, clock, self.timeout_ms, self.batch_ms)
        due = due.join(given, due["sessionId"].eqNullSafe(given["_sid"]), "left")
        due = due.where(F.col("notified").isNull() | (F.col("endTime") > F.col("notified")))
        notices = f"{self.root}/notices/epoch={epoch_id}"
        due.drop("_sid", "notified").write.mode("overwrite").parquet(notices)

        fresh = spark.read.schema(NOTICE_SCHEMA).parquet(notices)
        given = given.union(fresh.select("sessionId", "endTime")).groupBy("_sid").agg(F.max("notified").alias("notified"))
        state = fold_states(rows)
        state = state.join(given, state["sessionId"].eqNullSafe(given["_sid"]), "left").drop("_sid")
        path = f"{self.root}/state/epoch={epoch_id}"
        state.write.mode("overwrite").parquet(path)
        rows.unpersist()
        self._states.append(path)
        while len(self._states) > 2:
            delete_folder(spark, self._states.pop(0))

    def run_available(self, stream: DataFrame) -> None:
        """Process everything available now, then stop."""
        self.start(stream, {"availableNow": True}).awaitTermination()

    def start(self, stream: DataFrame, trigger: dict | None = None):
        """Start the query; default trigger: a micro-batch every 5 seconds."""
        writer = stream.writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(**(trigger or {"processingTime": f"{self.batch_ms // 1000} seconds"})).start()

    def notices(self, spark: SparkSession) -> DataFrame:
        """All notices pushed so far."""
        return spark.read.schema(f"{NOTICE_SCHEMA}, epoch long").parquet(f"{self.root}/notices").drop("epoch")
