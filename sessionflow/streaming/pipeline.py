"""The streaming job: keep ``sessions`` and ``sessionevents`` current.

One Structured Streaming query reads messages (broker or files), and each
micro-batch, inside ``foreachBatch``:

1. parses the batch and drops invalid messages (never failing on them);
2. appends the batch's events to an event log (one folder per epoch);
3. folds the batch into the session state of the previous epoch
   (associative min/max state, see :mod:`sessionflow.operators.sessions`);
4. recomputes activity runs for the sessions the batch touched, from the
   last stored run that new events cannot change (so very late events land
   where they belong without re-reading whole histories), and carries every
   other interval over;
5. publishes both tables from that same epoch, by column name;
6. optionally appends the touched sessions' updated rows to a change feed.

Every folder written is named by the epoch id, so a micro-batch that is
retried after a failure, or redone after a restart, rewrites exactly the
same folders from exactly the same inputs: together with the offsets in the
query checkpoint this gives exactly-once tables.  All state lives under a
shared root (never executor-local disk), so losing executors or the driver
loses nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.operators.activities import event_runs
from sessionflow.operators.events import EVENT_ORDER, parse_events
from sessionflow.functions.status import expire_status
from sessionflow.operators.sessions import (
    as_summaries,
    batch_history,
    finalize_sessions,
    fold_states,
    session_state,
)
from sessionflow.operators.timelines import nest_timelines
from sessionflow.schemas import ACTIVITY_COLUMNS
from sessionflow.settings import BATCH_MS, DEFAULT_TOPICS, TIMEOUT_MS
from sessionflow.sources import tables


def session_changes(
    events: DataFrame,
    previous_state: DataFrame | None,
    order: Sequence[str],
    timeout_ms: int,
    batch_ms: int,
) -> DataFrame:
    """Change-feed rows: per (batch, session) in ``events``, the updated session.

    Bounds run over the session's batches so far; user and marker are the
    batch's own, and status is judged at the end of that batch.  Earlier
    micro-batches come in through ``previous_state``, also where one of them
    already held a part of the same batch.
    """
    per_batch = session_state(events, "batchId", order, group=("batchId", "sessionId"))
    touched = per_batch.select(F.col("batchId").alias("_b"), F.col("sessionId").alias("_sid"))
    if previous_state is not None:
        same = previous_state["sessionId"].eqNullSafe(touched["_sid"])
        known = previous_state.join(touched, same, "left_semi").withColumn("batchId", F.col("lastBatch"))
        per_batch = fold_states(per_batch.unionByName(known), ("batchId", "sessionId"))
    rows = batch_history(as_summaries(per_batch), timeout_ms, batch_ms)
    if previous_state is not None:
        same = (rows["batchId"] == touched["_b"]) & rows["sessionId"].eqNullSafe(touched["_sid"])
        rows = rows.join(touched, same, "left_semi")
    status = F.when(F.col("active"), "active").otherwise("end").alias("status")
    return rows.select("batchId", "startTime", "sessionId", "endTime", status, "userId")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def live_clock() -> Column:
    """The wall clock at the time a micro-batch runs, in epoch ms."""
    return F.unix_millis(F.current_timestamp())


@dataclass
class SessionTablesJob:
    """Per-micro-batch logic of the sessions job, usable with ``foreachBatch``.

    ``root`` is a folder every executor can reach (for instance under
    ``spark.checkpoint.dir``).  ``as_of_ms`` fixes the clock that judges
    idle sessions; None uses the live wall clock at each trigger.
    """

    root: str
    topics: Iterable[str] | None = DEFAULT_TOPICS
    timeout_ms: int = TIMEOUT_MS
    batch_ms: int = BATCH_MS
    as_of_ms: int | None = None
    sessions_table: str = "sessions"
    activities_table: str = "sessionevents"
    timelines_table: str | None = None
    order: Sequence[str] = tuple(EVENT_ORDER)
    to_events: Callable[[DataFrame], DataFrame] | None = None
    change_feed: bool = False
    keep_seconds: float = 3600

    def __post_init__(self) -> None:
        # Folder of each table's latest publish, filled in by process().
        self.published_folders: dict[str, str] = {}
        # Version folders this job wrote in this run, per epoch (for retention).
        self._written: dict[int, tuple[float, list[str]]] = {}

    # ------------------------------------------------------------ layout ---

    def _dir(self, part: str, epoch: int) -> str:
        return f"{self.root}/{part}/epoch={epoch}"

    def _events(self, batch: DataFrame) -> DataFrame:
        if self.to_events is not None:
            return self.to_events(batch)
        return parse_events(batch, self.topics, self.batch_ms)

    def _clock(self) -> Column | int:
        return self.as_of_ms if self.as_of_ms is not None else live_clock()

    # ------------------------------------------------------------- batch ---

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        columns = ["sessionId", "userId", "activityType", "timestamp", "batchId", *self.order]
        events = self._events(batch).select(*dict.fromkeys(columns))

        # 1. the epoch's events join the log (overwrite: a redo is idempotent)
        events.write.mode("overwrite").parquet(self._dir("log", epoch_id))
        fresh = spark.read.parquet(self._dir("log", epoch_id))

        # 2. session state: only sessions that were known before are folded; the
        #    rest of the old and the new state passes through without a shuffle
        state = session_state(fresh, "batchId", self.order)
        returning = None
        if epoch_id > 0:
            previous = spark.read.parquet(self._dir("state", epoch_id - 1))
            fresh_state = self._stored(state, "fresh", epoch_id)
            returning = self._stored(self._returning(previous, fresh_state), "returning", epoch_id)
            both = previous.unionByName(fresh_state)
            same = both["sessionId"].eqNullSafe(returning["_sid"])
            state = both.join(returning, same, "left_anti").unionByName(
                fold_states(both.join(returning, same, "left_semi"))
            )
        state.write.mode("overwrite").parquet(self._dir("state", epoch_id))
        state = spark.read.parquet(self._dir("state", epoch_id))

        if self.change_feed:
            previous = spark.read.parquet(self._dir("state", epoch_id - 1)) if epoch_id > 0 else None
            changes = session_changes(fresh, previous, self.order, self.timeout_ms, self.batch_ms)
            changes.write.mode("overwrite").parquet(self._dir("changes", epoch_id))

        # 3. runs of the touched sessions, recomputed from a safe anchor on
        intervals = self._update_intervals(spark, fresh, returning, epoch_id)

        # 4. both tables from the same epoch
        sessions = finalize_sessions(state, self._clock(), self.timeout_ms)
        out = f"{self.root}/tables"
        self.published_folders[self.sessions_table] = tables.publish_sessions(
            sessions, out, self.sessions_table, epoch_id
        )
        self.published_folders[self.activities_table] = tables.publish_activities(
            intervals.select(*ACTIVITY_COLUMNS), out, self.activities_table, epoch_id
        )
        if self.timelines_table:
            timelines = self._update_timelines(spark, fresh, sessions, intervals, epoch_id)
            self.published_folders[self.timelines_table] = tables.publish_timelines(
                timelines, out, self.timelines_table, epoch_id
            )
        self._retire(spark, epoch_id)

    def _retire(self, spark: SparkSession, epoch_id: int) -> None:
        """Delete version folders written over ``keep_seconds`` ago.

        Readers that opened an older version have that long to finish.  The
        previous epoch always stays, since redoing this one starts from it.
        Only folders this job object wrote in this run are touched: state,
        intervals and published versions.  The event log and the change feed
        are data, not versions, and are never removed here.
        """
        now = time.time()
        parts = ["state", "intervals", *(["fresh", "returning", "touched"] if epoch_id > 0 else [])]
        folders = [*[self._dir(part, epoch_id) for part in parts], *self.published_folders.values()]
        self._written[epoch_id] = (now, folders)
        for old in [e for e, (at, _) in self._written.items() if e < epoch_id - 1 and at <= now - self.keep_seconds]:
            for folder in self._written.pop(old)[1]:
                if folder not in self.published_folders.values():
                    delete_folder(spark, folder)

    @staticmethod
    def _returning(previous: DataFrame, fresh_state: DataFrame) -> DataFrame:
        """Sessions of this epoch that earlier ones held too, with their earliest new event time.

        Most sessions live within a few micro-batches, so these are few.
        """
        known = previous.select(F.col("sessionId").alias("_known"))
        same = fresh_state["sessionId"].eqNullSafe(known["_known"])
        return fresh_state.join(known, same, "left_semi").select(
            F.col("sessionId").alias("_sid"), F.col("startTime").alias("_since")
        )

    def _stored(self, rows: DataFrame, part: str, epoch_id: int) -> DataFrame:
        """The rows, written to this epoch's folder of ``part``.

        Rows that several steps read are made once, and Spark knows their size: it sends
        small ones to the tasks instead of shuffling what they are joined with.
        """
        rows.write.mode("overwrite").parquet(self._dir(part, epoch_id))
        return rows.sparkSession.read.schema(rows.schema).parquet(self._dir(part, epoch_id))

    def _update_intervals(
        self, spark: SparkSession, fresh: DataFrame, returning: DataFrame | None, epoch_id: int
    ) -> DataFrame:
        """Intervals after this epoch, recomputing only what new events can change.

        A session that is new has all its events in this epoch.  For a returning
        one, new events can only alter runs from the last stored run starting
        before its earliest new event (the anchor) on: earlier runs keep their
        rows, and events before the anchor are not read again.  Returning
        sessions without an anchor have no event before their earliest new one.
        So a scalar lower bound on event time always lets the parquet reader
        skip log files that hold only older events.
        """
        order = list(self.order)
        key = F.struct(*[F.col(c) for c in order])
        if epoch_id == 0:
            history, kept = fresh, None
        else:
            before = spark.read.parquet(self._dir("intervals", epoch_id - 1))
            pairs = before.join(returning, before["sessionId"].eqNullSafe(returning["_sid"]))
            anchors = (
                pairs.where(F.col("startTime") < F.col("_since"))
                .groupBy(F.col("_sid").alias("_asid"))
                .agg(F.max("startKey").alias("_anchor"))
            )
            touched = returning.join(anchors, returning["_sid"].eqNullSafe(anchors["_asid"]), "left")
            touched = self._stored(touched.select("_sid", "_anchor", "_since"), "touched", epoch_id)
            bound = touched.agg(F.min(F.coalesce("_anchor.timestamp", "_since"))).first()[0]
            kept = self._untouched_or_before_anchor(before, touched)
            history = fresh
            if bound is not None:
                log = (
                    spark.read.parquet(f"{self.root}/log")
                    .where((F.col("epoch") < F.lit(epoch_id)) & (F.col("timestamp") >= F.lit(bound)))
                    .drop("epoch")
                )
                again = (
                    log.join(touched, log["sessionId"].eqNullSafe(touched["_sid"]))
                    .where(F.col("_anchor").isNull() | (key >= F.col("_anchor")))
                    .select(*log.columns)
                )
                history = fresh.unionByName(again)
        runs = event_runs(history, order, with_start_key=True).select(*ACTIVITY_COLUMNS, "startKey")
        merged = runs if kept is None else kept.select(*ACTIVITY_COLUMNS, "startKey").unionByName(runs)
        merged.write.mode("overwrite").parquet(self._dir("intervals", epoch_id))
        return spark.read.parquet(self._dir("intervals", epoch_id))

    def _update_timelines(
        self,
        spark: SparkSession,
        fresh: DataFrame,
        sessions: DataFrame,
        intervals: DataFrame,
        epoch_id: int,
    ) -> DataFrame:
        """Timelines after this epoch: touched sessions re-nested, the rest carried.

        A carried timeline keeps its list; its status is brought up to the
        new clock with the idle rule, which is exact because the clock only
        moves forward and an 'end' never reverts.
        """
        ids = fresh.select(F.col("sessionId").alias("_sid")).distinct()

        def touched(df: DataFrame) -> DataFrame:
            return df.join(ids, df["sessionId"].eqNullSafe(ids["_sid"]), "left_semi")

        renested = nest_timelines(touched(sessions), touched(intervals), "startKey")
        if epoch_id == 0:
            return renested
        previous = spark.read.parquet(
            f"{self.root}/tables/{self.timelines_table}/v={epoch_id - 1}"
        )
        carried = previous.join(ids, previous["sessionId"].eqNullSafe(ids["_sid"]), "left_anti")
        carried = carried.withColumn(
            "status", expire_status(F.col("status"), F.col("endTime"), self._clock(), self.timeout_ms)
        )
        return carried.select(*renested.columns).unionByName(renested)

    @staticmethod
    def _untouched_or_before_anchor(before: DataFrame, touched: DataFrame) -> DataFrame:
        """Stored intervals that stay: untouched sessions, and runs before an anchor."""
        flagged = before.join(
            touched.select(F.col("_sid"), F.col("_anchor"), F.lit(True).alias("_touched")),
            before["sessionId"].eqNullSafe(F.col("_sid")),
            "left",
        )
        stays = F.col("_touched").isNull() | (
            F.col("_anchor").isNotNull() & (F.col("startKey") < F.col("_anchor"))
        )
        return flagged.where(stays).select(*before.columns)

    # ------------------------------------------------------------- query ---

    def start(
        self,
        stream: DataFrame,
        checkpoint: str | None = None,
        trigger: dict | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the query; default trigger: a micro-batch every 5 seconds."""
        writer = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint or f"{self.root}/checkpoint")
            .trigger(**(trigger or {"processingTime": f"{self.batch_ms // 1000} seconds"}))
        )
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        """Process everything available now, then stop (backlogs, replays)."""
        query = self.start(stream, checkpoint, trigger={"availableNow": True})
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # ------------------------------------------------------------ output ---

    def changes(self, spark: SparkSession) -> DataFrame:
        """The change feed so far: the latest row of every batch and session."""
        rows = spark.read.parquet(f"{self.root}/changes")
        latest = F.max_by(F.struct(*[c for c in rows.columns if c != "epoch"]), "epoch").alias("row")
        return rows.groupBy("batchId", "sessionId").agg(latest).select("row.*")

    def published(self, spark: SparkSession, table: str) -> DataFrame:
        """The table as this job last published it (its folder, not the catalog)."""
        folder = self.published_folders.get(table)
        if folder is None:
            return spark.table(table)
        return spark.read.parquet(folder)
