"""Count sessions that go through given steps in order.

What a stretch of events does to a session fits into one short list: for every step
the session may have reached before, the step it has reached afterwards.  Lists of
neighbouring stretches combine into one, so a session's events may be spread over any
number of tasks, and none of them is ever collected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.status import utc_day
from sessionflow.operators.events import EVENT_ORDER

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRETCH = "sessionId string, part long, first long, reached array<int>"


def step_maps(step: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """For each stretch and each step reached before it, the step reached after it.

    ``step`` has the number of each event's step, from 1, in order of events;
    ``starts`` where each stretch begins.
    """
    ends = np.append(starts[1:], len(step))
    places = [np.append(np.flatnonzero(step == s), len(step)) for s in range(1, steps + 1)]
    after = np.empty((len(starts), steps + 1), np.int32)
    for before in range(steps + 1):
        at, reached = starts.copy(), np.full(len(starts), before, np.int32)
        for place in places[before:]:
            at = place[np.minimum(np.searchsorted(place, at), len(place) - 1)]
            reached += at < ends
            at = np.where(at < ends, at + 1, len(step))
        after[:, before] = reached
    return after


def _stretches(steps: int):
    """Builds the function that turns sorted events of a partition into stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last stretch so far, which the next batch may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            session = batch.column("sessionId")
            code = session.dictionary_encode(null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
            step = batch.column("step").to_numpy()
            after = step_maps(step, starts, steps)
            views = np.append(np.flatnonzero(step == 1), len(step))
            first = views[np.searchsorted(views, starts)]
            inside = first < np.append(starts[1:], len(step))
            times = pc.if_else(pa.array(inside), batch.column("timestamp").take(pa.array(np.where(inside, first, 0))), None)
            rows = [
                [s, p, t, a]
                for s, p, t, a in zip(session.take(pa.array(starts)).to_pylist(), batch.column("part").take(pa.array(starts)).to_pylist(), times.to_pylist(), after.tolist())
            ]
            if held is not None and held[0] == rows[0][0]:
                rows[0][2] = held[2] if held[2] is not None else rows[0][2]
                rows[0][3] = [rows[0][3][reached] for reached in held[3]]
            elif held is not None:
                rows.insert(0, held)
            held = rows.pop()
            if rows:
                yield _as_batch(rows)
        if held is not None:
            yield _as_batch([held])

    return run


def _as_batch(rows: list[list]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, names=["sessionId", "part", "first", "reached"])


def funnel_progress(events: DataFrame, steps: Sequence[str], order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Each session's furthest step and the time of the event that reached the first.

    A session reaches a step at its first event of that type after the event that
    reached the step before; others may lie between.  Sessions that never reach the
    first step are left out.  Events without a session id are one session.  Steps
    must differ, which also makes copies of a record harmless.
    """
    steps = list(steps)
    if not steps or len(set(steps)) < len(steps):
        raise ValueError("a funnel needs steps that differ")
    number = F.coalesce(*[F.when(F.col("activityType") == s, F.lit(i)) for i, s in enumerate(steps, 1)])
    sort = ["sessionId", *order]
    relevant = events.where(F.col("activityType").isin(steps)).select(*sort, number.alias("step"))
    ranged = relevant.repartitionByRange(*sort).sortWithinPartitions(*sort)
    ranged = ranged.select("sessionId", F.spark_partition_id().cast("long").alias("part"), "timestamp", "step")
    stretches = ranged.mapInArrow(_stretches(len(steps)), _STRETCH)
    # At most one row per session and partition.
    whole = stretches.groupBy("sessionId").agg(
        F.min("first").alias("first"), F.sort_array(F.collect_list(F.struct("part", "reached"))).alias("parts")
    )
    furthest = F.aggregate("parts", F.lit(0), lambda reached, part: F.get(part["reached"], reached))
    return whole.where("first IS NOT NULL").select("sessionId", F.col("first").alias("timestamp"), furthest.alias("reached"))


def conversion_funnel(events: DataFrame, steps: Sequence[str], order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Sessions per day and step; a session counts on the day it reached the first step."""
    progress = funnel_progress(events, steps, order)
    per_day = progress.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        *[F.count_if(F.col("reached") >= i).alias(f"_{i}") for i in range(1, len(steps) + 1)]
    )
    counts = [F.struct(F.lit(i).alias("step"), F.lit(s).alias("activityType"), F.col(f"_{i}").alias("sessions")) for i, s in enumerate(steps, 1)]
    return per_day.select("day", F.inline(F.array(*counts)))
