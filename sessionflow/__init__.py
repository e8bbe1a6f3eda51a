"""sessionflow: user-activity sessionization on Spark.

Turns JSON activity messages into two continuously updated tables:

* ``sessions`` -- one row per session id: first and last event time, user,
  and whether the session is still active;
* ``sessionevents`` -- one row per run of consecutive events of one activity
  type inside a session.

The same DataFrame functions serve batch backfills, incremental upserts and
Structured Streaming jobs.  See the README for the module map.
"""

from sessionflow.settings import (
    BATCH_MS,
    DEFAULT_TOPICS,
    END_MARKER,
    TIMEOUT_MS,
)

__all__ = ["BATCH_MS", "DEFAULT_TOPICS", "END_MARKER", "TIMEOUT_MS"]
