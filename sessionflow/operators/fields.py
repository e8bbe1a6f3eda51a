"""The fields that JSON messages carry, and the types they come in."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {str: "string", int: "integer", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
_COUNTS = "topic string, path string, type string, records long, first_ingest timestamp, last_ingest timestamp"


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _decoder() -> json.JSONDecoder:
    # Only the type of a number matters, and an integer may have any number of digits.
    return json.JSONDecoder(parse_int=lambda digits: 0, parse_float=lambda digits: 0.0, parse_constant=_refuse)


def fields_of(value: str | None, decoder: json.JSONDecoder | None = None) -> list[tuple[str, str]]:
    """JSON Pointer and type of every field of one JSON object, nested objects included.

    Anything but one object gives none, as do objects nested deeper than the parser
    follows.  Arrays are not entered; the last of repeated keys counts.
    """
    try:
        outermost = (decoder or _decoder()).decode(value or "")
    except (ValueError, RecursionError):
        return []
    found, open_ = [], [("", outermost)] if isinstance(outermost, dict) else []
    while open_:
        above, members = open_.pop()
        for key, member in members.items():
            # Half of a surrogate pair, which only an escape can give, is no text.
            key = key.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
            path = f"{above}/{key.replace('~', '~0').replace('/', '~1')}"
            found.append((path, _TYPES[type(member)]))
            if isinstance(member, dict):
                open_.append((path, member))
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = _decoder()
    for batch in batches:
        rows = [
            (topic, path, kind, at)
            for topic, value, at in zip(batch["topic"].to_pylist(), batch["value"].to_pylist(), batch["ingest_ts"].cast(pa.int64()).to_pylist())
            for path, kind in dict(fields_of(value, decoder)).items()
        ]
        columns = [pa.array(c) for c in zip(*rows)]
        if not rows:
            continue
        table = pa.table(columns, ["topic", "path", "type", "at"]).group_by(["topic", "path", "type"])
        counts = table.aggregate([("at", "count"), ("at", "min"), ("at", "max")])
        times = [counts[c].cast(pa.timestamp("us", "UTC")) for c in ("at_min", "at_max")]
        result = [counts["topic"], counts["path"], counts["type"], counts["at_count"], *times]
        yield from pa.table(result, ["topic", "path", "type", "records", "first_ingest", "last_ingest"]).to_batches()


def message_fields(records: DataFrame) -> DataFrame:
    """Per topic, field and type: how many records have it, first and last seen when.

    Takes distinct message records.  Every batch is counted where it is read.
    """
    counts = records.select("topic", "value", "ingest_ts").mapInArrow(_count, _COUNTS)
    return counts.groupBy("topic", "path", "type").agg(
        F.sum("records").alias("records"), F.min("first_ingest").alias("first_ingest"), F.max("last_ingest").alias("last_ingest")
    )
