"""JSON rendering of records with nulls kept (never omitted)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_text(*cols: str | Column) -> Column:
    """One JSON object holding the given columns under their own names."""
    return F.to_json(F.struct(*cols), _KEEP_NULLS)
