"""Frequent sequences of activities, with others in between.

Paths are shortened before they are searched.  A sequence that a path contains has an
earliest place there, and an entry at which no sequence of the wanted length has its
earliest end can go without losing any.  What is left of a path depends on the number of
frequent types, not on its length, so a session with millions of runs costs little.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from fractions import Fraction
from math import ceil

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.users import written_once

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shortened(path: Sequence[str], types: Sequence[str], length: int) -> list[str]:
    """The part of ``path`` that holds all its sequences of up to ``length`` of the types."""
    # For each type, the shortest sequence whose earliest end lies at or after the
    # type's last entry; one more entry of the type makes it longer by one.
    since = dict.fromkeys(types, 0)
    kept = []
    for entry in path:
        if entry not in since:
            continue
        shortest = since[entry] + 1
        if shortest > length:
            continue
        kept.append(entry)
        for other, least in since.items():
            if shortest < least:
                since[other] = shortest
        since[entry] = shortest
    return kept


def frequent_sequences(paths: DataFrame, min_share: float, max_length: int) -> DataFrame:
    """Sequences of 2 to ``max_length`` types contained in ``min_share`` of all paths or more.

    ``paths`` has one array column ``path`` per session.  Returns sequence and sessions.
    """
    paths = written_once(paths.select("path"))
    total = paths.count()
    least = max(ceil(Fraction(str(min_share)) * total), 1)
    per_type = paths.select(F.explode(F.array_distinct("path")).alias("type")).groupBy("type").count()
    # At most (types per session) / min_share of them.
    types = [r.type for r in per_type.where(F.col("count") >= least).collect()]

    @F.pandas_udf("array<string>")
    def shorten(column: pd.Series) -> pd.Series:
        return column.map(lambda path: shortened(path, types, max_length))

    short = paths.select(F.transform(shorten("path"), lambda t: F.array(t)).alias("sequence"))
    # Half a session below the least number, so that rounding cannot leave out an exact share.
    span = PrefixSpan(minSupport=(least - 0.5) / max(total, 1), maxPatternLength=max_length)
    found = span.findFrequentSequentialPatterns(short)
    return found.where(F.size("sequence") >= 2).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("sessions"))
