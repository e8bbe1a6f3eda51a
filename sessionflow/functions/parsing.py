"""Strict parsing of activity messages into typed events.

A message is a valid event when it is exactly one JSON object (white space
around it allowed) whose ``activityType`` is a JSON string, whose
``timestamp`` is a JSON integer that fits in 64 bits, and whose ``userId``
and ``sessionId`` are each a JSON string, JSON null or absent.  Other fields
are ignored whatever their type.  Anything else -- truncated text, arrays,
``null``, numeric ids, quoted or fractional timestamps, trailing text,
single quotes, empty or null values -- is invalid and never fails a job.

Spark's ``from_json`` is too lenient for this (it coerces numbers to strings
and accepts trailing text), so the value is parsed into a VARIANT and each
field's JSON type is checked with ``schema_of_variant``.  The message is
wrapped as ``[value, "<sentinel>"]`` before parsing: the variant parser stops
after the first complete JSON value, so trailing text either breaks the
parse or leaves the sentinel out of the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Closes the wrapper array; a valid message leaves it as the second element.
_SENTINEL = "sessionflow:end-of-message:4f1c9a7e"

# The four event fields, each kept as a VARIANT so its JSON type can be checked.
_OBJECT_SHAPE = "struct<userId:variant,sessionId:variant,activityType:variant,timestamp:variant>"

# One parse per message: the parsed value (p) and its object's fields (o) are
# bound once as lambda variables, so no check re-parses the text even when
# the optimizer copies the expression into a filter.
_EVENT_EXPR = """
transform(array(try_parse_json(concat('[', {value}, ',"{sentinel}"]'))), p ->
  transform(array(try_variant_get(p, '$[0]', '{shape}')), o ->
    named_struct(
      'valid', p IS NOT NULL AND coalesce(
          variant_get(p, '$[1]', 'string') = '{sentinel}'
          AND variant_get(p, '$[2]') IS NULL
          AND o IS NOT NULL
          AND schema_of_variant(o.activityType) = 'STRING'
          AND schema_of_variant(o.timestamp) = 'BIGINT'
          AND coalesce(schema_of_variant(o.userId) IN ('STRING', 'VOID'), true)
          AND coalesce(schema_of_variant(o.sessionId) IN ('STRING', 'VOID'), true),
        false),
      'userId', try_variant_get(o.userId, '$', 'string'),
      'sessionId', try_variant_get(o.sessionId, '$', 'string'),
      'activityType', try_variant_get(o.activityType, '$', 'string'),
      'timestamp', try_variant_get(o.timestamp, '$', 'bigint')
    )
  )[0]
)[0]
"""

# A flat object whose event fields have the right types and whose strings hold no
# escapes.  Groups: userId, sessionId, activityType (each with its opening quote, or
# null), timestamp.  Of repeated keys the last one counts, as in the parser.
_SPACE = r"[ \t\r\n]*+"
_TEXT = r'"[^"\\\x00-\x1f]*+'
_ID = rf'(null(?!")|{_TEXT}(?="))"?'
_PLAIN_FIELD = "|".join(
    [
        rf'"userId"{_SPACE}:{_SPACE}{_ID}',
        rf'"sessionId"{_SPACE}:{_SPACE}{_ID}',
        rf'"activityType"{_SPACE}:{_SPACE}({_TEXT})"',
        rf'"timestamp"{_SPACE}:{_SPACE}(-?[1-9][0-9]{{0,17}}+)',
        rf'(?!"(?:userId|sessionId|activityType|timestamp)"){_TEXT}"{_SPACE}:{_SPACE}'
        rf'(?:{_TEXT}"|-?[1-9][0-9]{{0,17}}+|0|true|false|null)',
    ]
)
_PLAIN_EVENT = rf'\A{_SPACE}\{{(?:{_SPACE}(?:{_PLAIN_FIELD}){_SPACE}(?:,(?={_SPACE}")|(?=\}}))){{1,30}}+\}}{_SPACE}\z'

# Most messages are plain, and one match reads them many times faster than the parser
# and its type checks.  A match is replaced by its fields, one a line; it starts with a
# brace or white space, so the text changes exactly when it matches.
_PLAIN_FIRST_EXPR = """
transform(array(regexp_replace({value}, r'{pattern}', '#$1\\n$2\\n$3\\n$4')), m ->
  transform(array(if(m <> {value}, split(substr(m, 2), '\\n'), null)), f ->
    if(f[2] <> '' AND f[3] <> '',
      named_struct(
        'valid', true,
        'userId', if(startswith(f[0], '"'), substr(f[0], 2), null),
        'sessionId', if(startswith(f[1], '"'), substr(f[1], 2), null),
        'activityType', substr(f[2], 2),
        'timestamp', try_cast(f[3] AS bigint)
      ),
      {parsed}
    )
  )[0]
)[0]
"""

EVENT_STRUCT_FIELDS = ["valid", "userId", "sessionId", "activityType", "timestamp"]


def accept_repeated_keys(records: DataFrame) -> DataFrame:
    """The records, in a session whose parser lets ignored fields repeat their keys.

    A streaming query runs its micro-batches in a session of its own, so this
    has to be asked of the records that are parsed, not of the active session.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return records


def parsed_event(value_col: str = "value") -> Column:
    """Struct (valid, userId, sessionId, activityType, timestamp) of a message.

    The records need :func:`accept_repeated_keys` first.

    ``valid`` applies the strict rule above; the four fields are meaningful
    only when it is true.  Null and malformed values give ``valid = false``.
    """
    parsed = _EVENT_EXPR.format(value=f"`{value_col}`", sentinel=_SENTINEL, shape=_OBJECT_SHAPE)
    return F.expr(_PLAIN_FIRST_EXPR.format(value=f"`{value_col}`", pattern=_PLAIN_EVENT, parsed=parsed))


def valid_events_only(value_col: str = "value") -> Column:
    """Generator expression: the parsed event of a valid message, nothing otherwise.

    Used with ``select(..., valid_events_only())``; as a generator it keeps
    the parse in one place (filters are not copied into it).
    """
    return F.inline(F.filter(F.array(parsed_event(value_col)), lambda e: e["valid"]))


# Like an event, but ids may be integers, and the time may be digits in quotes or
# have a fraction of zeros.  A number with an exponent is a DOUBLE and stays out.
_REPAIRED_EXPR = """
transform(array(try_parse_json(concat('[', {value}, ',"{sentinel}"]'))), p ->
  transform(array(try_variant_get(p, '$[0]', '{shape}')), o ->
    named_struct(
      'valid', p IS NOT NULL AND coalesce(
          variant_get(p, '$[1]', 'string') = '{sentinel}'
          AND variant_get(p, '$[2]') IS NULL
          AND o IS NOT NULL
          AND schema_of_variant(o.activityType) = 'STRING'
          AND coalesce(schema_of_variant(o.userId) IN ('STRING', 'VOID', 'BIGINT'), true)
          AND coalesce(schema_of_variant(o.sessionId) IN ('STRING', 'VOID', 'BIGINT'), true),
        false),
      'userId', try_variant_get(o.userId, '$', 'string'),
      'sessionId', try_variant_get(o.sessionId, '$', 'string'),
      'activityType', try_variant_get(o.activityType, '$', 'string'),
      'timestamp', CASE
          WHEN schema_of_variant(o.timestamp) = 'BIGINT' THEN try_variant_get(o.timestamp, '$', 'bigint')
          WHEN schema_of_variant(o.timestamp) = 'STRING'
            AND translate(try_variant_get(o.timestamp, '$', 'string'), '0123456789', '') IN ('', '-')
          THEN try_cast(try_variant_get(o.timestamp, '$', 'string') AS bigint)
          WHEN schema_of_variant(o.timestamp) LIKE 'DECIMAL%'
          THEN try_cast(regexp_extract(try_variant_get(o.timestamp, '$', 'string'), '^(-?[0-9]+)([.]0*)?$', 1) AS bigint)
        END
    )
  )[0]
)[0]
"""


def repaired_event(value_col: str = "value") -> Column:
    """Struct of a message with harmless type slips mended; null if others remain."""
    event = F.expr(_REPAIRED_EXPR.format(value=f"`{value_col}`", sentinel=_SENTINEL, shape=_OBJECT_SHAPE))
    whole = F.filter(F.array(event), lambda e: e["valid"] & e["timestamp"].isNotNull())
    return F.get(whole, F.lit(0))
