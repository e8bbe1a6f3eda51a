"""Strict message parsing: which messages are events, and their fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionflow.functions import parsing
from sessionflow.functions.parsing import accept_repeated_keys
from sessionflow.operators.events import parse_events, rejected_messages

# Made-up messages for the test: valid ones, then deliberately malformed ones.
GOOD = [
    ('{"userId":"u5","sessionId":"s1","activityType":"view","timestamp":1772409619520}',
     ("u5", "s1", "view", 1772409619520)),
    ('{"userId":"u","sessionId":"s","activityType":"view","timestamp":1,"page":"/"}', ("u", "s", "view", 1)),
    ('{"sessionId":"s","activityType":"view","timestamp":1}', (None, "s", "view", 1)),
    ('{"userId":"u","sessionId":null,"activityType":"view","timestamp":1}', ("u", None, "view", 1)),
    ('  {"activityType":"v\\u00e9","timestamp":5}  \n', (None, None, "vé", 5)),
    ('{"activityType":"","timestamp":0,"x":{"a":[1,{"b":null}]},"y":1.5}', (None, None, "", 0)),
    ('{"activityType":"v","timestamp":3,"x":{"a":1,"a":2},"y":1,"y":"2"}', (None, None, "v", 3)),
    ('{"timestamp":-9223372036854775808,"activityType":" End "}', (None, None, " End ", -(2**63))),
    ('{"activityType":"v","timestamp":9223372036854775807,"userId":"007"}', ("007", None, "v", 2**63 - 1)),
]

BAD = [
    '{"userId":',
    '[{"userId":"u","sessionId":"s","activityType":"view","timestamp":1}]',
    "null",
    '{"userId":77,"sessionId":"s","activityType":"view","timestamp":1}',
    '{"userId":"u","sessionId":"s","timestamp":1}',
    '{"userId":"u","sessionId":"s","activityType":"view"}',
    '{"userId":"u","sessionId":"s","activityType":"view","timestamp":"1"}',
    '{"userId":"u","sessionId":"s","activityType":"view","timestamp":1.0}',
    '{"userId":"u","sessionId":"s","activityType":"view","timestamp":1} x',
    '{"activityType":"view","timestamp":1}]',
    '{"activityType":"view","timestamp":1}{"a":1}',
    "{'activityType':'view','timestamp':1}",
    "",
    "   ",
    '{"activityType":null,"timestamp":1}',
    '{"activityType":"v","timestamp":1e3}',
    '{"activityType":"v","timestamp":9223372036854775808}',
    '{"activityType":"v","timestamp":1,"sessionId":5}',
    '{"activityType":"v","timestamp":1,"userId":true}',
    '{"activityType":["v"],"timestamp":1}',
    None,
]


@pytest.fixture()
def messages(spark):
    rows = [
        ("user-activity", 0, i, None, v, "2026-03-02 00:00:00")
        for i, v in enumerate([g for g, _ in GOOD] + BAD)
    ]
    df = spark.createDataFrame(
        rows, "topic string, kpartition int, koffset long, msg_key string, value string, ts string"
    )
    return df.selectExpr("topic", "kpartition", "koffset", "msg_key", "value", "timestamp(ts) AS ingest_ts")


def test_valid_messages_parse_to_their_fields(messages):
    got = {
        r.koffset: (r.userId, r.sessionId, r.activityType, r.timestamp)
        for r in parse_events(messages).collect()
    }
    assert got == {i: fields for i, (_, fields) in enumerate(GOOD)}


def test_rejected_messages_are_the_rest(messages):
    got = sorted(r.koffset for r in rejected_messages(messages).collect())
    assert got == list(range(len(GOOD), len(GOOD) + len(BAD)))


def test_other_topics_are_not_subscribed(messages):
    assert parse_events(messages, topics=["user-activity-eu"]).count() == 0


def test_union_of_single_topic_subscriptions_equals_the_list(spark, data_dir):
    import os

    from sessionflow.plans.messages import read_subscribed_messages

    folder = os.path.join(data_dir, "odd")
    both = read_subscribed_messages(spark, folder, ["user-activity", "user-activity-eu"])
    one = read_subscribed_messages(spark, folder, ["user-activity"])
    eu = read_subscribed_messages(spark, folder, ["user-activity-eu"])
    def rows(df):
        return sorted(map(repr, df.collect()))

    assert rows(both) == rows(one.unionByName(eu))
    assert read_subscribed_messages(spark, folder, ["ops-heartbeat"]).count() > 0
    assert both.where("topic = 'ops-heartbeat'").count() == 0


def test_broker_records_map_onto_the_message_log(spark):
    from sessionflow.schemas import MESSAGE
    from sessionflow.sources.messages import kafka_records

    # made-up broker record, shaped as Spark's Kafka source delivers it
    raw = spark.createDataFrame(
        [(b"s1", b'{"sessionId":"s1","activityType":"view","timestamp":7}', "user-activity", 3, 42, "2026-03-02 00:00:01")],
        "key binary, value binary, topic string, partition int, offset long, ts string",
    ).selectExpr("key", "value", "topic", "partition", "offset", "timestamp(ts) AS timestamp")
    records = kafka_records(raw)
    assert records.schema == MESSAGE
    (event,) = parse_events(records).collect()
    assert (event.sessionId, event.activityType, event.timestamp, event.kpartition, event.koffset) == (
        "s1", "view", 7, 3, 42
    )


def test_plain_messages_are_read_as_the_parser_reads_them(spark):
    # Made-up texts around the border between plain messages and the rest.
    event = '"userId":"1","sessionId":"s","activityType":"view","timestamp":12'
    plain = ["{%s}" % event, " { %s } \n" % event.replace(":", " : "), '{%s,"userId":null,"timestamp":40}' % event,
             '{"activityType":"é$1","timestamp":-5,"n":0,"b":true,"z":null,"t":"x"}', '{"sessionId":"null","activityType":"","timestamp":1}']
    other = ["{%s,}" % event, "{%s}x" % event, "{%s}\u0085" % event, '{%s,"userId":5}' % event, '{%s,"timestamp":"4"}' % event,
             '{%s,"n":05}' % event, '{"userId":null"","activityType":"a","timestamp":1}', '{"activityType":"a\\u0041","timestamp":0}',
             '{"activityType":"a","timestamp":9999999999999999999}', '{"activityType":"a" "timestamp":1}', "#a\nb\nc\n5", ""]
    texts = accept_repeated_keys(spark.createDataFrame([(t,) for t in plain + other], "value string"))
    parser = F.expr(parsing._EVENT_EXPR.format(value="value", sentinel=parsing._SENTINEL, shape=parsing._OBJECT_SHAPE))
    matches = F.col("value").rlike(parsing._PLAIN_EVENT).alias("plain")
    found = texts.select("value", matches, parser.alias("want"), parsing.parsed_event().alias("got")).collect()
    assert [r.value for r in found if r.plain] == plain
    assert all(r.got == r.want if r.want.valid else not r.got.valid for r in found)
