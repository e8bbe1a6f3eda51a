"""The raw message log: stored files in batch, files or a broker as a stream.

A message record is identified by (topic, kpartition, koffset); redelivered
copies repeat the whole row.  The log is always read with the declared
:data:`~sessionflow.schemas.MESSAGE` schema, never an inferred one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.schemas import MESSAGE, RECORD_KEY
from sessionflow.settings import DEFAULT_TOPICS

RECORD_COLUMNS = ["topic", "kpartition", "koffset", "value", "ingest_ts"]


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored message log (parquet) with the fixed message schema."""
    return spark.read.schema(MESSAGE).parquet(path)


def stream_glob(path: str) -> str:
    """A path the file stream source accepts whether it names a file or a folder.

    The source only lists folders; a one-entry glob (``parent/{name}``)
    matches either a single stored file or a folder of part files.
    """
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}"


def read_message_files_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Message files arriving in a folder, as a stream; each file is read once.

    The file source records processed files in the query checkpoint, so a
    restarted query never re-reads them.
    """
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def kafka_stream_options(
    bootstrap_servers: str, topics: Iterable[str] = DEFAULT_TOPICS, **extra: str
) -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe to ``topics`` from the earliest offset.

    The query fails if the broker has lost messages; pass failOnDataLoss="false" to go on.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    opts.update(extra)
    return opts


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: Iterable[str] = DEFAULT_TOPICS, **extra: str
) -> DataFrame:
    """Subscribe to broker topics; yields the message log columns.

    Needs the spark-sql-kafka connector on the classpath.  The broker's
    partition, offset and append time become kpartition, koffset, ingest_ts.
    """
    raw = spark.readStream.format("kafka").options(
        **kafka_stream_options(bootstrap_servers, topics, **extra)
    ).load()
    return kafka_records(raw)


def kafka_records(raw: DataFrame) -> DataFrame:
    """Map the Kafka source's columns onto the message log's.

    Broker partition, offset and append time become kpartition, koffset and
    ingest_ts; key and value bytes are read as UTF-8 text.
    """
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kpartition"),
        F.col("offset").cast("long").alias("koffset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def spread_narrow_input(df: DataFrame) -> DataFrame:
    """Spread an input read by fewer tasks than the cluster has cores.

    Parsing JSON is the costliest per-row step.  A large log is read by
    thousands of tasks and is left alone; a log stored as one or two row
    groups would otherwise be parsed by one or two tasks, so it is spread
    round-robin first.  Streaming inputs are left as they arrive.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def subscribe(messages: DataFrame, topics: Iterable[str] | None = DEFAULT_TOPICS) -> DataFrame:
    """Records of the listed topics (all topics when ``topics`` is None).

    The filter sits directly on the scan so it is pushed into the parquet
    reader.  Copies are not removed here; see :func:`distinct_records`.
    """
    if topics is None:
        return messages
    return messages.where(F.col("topic").isin(list(topics)))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per message record: redelivered copies collapse.

    Copies are whole-row identical, so any copy may stand for the record.
    This shuffles on the record key, which spreads evenly (no hot key).
    """
    return messages.dropDuplicates(RECORD_KEY)


def subscribed_records(
    messages: DataFrame, topics: Iterable[str] | None = DEFAULT_TOPICS
) -> DataFrame:
    """Each record of the listed topics once, with its raw value as text."""
    return distinct_records(subscribe(messages, topics).select(*RECORD_COLUMNS))
