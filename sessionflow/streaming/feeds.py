"""Per-batch monitoring feeds computed while streaming.

Every micro-batch adds its records' keys, validity and batchId to a log and
counts the batches it touched anew from there.  So a record counts however late
it comes, redelivered copies count once, and the newest batches are never held
back.  Both tables are only appended to, which makes a redone micro-batch
harmless: copies are dropped, and a batch's greatest count is its latest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sessionflow.functions.status import batch_of
from sessionflow.operators.events import with_validity
from sessionflow.schemas import RECORD_KEY
from sessionflow.settings import BATCH_MS, DEFAULT_TOPICS
from sessionflow.sources.messages import RECORD_COLUMNS, subscribe


def batch_validity_stream(
    messages: DataFrame,
    root: str,
    topics: Iterable[str] | None = DEFAULT_TOPICS,
    batch_ms: int = BATCH_MS,
) -> DataStreamWriter:
    """Keep counts of valid and dropped records per ingest micro-batch under ``root``.

    ``root`` is a folder that every executor can reach; it also holds the
    checkpoint.  Start the returned writer with any trigger, and read the counts
    with ``read_batch_validity``.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        records = with_validity(batch.select(*RECORD_KEY, "value", "ingest_ts")).select(
            *RECORD_KEY, F.col("valid").cast("int").alias("valid"), batch_of(F.col("ingest_ts"), batch_ms).alias("batchId")
        )
        records.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(f"{root}/records")

        log = spark.read.parquet(f"{root}/records")
        touched = log.where(F.col("epoch") == epoch_id).select("batchId").distinct()
        least, most = touched.agg(F.min("batchId"), F.max("batchId")).first()
        if least is None:
            return
        # The bounds let the scan skip files of other times.
        known = log.where(F.col("batchId").between(least, most)).join(touched, "batchId", "left_semi")
        known = known.groupBy("batchId", *RECORD_KEY).agg(F.max("valid").alias("valid"))
        counts = known.groupBy("batchId").agg(F.sum("valid").alias("valid"), F.sum(1 - F.col("valid")).alias("dropped"))
        counts.write.mode("append").parquet(f"{root}/counts")

    stream = subscribe(messages, topics).writeStream.foreachBatch(process)
    return stream.option("checkpointLocation", f"{root}/checkpoint")


def subscribed_records_stream(
    messages: DataFrame, root: str, topics: Iterable[str] | None = DEFAULT_TOPICS
) -> DataStreamWriter:
    """Append each record of the listed topics, its value as text, to files under ``root``.

    The sink notes the files of every finished micro-batch, so none counts twice
    after a restart.  Redelivered records are copied as they come;
    :func:`~sessionflow.sources.messages.distinct_records` drops them when reading.
    """
    writer = subscribe(messages, topics).select(*RECORD_COLUMNS).writeStream.format("parquet")
    return writer.option("path", f"{root}/messages").option("checkpointLocation", f"{root}/checkpoint")


def read_batch_validity(spark: SparkSession, root: str) -> DataFrame:
    """The latest counts: batchId, valid and dropped."""
    counts = spark.read.schema("batchId long, valid long, dropped long").parquet(f"{root}/counts")
    latest = F.max(F.struct((F.col("valid") + F.col("dropped")).alias("records"), "valid", "dropped"))
    return counts.groupBy("batchId").agg(latest.alias("c")).select("batchId", "c.valid", "c.dropped")
