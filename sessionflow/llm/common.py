"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sessionflow.settings import ensure_checkpoint_dir

# Rows of a text column that a task turns into Python strings at a time.
TEXTS_AT_A_TIME = 512

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def words_of(text: str, lower: bool = False) -> list[bytes]:
    """The text's runs of characters other than ASCII white space, as UTF-8."""
    raw = text.encode("utf-8", "surrogatepass")
    return (raw.translate(_LOWER) if lower else raw).split()


def saved(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder so that nothing before is rerun."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def map_texts(
    rows: DataFrame,
    columns: str,
    start: Callable[[], Callable[[list[str]], list]],
    text: str = "text",
    at_a_time: int = TEXTS_AT_A_TIME,
) -> DataFrame:
    """Replace the text column by ``columns`` (DDL) computed from it in Arrow batches.

    ``start`` runs once in every task and returns the function that takes a
    list of texts (null as the empty text) and returns one list or array per
    new column.  The other columns pass through.
    """
    kept = [f for f in rows.schema.fields if f.name != text]
    added = StructType.fromDDL(columns)
    types = [to_arrow_type(f.dataType) for f in added.fields]
    names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, at_a_time):
                part = batch.slice(at, at_a_time)
                texts = ["" if t is None else t for t in part.column(text).to_pylist()]
                arrays = [pa.array(c, t) for c, t in zip(compute(texts), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + arrays, names=names
                )

    return rows.mapInArrow(run, StructType(kept + added.fields))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, training: object, per_label: int
) -> DataFrame:
    """Texts of at most ``per_label`` labelled rows for each of the labels 0 and 1.

    The choice follows a hash of the id, so reruns agree.  ``training`` is the
    condition that a row's ``doc_id`` must meet.  Returns doc_id, label, text;
    the sample's ids are broadcast, which ``per_label`` bounds.
    """
    rows = labels.where(training).where(F.col("doc_id").isNotNull())
    rows = rows.select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id", F.lit(label))
    ids = [rows.where(F.col("label") == v).orderBy(order, "doc_id").limit(per_label) for v in (0, 1)]
    picked = F.broadcast(ids[0].unionByName(ids[1]))
    return documents.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "label", "text")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30.0, 30.0)))
