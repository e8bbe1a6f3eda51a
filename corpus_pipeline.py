"""Turn raw documents into a training mix of subword pieces, stage by stage.

Every stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``.  Columns may have any names beside doc_id,
text and source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import map_texts, read_documents
from sessionflow.llm.mixing import WORDS, mix_sources
from sessionflow.llm.near_duplicates import near_duplicates
from sessionflow.llm.pieces import encode_documents
from sessionflow.llm.quality_model import GOOD, score_quality, train_quality_model
from sessionflow.llm.credentials import redact_secrets
from sessionflow.settings import scratch_path


def _beside(documents: DataFrame) -> DataFrame:
    """The whole row as one column next to its text, so that no names can clash."""
    return documents.select(F.struct("*").alias("row"), "text")


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects.

    The model learns from the labelled ones among the documents at hand.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_quality_model(documents, labels, F.lit(True))
    return score_quality(_beside(documents), model).where(F.col("score") >= GOOD).select("row.*")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every near-duplicate group."""
    kept = near_duplicates(documents).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")


def hide_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark and count the characters again."""
    hidden = redact_secrets(_beside(documents))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return hidden.select(*(new.get(c, F.col("row")[c]).alias(c) for c in documents.columns))


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Draw as many words as there are, sources weighing by the root of their size.

    Large sources lose documents and small ones repeat theirs, at most three
    times: a document appears once for every copy drawn.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0))
    sized = documents.select("doc_id", F.array("source").alias("sources"), size.cast("long").alias("size"))
    totals = sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()
    mixed, _, _ = mix_sources(sized, {r.source: r["size"] ** 0.5 for r in totals})
    drawn = mixed.where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("copies"))
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(drawn.distinct(), "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def to_pieces(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encode every text with the SentencePiece model in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(documents.select("doc_id", "source", "text"), model)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, each on what the last one wrote."""
    documents = read_documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
