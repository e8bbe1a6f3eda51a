"""SimHash fingerprints of texts and the search for fingerprints near each other.

Every occurrence of a word votes with the bits of its hash; the sign of each
bit's total gives the fingerprint, so texts with mostly the same words differ
in few bits.  Near fingerprints are found through block tables: with more
blocks than bits may differ, some blocks must agree, so each choice of blocks
serves as an equality key.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionflow.llm.common import read_documents, saved

BITS = 64
SPACE = r"[\x20\x09-\x0D]+"
# Two 32-bit counters share one long, one for bit k and one for bit k + 32.
_PAIR = 0x0000000100000001


def add_fingerprints(rows: DataFrame, text: str, keys: list[str], name: str = "fingerprint") -> DataFrame:
    """One 64-bit fingerprint per distinct ``keys``: the signed sum of its words' votes.

    Words are the runs of characters other than ASCII white space; a text
    without words has fingerprint 0.  Each text may hold up to 2^31 words.
    """
    words = rows.select(*keys, F.explode_outer(F.split(F.coalesce(text, F.lit("")), SPACE)).alias("word"))
    words = words.withColumn("hash", F.when(F.col("word") != "", F.xxhash64("word")))
    votes = [
        F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(_PAIR))).alias(f"v{k}") for k in range(BITS // 2)
    ]
    totals = words.groupBy(*keys).agg(F.count("hash").alias("words"), *votes)
    low = [F.coalesce(F.col(f"v{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(0)) for k in range(BITS // 2)]
    high = [F.coalesce(F.shiftrightunsigned(f"v{k}", 32), F.lit(0)) for k in range(BITS // 2)]
    set_ = [F.when(2 * v > F.col("words"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0)) for k, v in enumerate(low + high)]
    return totals.select(*keys, reduce(Column.bitwiseOR, set_).alias(name))


def likeness(one: Column, other: Column) -> Column:
    """Share of the bits in which two fingerprints agree."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, rows: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of a query and a row whose fingerprints differ in at most ``radius`` bits.

    Both sides have id and fingerprint.  Equal fingerprints are searched once:
    the result pairs distinct fingerprints with their distance, and the caller
    joins the ids back.  Of ``blocks`` blocks at least ``blocks - radius`` agree
    in any such pair, so every choice of that many blocks makes one table.
    """
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    chosen = [signed(sum(c)) for c in combinations(masks, blocks - radius)]

    def tabled(side: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(k).alias("t"), F.col(name).bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(chosen)]
        distinct = side.select(F.col("fingerprint").alias(name)).distinct()
        return distinct.select(name, F.explode(F.array(*keys)).alias("table"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    pairs = tabled(queries, "query").join(tabled(rows, "found"), "table").where(distance <= radius)
    return pairs.select("query", "found", distance.alias("distance")).distinct()


def near_counts(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """For each distinct fingerprint of ``queries``, how many rows of ``prints`` lie within ``radius`` bits.

    Returns fingerprint and near, which counts rows with the same fingerprint too.
    """
    held = prints.groupBy(F.col("fingerprint").alias("found")).agg(F.count("*").alias("rows"))
    pairs = near_fingerprints(queries, prints, radius)
    return pairs.join(held, "found").groupBy(F.col("query").alias("fingerprint")).agg(F.sum("rows").alias("near"))


def neighbours(ids: DataFrame) -> DataFrame:
    """Add previous_id and next_id, the neighbours in ascending doc_id; the ends are each other's.

    ``ids`` has distinct doc_id and some narrow columns.  Ranges hold about the same
    number of ids however these are spread; only one row per range crosses the edges.
    """
    ranged = saved(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    ends = ranged.groupBy("range").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    order, every = Window.orderBy("range"), Window.partitionBy()
    before = F.coalesce(F.lag("last").over(order), F.max("last").over(every))
    after = F.coalesce(F.lead("first").over(order), F.min("first").over(every))
    ends = ends.select("range", before.alias("before"), after.alias("after"))
    inside = Window.partitionBy("range").orderBy("doc_id")
    placed = ranged.withColumns({"previous_id": F.lag("doc_id").over(inside), "next_id": F.lead("doc_id").over(inside)})
    placed = placed.join(F.broadcast(ends), "range")
    return placed.select(
        *ids.columns,
        F.coalesce("previous_id", "before").alias("previous_id"),
        F.coalesce("next_id", "after").alias("next_id"),
    )


def with_edit(documents: DataFrame) -> DataFrame:
    """Add n_chars, next_id and edited: the text with its last half replaced from the next document.

    Takes doc_id (unique) and text, null being the empty text; other columns are left
    out.  The replacement is as much of the start of the next greater doc_id's text as
    was cut off, or all of it.  The last document is followed by the first, and a
    single one by itself.  Neighbours are found on ids alone, and each text sends its
    neighbour only the part that goes into the edit.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = neighbours(documents.select("doc_id", F.length("text").cast("long").alias("n_chars")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    wanted = placed.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), half.alias("half"))
    parts = documents.join(wanted, "doc_id").select(F.col("for_id").alias("doc_id"), F.left("text", "half").alias("part"))
    rows = documents.join(placed.select("doc_id", "n_chars", "next_id"), "doc_id").join(parts, "doc_id")
    own = F.left("text", (F.col("n_chars") - half).cast("int"))
    return rows.select("doc_id", "next_id", "n_chars", "text", F.concat(own, "part").alias("edited"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all stored documents, how they react to an edit, and near ones.

    The edited text has its last half replaced by as much of the start of the
    next document.  Returns doc_id, n_chars, edited_sha256, both fingerprints
    in hexadecimal, the document's likeness to its edited text (near_edited)
    and to the next document (near_next), and for every document whose id is
    divisible by 20 the number of others within three bits (near_documents;
    null for the rest).
    """
    rows = with_edit(read_documents(spark, folder)).withColumn("edited_sha256", F.sha2("edited", 256))
    both = F.array(*(F.struct(F.lit(k).alias("edit"), F.col(c).alias("text")) for k, c in enumerate(("text", "edited"))))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    prints = add_fingerprints(rows.select(*keys, F.inline(both)), "text", [*keys, "edit"])
    of = lambda k: F.max(F.when(F.col("edit") == k, F.col("fingerprint")))
    prints = saved(prints.groupBy(*keys).agg(of(0).alias("own"), of(1).alias("changed")))
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    asked = F.col("doc_id") % 20 == 0
    own = prints.select("doc_id", F.col("own").alias("fingerprint"))
    near = near_counts(own, own.where(asked)).withColumnRenamed("fingerprint", "own")
    text = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return prints.join(following, "next_id").join(near, "own", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("own").alias("fingerprint"),
        text("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        F.when(asked, F.col("near") - 1).alias("near_documents"),
    )
