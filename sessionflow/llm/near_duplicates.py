"""Near-duplicate documents by MinHash, linked exactly and grouped into components.

Texts are compared as sets of word shingles.  Many universal hash minima are
cut into bands; documents that agree in a band are candidates, a bit sketch of
the minima rejects the hopeless ones, and only pairs whose full sets reach the
threshold are linked.  Components come from alternating large-star and
small-star steps.

Documents with equal sets are folded into one before any pairing.  A band may
still hold a large group of near copies, so pairs are not listed group by
group.  Every document is first tried against its most similar *pivot*, one
document drawn per band.  Documents that end up in one component need no
further comparison; the last step compares all that remain across components,
so no link is lost that joins two of them.  A *parity sketch* rules out most
pairs beforehand: each bit tells whether an odd number of the set's shingles
falls on it, so two sketches never differ in more bits than the sets do in shingles.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import map_texts, read_documents, saved, words_of

# With 32 bands of 4 minima a pair at similarity 0.8 shares a band with
# probability 1 - (1 - 0.8 ** 4) ** 32, all but 5 in 100 million.
BANDS = 32
ROWS_PER_BAND = 4
PIVOT_ROUNDS = 2
# Standard deviations by which a sketch may understate a pair's similarity.
SKETCH_MARGIN = 5.0
# Most ids (8 bytes each) that are broadcast.
BROADCAST_IDS = 4_000_000
# Bits of a parity sketch, as a power of two; it tells sets of up to a few hundred
# shingles apart, and longer ones are left to the minima.
PARITY_BITS = 9
PARITY_WORDS = 2**PARITY_BITS // 64

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are lower-cased over A-Z.  A text with fewer than ``size`` words has
    one shingle, its whole sequence; one without words has none.
    """
    words = words_of(text, lower=True)
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(size, len(words))
    count = len(words) - span + 1
    mixed = np.full(count, span, np.uint64)
    for k in range(span):
        mixed = (mixed ^ hashed[k : k + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Least value of each universal hash ``(a * x + b) >> 32`` over the set."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        block = shingles[at : at + 2048]
        np.minimum(least, (factors[:, None] * block + offsets[:, None]).min(axis=1), out=least)
    return least >> np.uint64(32)


def parity(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch of a set of hashes, as 64-bit numbers."""
    slots = (shingles >> np.uint64(64 - PARITY_BITS)).astype(np.int64)
    odd = np.bincount(slots, minlength=2**PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketcher(size: int, bands: int, rows: int):
    def start():
        rng = np.random.default_rng(20240229)
        factors = rng.integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        offsets = rng.integers(0, 2**63, bands * rows, np.uint64)

        def sketch(texts: list[str]) -> list:
            counts, contents, buckets, bits, parities = [], [], [], [], []
            for text in texts:
                shingles = shingle_set(text, size)
                counts.append(len(shingles))
                contents.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                parities.append(parity(shingles))
                if not len(shingles):
                    buckets.append([])
                    bits.append([])
                    continue
                least = minima(shingles, factors, offsets)
                keys = np.arange(1, bands + 1, dtype=np.uint64) * _MIX
                for column in least.reshape(bands, rows).T:
                    keys = (keys ^ column) * _MIX
                    keys ^= keys >> np.uint64(31)
                buckets.append(keys.view(np.int64))
                packed = np.packbits((least & np.uint64(1)).astype(np.uint8))
                bits.append(np.resize(packed, -(-len(packed) // 8) * 8).view(np.int64))
            return [counts, contents, buckets, bits, parities]

        return sketch

    return start


def _sets(size: int):
    return lambda: lambda texts: [[shingle_set(t, size).tobytes() for t in texts]]


def _intersections(batches):
    import pyarrow as pa

    for batch in batches:
        shared = [
            len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), True))
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("a", "b", "n_a", "n_b")), pa.array(shared, pa.int64())],
            names=["a", "b", "n_a", "n_b", "shared"],
        )


def _sets_of(ids: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """Shingle sets (doc_id, shingles) of the documents named by distinct doc_id.

    These are few beside all documents, so up to a limit their ids go to the
    texts, and beyond it the texts are shuffled to the ids.
    """
    ids = saved(ids)
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return map_texts(documents.join(ids, "doc_id", "left_semi"), "shingles binary", _sets(size))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets share ``percent`` of their union."""
    left = sets.withColumnsRenamed({"doc_id": "a", "shingles": "set_a"})
    right = sets.withColumnsRenamed({"doc_id": "b", "shingles": "set_b"})
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "set_a", "set_b")
    counted = joined.mapInArrow(_intersections, "a long, b long, n_a long, n_b long, shared long")
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return counted.where(100 * F.col("shared") >= percent * union).select("a", "b")


def connected_components(links: DataFrame, max_steps: int = 50) -> DataFrame:
    """Component of every linked id: its least reachable id.

    Returns id and component, without the ids that are their own component.

    ``links`` has columns a and b in any order.  Each step is a large-star
    followed by a small-star and ends in a written table; the result is reached
    when every edge points at its component's least id.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    summary = (F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    edges = saved(edges.distinct())
    before = edges.agg(*summary).first()
    for _ in range(max_steps):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(small.union(least).distinct())
        state = edges.agg(*summary).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {max_steps} steps")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _comparable(one: str, other: str, percent: int, words: int, most: int) -> Column:
    """Sizes and sketches that a pair at the threshold can have.

    Sets that share a part t of their union differ in at most (1 - t) / (1 + t)
    of their summed sizes, and their parity sketches in no more.
    """
    n, m = F.col(f"{one}.n"), F.col(f"{other}.n")
    sized = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    close = (100 + percent) * _distance(one, other, PARITY_WORDS, "parity") <= (100 - percent) * (n + m)
    return sized & close & (_distance(one, other, words) <= most)


def _distance(one: str, other: str, words: int, sketch: str = "bits") -> Column:
    parts = [F.bit_count(F.col(f"{one}.{sketch}")[k].bitwiseXOR(F.col(f"{other}.{sketch}")[k])) for k in range(words)]
    return sum(parts[1:], parts[0])


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union.

    Takes doc_id (unique) and text; other columns, and rows without an id, are ignored.
    Returns doc_id, n_shingles, component_id (the least doc_id reachable over
    links, itself included) and kept (whether it is that one).  Null texts and
    texts without words have no shingles and stay alone.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    minima_used = bands * rows_per_band
    words = -(-minima_used // 64)
    differing = (1 - percent / 100) / 2 * minima_used
    most = int(differing + SKETCH_MARGIN * (differing * (1 - differing / minima_used)) ** 0.5) + 1

    columns = "n_shingles long, content binary, buckets array<long>, bits array<long>, parity array<long>"
    sketched = saved(map_texts(documents, columns, _sketcher(shingle_words, bands, rows_per_band)))
    filled = sketched.where("n_shingles > 0")
    classes = saved(filled.groupBy("content").agg(F.min("doc_id").alias("id")))
    firsts = filled.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    firsts = firsts.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bits", "parity", "buckets")

    in_bands = firsts.select("id", F.explode("buckets").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = in_bands.join(shared.select("bucket"), "bucket")
    members = saved(members.join(firsts.drop("buckets"), "id"))
    sets = saved(_sets_of(members.select(F.col("id").alias("doc_id")).distinct(), documents, shingle_words))

    components = None
    for round_ in range(PIVOT_ROUNDS + 1):
        grouped = members.withColumn("component", F.col("id"))
        if components is not None:
            grouped = members.join(components, "id", "left")
            grouped = grouped.withColumn("component", F.coalesce("component", "id"))
            open_ = grouped.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
            grouped = saved(grouped.join(open_.where("x <> y").select("bucket"), "bucket"))
        apart = F.col("p.component") != F.col("m.component")
        fits = apart & _comparable("p", "m", percent, words, most)
        member = F.struct("id", "n", "bits", "parity", "component")
        drawn = F.xxhash64("id", "bucket", F.lit(round_))
        pivots = grouped.groupBy("bucket").agg(F.min(F.struct(drawn.alias("drawn"), member.alias("p"))).alias("s"))
        pivots = pivots.select("bucket", "s.p")
        rest = grouped.select("bucket", member.alias("m"))
        if round_ < PIVOT_ROUNDS:
            tried = rest.join(pivots, "bucket").where(fits)
            best = F.min(F.struct(_distance("p", "m", words).alias("d"), F.col("p.id").alias("b"), F.col("p.n").alias("n_b")))
            pairs = tried.groupBy(F.col("m.id").alias("a"), F.col("m.n").alias("n_a")).agg(best.alias("s"))
            pairs = pairs.select("a", "s.b", "n_a", "s.n_b")
        else:
            # A bucket's main component is compared with the others, never with itself.
            main = pivots.select("bucket", F.col("p.component").alias("main"))
            others = rest.join(main, "bucket").where("m.component <> main").select("bucket", F.col("m").alias("p"), "main")
            once = (F.col("m.component") == F.col("main")) | (F.col("p.id") < F.col("m.id"))
            pairs = rest.join(others, "bucket").where(fits & once)
            low, high = F.col("p.id") < F.col("m.id"), (F.struct("p.id", "p.n"), F.struct("m.id", "m.n"))
            pairs = pairs.select(F.when(low, high[0]).otherwise(high[1]).alias("x"), F.when(low, high[1]).otherwise(high[0]).alias("y"))
            pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")).distinct()
        links = similar_pairs(pairs, sets, percent)
        if components is not None:
            links = links.union(components.select("id", "component"))
        components = connected_components(links)

    placed = classes.join(components, "id", "left").select("content", F.coalesce("component", "id").alias("component_id"))
    placed = sketched.select("doc_id", "n_shingles", "content").join(placed, "content", "left")
    placed = placed.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return placed.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, over shingles of four words."""
    return near_duplicates(read_documents(spark, folder), shingle_words=4)
