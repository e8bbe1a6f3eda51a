"""Mine hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products, so the best rows are not always the nearest ones.  Every
vector gets one more component that brings all to one length; the score then falls
as the distance grows, and a cover tree fits.  Below a node lie only rows within
its radius, so the node's own score, plus or minus the radius times the length of
the query, bounds all of theirs.  Nodes outside the wanted range of scores are
skipped; the leaves that remain are compared exactly, the most promising first.

Rows are dealt by label and hash, so a label with many rows is spread over tasks.
Each task turns its rows into trees, a batch at a time, and looks up the anchors,
which are sent round in chunks of bounded size.  What a task finds is at most a few
rows for each anchor; Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.common import saved
from sessionflow.settings import scratch_path

# Vector components are scored as whole numbers of this fraction.
UNITS = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95

# Anchors sent to the tasks at once, and queries that a tree answers at once.
ANCHORS_AT_A_TIME, QUERIES_AT_A_TIME = 16_384, 1024
# Children of a node, rows of a leaf, and rows that a task searches.
CHILDREN, LEAF_ROWS, TASK_ROWS = 16, 64, 100_000

_FOUND = "anchor_id long, position int, vec_id long, score long"


def whole_vectors(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of whole ``UNITS``; short ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(UNITS * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    vectors = np.zeros((len(lengths), max(1, lengths.max(initial=0))))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    return vectors


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))


@dataclass
class Queries:
    """Anchors with the range of scores that each looks for, and the best rows so far.

    ``own_label`` tells whether rows of the anchor's label are wanted or all others.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    own_label: bool
    wanted: int
    scores: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.scores = np.full((len(self.ids), self.wanted), -np.inf)
        self.found = np.full((len(self.ids), self.wanted), np.iinfo(np.int64).max)

    def fits(self, which: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (self.labels[which][:, None] == labels) == self.own_label

    def compare(self, which: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score rows exactly for some of the queries and keep the best."""
        scores = self.vectors[which] @ vectors.T
        fits = self.fits(which, labels) & (self.ids[which][:, None] != ids)
        fits &= (scores >= np.maximum(self.least, self.scores[:, -1])[which][:, None]) & (scores <= self.most[which][:, None])
        better = fits.any(axis=1)
        which, fits = which[better], fits[better]
        scores = np.hstack([self.scores[which], np.where(fits, scores[better], -np.inf)])
        found = np.hstack([self.found[which], np.broadcast_to(ids, fits.shape)])
        order = np.lexsort((found, -scores), axis=1)[:, : self.wanted]
        self.scores[which] = np.take_along_axis(scores, order, 1)
        self.found[which] = np.take_along_axis(found, order, 1)


class CoverTree:
    """Rows below nested balls, level by level.

    A node's children are picked one after another, each the row farthest from
    those before, until they cover the node at half its radius or are
    ``CHILDREN``.  So siblings lie farther apart than the radius that covers them.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.longest = np.sqrt(squares.max())
        points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        self.ids, self.labels, self.vectors = ids, labels, vectors
        # Of each level: centre rows, radii, and the position of each node's parent.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        # Of each level: rows of the nodes that are leaves.
        self.leaves: list[dict[int, np.ndarray]] = []
        rows = np.arange(len(ids))
        nodes = [(0, np.linalg.norm(points - points[0], axis=1), rows, 0)]
        while nodes:
            radii = np.array([away.max() for _, away, _, _ in nodes])
            self.levels.append((np.array([n[0] for n in nodes]), radii, np.array([n[3] for n in nodes])))
            self.leaves.append({})
            below = []
            for at, (centre, away, rows, _) in enumerate(nodes):
                if len(rows) <= LEAF_ROWS or radii[at] == 0:
                    self.leaves[-1][at] = rows
                else:
                    below += [(*child, at) for child in self._children(points, centre, away, rows)]
            nodes = below

    @staticmethod
    def _children(points: np.ndarray, centre: int, away: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
        centres, nearest, enough = [centre], np.zeros(len(rows), np.int64), away.max() / 2
        away = away.copy()
        while away.max() > enough and len(centres) < CHILDREN:
            centres.append(rows[away.argmax()])
            new = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            closer = new < away
            away[closer], nearest[closer] = new[closer], len(centres) - 1
        for i, c in enumerate(centres):
            if (inside := nearest == i).any():
                yield c, away[inside], rows[inside]

    def search(self, queries: Queries) -> None:
        """Improve the queries' best rows by the rows of this tree."""
        for at in range(0, len(queries.ids), QUERIES_AT_A_TIME):
            self._search(queries, np.arange(at, min(at + QUERIES_AT_A_TIME, len(queries.ids))))

    def _search(self, queries: Queries, which: np.ndarray) -> None:
        vectors, lengths = queries.vectors[which].T, queries.lengths[which]
        least, most = np.maximum(queries.least, queries.scores[:, -1])[which], queries.most[which]
        open_nodes = np.ones((1, len(which)), bool)
        promising = []
        for (centres, radii, parents), leaves in zip(self.levels, self.leaves, strict=True):
            scores = self.vectors[centres] @ vectors
            # A little more than the radius makes up for rounding.
            slack = (radii[:, None] + 1e-6 * self.longest) * lengths
            bounds = scores + slack
            open_nodes = open_nodes[parents] & (bounds >= least) & (scores - slack <= most)
            for node, rows in leaves.items():
                if open_nodes[node].any():
                    promising.append((bounds[node][open_nodes[node]].max(), len(promising), open_nodes[node], bounds[node], rows))
        for _, _, wanted, bounds, rows in sorted(promising, key=lambda p: (-p[0], p[1])):
            left = which[wanted & (bounds >= queries.scores[which, -1])]
            left = left[queries.fits(left, np.unique(self.labels[rows])).any(axis=1)]
            if len(left):
                queries.compare(left, self.ids[rows], self.labels[rows], self.vectors[rows])


def _search_all(rows: DataFrame, queries: dict) -> DataFrame:
    """Best rows that each task finds for every query, told apart by anchor and position."""
    sent = rows.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = dict(sent.value)
        position, width = given.pop("position"), given["vectors"].shape[1]
        wanted = Queries(**given)
        for batch in batches:
            if batch.num_rows:
                vectors = _widened(whole_vectors(batch.column("embedding")), width)
                if vectors.shape[1] > wanted.vectors.shape[1]:
                    wanted.vectors = _widened(wanted.vectors, vectors.shape[1])
                vectors = _widened(vectors, wanted.vectors.shape[1])
                CoverTree(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), vectors).search(wanted)
        query, place = np.nonzero(wanted.scores > -np.inf)
        scores = np.clip(wanted.scores[query, place], -(2.0**62), 2.0**62).astype(np.int64)
        columns = [wanted.ids[query], position[query].astype(np.int32), wanted.found[query, place], scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "position", "vec_id", "score"])

    return rows.mapInArrow(run, _FOUND)


def _best(found: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "position").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite numbers, one for each ``vec_id``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).dropDuplicates(["vec_id"])


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    Takes vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.  An
    anchor's positives are its best other rows of the same label.  Negatives are the
    best rows of other labels with ``least_percent`` to ``most_percent`` of a
    positive's score.  Equal scores go by vec_id.  Rows without a label or a vector of
    finite numbers take no part; shorter vectors count as filled up with zeros;
    of rows that share a vec_id one takes part.  Scores are exact up to 2^53.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = embeddings.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-embeddings.count() // TASK_ROWS))
    rows = saved(usable_vectors(embeddings).repartitionByRange(tasks, "label", F.xxhash64("vec_id")))
    path = scratch_path(spark, "hard-negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(path)

    anchors = rows.where(is_anchor).toLocalIterator()
    while chunk := list(islice(anchors, ANCHORS_AT_A_TIME)):
        ids = np.array([r.vec_id for r in chunk])
        labels = np.array([r.label for r in chunk])
        vectors = whole_vectors(pa.array([r.embedding for r in chunk], pa.list_(pa.float64())))
        everything = {"least": np.full(len(ids), -np.inf), "most": np.full(len(ids), np.inf), "position": np.zeros(len(ids), np.int32)}
        near = _search_all(rows, {"ids": ids, "labels": labels, "vectors": vectors, "own_label": True, "wanted": positives} | everything)
        # At most a few positives for each anchor of this chunk.
        pairs = _best(near, positives).select("anchor_id", "rank", "vec_id", "score").toPandas()
        place = np.argsort(ids)
        anchor = place[np.searchsorted(ids, pairs.anchor_id, sorter=place)]
        score = pairs.score.to_numpy(np.int64)
        queries = {
            "ids": ids[anchor], "labels": labels[anchor], "vectors": vectors[anchor], "position": pairs["rank"].to_numpy(np.int32),
            "least": -(-least_percent * score // 100).astype(np.float64), "most": (most_percent * score // 100).astype(np.float64),
            "own_label": False, "wanted": negatives,
        }
        found = _best(_search_all(rows, queries), negatives)
        known = spark.createDataFrame(pairs.rename(columns={"rank": "position", "vec_id": "positive_id", "score": "positive_score"}))
        found = found.join(F.broadcast(known), ["anchor_id", "position"])
        found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        found.select(*[f.split()[0] for f in columns.split(", ")]).write.mode("append").parquet(path)
    return spark.read.schema(columns).parquet(path)
