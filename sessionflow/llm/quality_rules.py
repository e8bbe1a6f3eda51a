"""Quality rules learned as boosted trees over document statistics.

Fixed rules drop the plainly broken texts; gradient-boosted trees judge the
rest.  On chosen statistics the trees may only lower a text's score as the
value rises.  The fitted trees are flat arrays, so that a whole batch of
documents walks down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import labelled_sample, map_texts, read_documents, sigmoid, words_of

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
SAMPLE_PER_LABEL = 3000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT, RIDGE = 60, 3, 32, 0.2, 0.5, 1.0
KEEP = 0.3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("word_length", "symbols", "dup_lines", "repeated", "capitals", "marks", "digits", "distinct", "bare_marks")
# Statistics of which more never makes a text better.
NEVER_BETTER = ("symbols", "dup_lines", "repeated", "bare_marks")

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b"!?.,;:'\"()-"


def statistics(text: str) -> tuple[list[int], list[float]]:
    """Exact counts and derived ratios of one text; all are 0 without words.

    A word counts as repeated if it lies in a window of five words that occurs
    twice or more.  A line repeats if it has a word and equals an earlier line.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    copies = len(lines) - len(set(lines))
    windows = list(zip(*(words[k:] for k in range(WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        marks = np.zeros(n + 1, np.int64)
        for at, window in enumerate(windows):
            if found[window] > 1:
                marks[at] += 1
                marks[at + WINDOW] -= 1
        repeated = int((np.cumsum(marks) > 0).sum())
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "surrogatepass"))
    counts = [n, chars, symbols, copies, repeated]
    if not n:
        return counts, [0.0] * len(RATIOS)
    share = lambda kind: (len(joined) - len(joined.translate(None, kind))) / len(joined)
    bare = sum(len(w) == 1 and not w.isalnum() for w in words) / n
    ratios = [chars / n, symbols / chars, copies / len(lines), repeated / n, share(_UPPER), share(_MARKS), share(_DIGITS), len(set(words)) / n ** 0.8, bare]
    return counts, ratios


@dataclass
class Trees:
    """Complete binary trees as arrays [tree, node]; inner nodes first, level by level."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(DEPTH):
            right = x[np.arange(len(x))[:, None], self.feature[trees, node]] > self.cut[trees, node]
            node = 2 * node + 1 + right
        return sigmoid(self.base + self.leaf[trees, node - (2**DEPTH - 1)].sum(axis=1))


def fit_trees(x: np.ndarray, labels: np.ndarray, falling: list[int]) -> Trees:
    """Boost trees on the logistic loss; both classes weigh the same.

    For a feature in ``falling`` a split is used only if its right side does
    not score higher, and the midpoint then bounds everything below either
    side, which makes the whole tree monotone.
    """
    inner = 2**DEPTH - 1
    trees = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), 0.0)
    if not len(x):
        return trees
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)], axis=1)
    weight = np.where(labels == 1, 1 / max(1, (labels == 1).sum()), 1 / max(1, (labels == 0).sum())) * len(x) / 2
    total = np.full(len(x), trees.base)
    value = lambda g, h: -g / (h + RIDGE)

    for t in range(TREES):
        p = sigmoid(total)
        g, h = weight * (p - labels), weight * p * (1 - p)
        node, low, high = np.zeros(len(x), np.int64), {0: -np.inf}, {0: np.inf}
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best = (1e-6, None)
            for f, edges in enumerate(cuts):
                if not len(rows) or not len(edges):
                    continue
                sums = [np.cumsum(np.bincount(binned[rows, f], v[rows], len(edges) + 1)) for v in (g, h)]
                (gl, gt), (hl, ht) = ((s[:-1], s[-1]) for s in sums)
                left, right = (np.clip(value(a, b), low[at], high[at]) for a, b in ((gl, hl), (gt - gl, ht - hl)))
                gain = (gl**2 / (hl + RIDGE) + (gt - gl) ** 2 / (ht - hl + RIDGE) - gt**2 / (ht + RIDGE)) / 2
                allowed = (hl >= LEAST_WEIGHT) & (ht - hl >= LEAST_WEIGHT)
                if f in falling:
                    allowed &= right <= left
                gain = np.where(allowed, gain, 0)
                if gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (left[k] + right[k]) / 2))
            left, right = 2 * at + 1, 2 * at + 2
            low[left] = low[right] = low[at]
            high[left] = high[right] = high[at]
            beyond = np.zeros(len(rows), bool)
            if best[1]:
                f, k, middle = best[1]
                trees.feature[t, at], trees.cut[t, at] = f, cuts[f][k]
                beyond = binned[rows, f] > k
                if f in falling:
                    low[left], high[right] = middle, middle
            node[rows] = np.where(beyond, right, left)
        sums = [np.bincount(node - inner, v, inner + 1) for v in (g, h)]
        leaves = range(inner, 2 * inner + 1)
        trees.leaf[t] = RATE * np.clip(value(*sums), [low[k] for k in leaves], [high[k] for k in leaves])
        total += trees.leaf[t, node - inner]
    return trees


def _measured(texts: list[str]) -> list:
    rows = [statistics(t) for t in texts]
    return [*zip(*(r[0] for r in rows), strict=True), [r[1] for r in rows]]


_COLUMNS = ", ".join(f"{c} long" for c in COUNTS) + ", ratios array<double>"


def train_rules(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Trees:
    """Fit on at most ``per_label`` documents of each quality label."""
    sample = labelled_sample(documents, labels, "quality", F.lit(True), per_label)
    rows = sorted(map_texts(sample, _COLUMNS, lambda: _measured).select("doc_id", "label", "ratios").collect())
    x = np.array([r.ratios for r in rows]).reshape(-1, len(RATIOS))
    return fit_trees(x, np.array([r.label for r in rows]), [RATIOS.index(n) for n in NEVER_BETTER])


def apply_rules(documents: DataFrame, trees: Trees) -> DataFrame:
    """Replace text by its counts, base_failed, score and kept; other columns pass.

    Texts under ten words, or with over a fifth of their words repeated, fail
    the base rules; null and empty texts are among them.
    """

    def start():
        def judge(texts: list[str]) -> list:
            *counts, ratios = _measured(texts)
            return [*counts, trees.score(np.array(ratios))]

        return judge

    rows = map_texts(documents, ", ".join(f"{c} long" for c in COUNTS) + ", score double", start)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= KEEP))


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the quality rules on all stored documents."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    trees = train_rules(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return apply_rules(documents, trees).select("doc_id", *COUNTS, "base_failed", "kept", "score")
