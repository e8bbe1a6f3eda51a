"""Find toxic documents with a string-kernel support vector machine.

Two runs of up to three words are alike if they share subsequences of three
characters, close together but not necessarily adjacent; that tolerates inserted
characters, misspellings and endings.  A document is as toxic as its worst run.

Labels exist for documents only.  Toxic examples are *witnesses*: runs that are
in toxic documents far more often than chance allows, chosen greedily so that
few runs explain many toxic documents.  A quotation in a clean document does not
clear them.  Clean examples are the other runs of clean documents.

The kernel is the inner product of weighted subsequence counts, so the sum over
all Nystrom landmarks collapses into one weight per subsequence.  Scoring
is a table lookup, whatever the number of landmarks, and running totals over a
text give the sums of all its runs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import punctuation

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import labelled_sample, map_texts, read_documents, saved, sigmoid
from sessionflow.llm.quality_model import held_out

# Most labelled documents of either class that the machine is fitted on.
SAMPLE_PER_LABEL = 1500
# Words of clean sentences used at first, and the worst mistakes added per round.
CLEAN_WORDS, MISTAKES, ROUNDS = 4000, 1000, 3
LANDMARKS = 600
LEAST_WITNESSED = 3
RUN_WORDS = 3
# Runs that chance alone may make witnesses, over all runs.
CHANCE = 0.05
TOXIC = 0.7

# Offsets of a subsequence's second and third character; each gap costs half.
GAPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
_SYMBOLS = 64
_SPELLED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")


def words_in(text: str) -> list[str]:
    """The lower-cased words in order, without punctuation at their ends.

    Four or more single characters in a row are one spelled-out word.
    """
    text = _SPELLED.sub(lambda m: m[0].replace(" ", ""), text.lower())
    return [w for w in (w.strip(punctuation) for w in text.split()) if w]


def runs_in(text: str) -> set[str]:
    """Distinct runs of one to ``RUN_WORDS`` words."""
    words = words_in(text)
    return {" ".join(words[i : i + n]) for n in range(1, RUN_WORDS + 1) for i in range(len(words) - n + 1)}


def _symbols(joined: str) -> np.ndarray:
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    symbols = np.where(codes < 128, 28, 29 + codes % 35)
    symbols[(codes == 0) | (codes == 32)] = 0
    letters = (codes >= 97) & (codes <= 122)
    symbols[letters] = codes[letters] - 96
    symbols[(codes >= 48) & (codes <= 57)] = 27
    return symbols


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence key and weight of every gapped triple.

    Word ends count as characters.  Each word's weights have length 1.
    """
    symbols = _symbols("".join(f" {w} " for w in words))
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    parts = []
    for second, third in GAPS:
        n = max(0, len(symbols) - third)
        inside = owner[:n] == owner[third:]
        key = (symbols[:n] * _SYMBOLS + symbols[second : second + n]) * _SYMBOLS + symbols[third:]
        parts.append((owner[:n][inside], key[inside], np.full(inside.sum(), 0.5 ** (third - 2))))
    rows, keys, weights = (np.concatenate(p) for p in zip(*parts, strict=True))
    norm = np.sqrt(np.bincount(rows, weights**2, len(words)))
    return rows, keys, weights / norm[rows]


@dataclass
class WordMachine:
    """Weight of each subsequence, the offset, and the curve from margins to probabilities."""

    table: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.empty(0)
        rows, keys, weights = subsequences(words)
        return np.bincount(rows, weights * self.table[keys], len(words)) + self.offset

    def worst(self, texts: list[str]) -> np.ndarray:
        """Highest margin of a run of words in each text; the lowest possible for no words."""
        held = [words_in(t) for t in texts]
        words = [w for h in held for w in h]
        worst = np.full(len(texts), -10.0)
        if not words:
            return worst
        owner = np.repeat(np.arange(len(texts)), [len(h) for h in held])
        symbols = _symbols(f" {' '.join(words)} ")
        ends = np.cumsum([0, *(len(w) + 1 for w in words)])
        totals = {third: np.zeros(len(symbols) + 1) for _, third in GAPS}
        for second, third in GAPS:
            n = max(0, len(symbols) - third)
            key = (symbols[:n] * _SYMBOLS + symbols[second : second + n]) * _SYMBOLS + symbols[third:]
            totals[third][1 : n + 1] += self.table[key] * 0.5 ** (third - 2)
        totals = {third: np.cumsum(t) for third, t in totals.items()}
        for n in range(1, min(RUN_WORDS, len(words)) + 1):
            inside = owner[: len(words) - n + 1] == owner[n - 1 :]
            first, last = ends[:-n][inside], ends[n:][inside]
            found, norm = np.zeros(len(first)), np.zeros(len(first))
            for third, total in totals.items():
                stop = np.maximum(first, last - third + 1)
                found += total[stop] - total[first]
                norm += (third - 1) * 0.25 ** (third - 2) * (stop - first)
            np.maximum.at(worst, owner[n - 1 :][inside], np.round(found / np.sqrt(norm) + self.offset, 9))
        return worst

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.shift)


def fit_machine(toxic: list[str], clean: list[str], landmarks: int = LANDMARKS, cost: float = 10.0) -> WordMachine:
    """Squared-hinge support vector machine over Nystrom features, solved by Newton steps.

    Landmarks are the first toxic and the last clean words.
    """
    chosen = [*toxic[: landmarks // 2], *clean[-(landmarks - min(len(toxic), landmarks // 2)) :]]
    rows, keys, weights = subsequences(chosen)
    used, column = np.unique(keys, return_inverse=True)
    place = np.full(_SYMBOLS**3, len(used))
    place[used] = np.arange(len(used))
    basis = np.zeros((len(used) + 1, len(chosen)))
    np.add.at(basis, (column, rows), weights)
    values, vectors = np.linalg.eigh(basis.T @ basis)
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])

    def features(words: list[str]) -> np.ndarray:
        found = []
        for at in range(0, len(words), 256):
            part = words[at : at + 256]
            r, k, v = subsequences(part)
            dense = np.zeros((len(part), len(used) + 1))
            np.add.at(dense, (r, place[k]), v)
            found.append(dense @ basis @ root)
        return np.concatenate(found)

    x = features([*toxic, *clean])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    weight = cost * np.repeat([(len(clean) / len(toxic)) ** 0.5, 1.0], [len(toxic), len(clean)])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        active = y * (x @ w) < 1
        scaled = x[active] * weight[active, None]
        new = np.linalg.solve(ridge + scaled.T @ x[active], scaled.T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    table = np.zeros(_SYMBOLS**3, np.float32)
    table[used] = basis[:-1] @ (root @ w[:-1])
    return WordMachine(table, float(w[-1]))


def witnesses(held: dict[str, set[int]], least: int = LEAST_WITNESSED) -> list[str]:
    """Few words that explain many toxic documents, most telling first.

    ``held`` has the toxic documents of each suspected run of words.  A run must add ``least`` documents that no word before it explains; then
    every word at least half as frequent as the rarest of these joins them.
    """
    left, chosen = {w: set(d) for w, d in held.items()}, []
    while left:
        word = max(left, key=lambda w: (len(left[w]), -w.count(" "), w))
        new = left.pop(word)
        if len(new) < least:
            break
        chosen.append(word)
        left = {w: d - new for w, d in left.items() if len(d - new) >= least}
    rarest = min((len(held[w]) for w in chosen), default=0)
    known = lambda run: any(f" {w} " in f" {run} " for w in chosen)
    return chosen + sorted((w for w in held if not known(w) and 2 * len(held[w]) >= rarest + 2 * least), key=lambda w: (-len(held[w]), w))


def _evidence(share: float) -> Column:
    """Log-likelihood ratio of a run's toxic share against the share of toxic documents.

    Chance exceeds it with a probability of at most its negative exponential.
    """
    if not 0 < share < 1:
        return F.lit(0.0)
    toxic = F.col("yes") / (F.col("yes") + F.col("no"))
    clean = F.when(F.col("no") > 0, F.col("no") * F.ln((1 - toxic) / (1 - share))).otherwise(0.0)
    return F.when(toxic > share, F.col("yes") * F.ln(toxic / share) + clean).otherwise(0.0)


def without_phrases(runs: DataFrame, phrases: list[str]) -> DataFrame:
    """The distinct ``run`` values that contain none of the phrases as whole words."""
    words = F.split("run", " ")
    parts = [F.array_join(F.slice(words, i + 1, n), " ") for n in range(1, RUN_WORDS + 1) for i in range(RUN_WORDS - n + 1)]
    listed = runs.sparkSession.createDataFrame([(p,) for p in phrases], "part string")
    # As many phrases as the bounded sample has.
    holding = runs.select("run", F.explode(F.array(*parts)).alias("part")).join(F.broadcast(listed), "part", "left_semi")
    return runs.join(holding.select("run"), "run", "left_anti")


def train_toxicity(documents: DataFrame, labels: DataFrame, training: Column, per_label: int = SAMPLE_PER_LABEL) -> WordMachine:
    """Fit on at most ``per_label`` documents of each toxicity label.

    ``training`` is a condition on ``doc_id``.  Without a witness or without a
    clean word there is nothing to learn, and every text scores near 0.
    """
    sample = saved(labelled_sample(documents, labels, "toxic", training, per_label).dropDuplicates(["text"]))
    runs = map_texts(sample, "runs array<string>", lambda: lambda texts: [[list(runs_in(t)) for t in texts]], at_a_time=64)
    runs = runs.select("doc_id", "label", F.explode("runs").alias("run"))
    counts = saved(runs.groupBy("run").agg(F.sum("label").alias("yes"), F.sum(1 - F.col("label")).alias("no")))
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    suspects = F.broadcast(counts.where(f"yes >= {LEAST_WITNESSED}").where(_evidence(share) > np.log(max(1, counts.count()) / CHANCE)).select("run"))
    held: dict[str, set[int]] = {}
    for row in runs.where("label = 1").join(suspects, "run").select("run", "doc_id").collect():
        held.setdefault(row.run, set()).add(row.doc_id)
    toxic = witnesses(held)
    clean_words = saved(without_phrases(counts.where("no > 0"), toxic).select(F.col("run").alias("word")))
    clean = [r.word for r in clean_words.orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS).collect()]
    if not toxic or not clean:
        return WordMachine(np.zeros(_SYMBOLS**3, np.float32), shift=-5.0)

    machine = fit_machine(toxic, clean)
    for _ in range(ROUNDS):
        margins = map_texts(clean_words.withColumn("text", F.col("word")), "margin double", lambda m=machine: lambda w: [m.margins(w)])
        mistakes = {r.word for r in margins.orderBy(F.desc("margin"), "word").limit(MISTAKES).collect()}
        clean = [w for w in clean if w not in mistakes] + sorted(mistakes)
        machine = fit_machine(toxic, clean)
    return calibrated(machine, map_texts(sample, "margin double", lambda: lambda t: [machine.worst(t)]).collect())


def calibrated(machine: WordMachine, scored: list) -> WordMachine:
    """Fit the logistic curve from a document's margin to the probability of its label."""
    x = np.array([[r.margin, 1.0] for r in scored])
    y = np.array([float(r.label) for r in scored])
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ w)
        slope = (weight * p * (1 - p))[:, None]
        w = w - np.linalg.solve(x.T @ (slope * x) + 0.1 * np.eye(2), x.T @ (weight * (p - y)) + 0.1 * w)
    return WordMachine(machine.table, machine.offset, float(w[0]), float(w[1]))


def score_toxicity(documents: DataFrame, machine: WordMachine) -> DataFrame:
    """Replace text by score, the probability (0 to 1) that the text is toxic.

    Other columns pass through.  Texts without words, null ones too, score near 0.
    """
    start = lambda: lambda texts: [machine.probabilities(machine.worst(texts))]
    return map_texts(documents, "score double", start, at_a_time=128)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all stored documents; a third of the ids is held out from training."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_toxicity(documents, train_toxicity(documents, labels, ~held_out(3, 1)))
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", predicted)
