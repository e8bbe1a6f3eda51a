"""Judge text quality with attention over passages.

A document is a bag of passages of which only the whole bag has a label.  Each
passage is encoded from its byte frequencies and word statistics, a gated
attention layer learns which passages decide, and the weighted sum of the
encodings is scored.  Passages are equally long in every text, so that their
statistics compare.  Training is small enough for the driver: a sample of
labelled documents, bounded in number and in passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionflow.llm.common import labelled_sample, map_texts, read_documents, saved, sigmoid, words_of

PASSAGE_WORDS = 100
# Passages that are encoded at a time; longer texts are summed up over several blocks.
BLOCK = 4096
# Most labelled documents of either class that the model is fitted on, and the
# passages of a class after which no further document is taken.
SAMPLE_PER_LABEL = 1500
SAMPLE_PASSAGES = 64 * SAMPLE_PER_LABEL
FEATURES = 132
HIDDEN, STEPS, RATE, DECAY = 12, 400, 0.02, 1e-4
GOOD = 0.3


def passage_blocks(text: str) -> Iterator[np.ndarray]:
    """One row of features per passage, in blocks; the passages cover the whole text.

    128 square roots of byte shares (bytes above 127 fold onto the lower half's
    control codes), then the shares of distinct words and of distinct word
    pairs, the mean word length and the words' number, all scaled to about 1.
    A text without words is one passage of zeros.
    """
    words = words_of(text)
    count = max(1, -(-len(words) // PASSAGE_WORDS))
    for first in range(0, count, BLOCK):
        rows = np.zeros((min(BLOCK, count - first), FEATURES))
        for k, row in enumerate(rows, first):
            part = words[k * PASSAGE_WORDS : (k + 1) * PASSAGE_WORDS]
            if not part:
                continue
            raw = np.frombuffer(b" ".join(part), np.uint8)
            shares = np.bincount(np.where(raw < 128, raw, raw & 31), minlength=128) / len(raw)
            pairs = len(set(zip(part, part[1:], strict=False))) / max(1, len(part) - 1)
            row[:128] = np.sqrt(shares)
            row[128:] = len(set(part)) / len(part), pairs, len(raw) / len(part) / 10, len(part) / PASSAGE_WORDS
        yield rows


def passages(text: str) -> np.ndarray:
    """The features of all passages of a text."""
    return np.concatenate(list(passage_blocks(text)))


def _filled_blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Passages of many texts and the number of each one's text, about a block at a time."""
    held, owners, size = [], [], 0
    for k, text in enumerate(texts):
        for rows in passage_blocks(text):
            held.append(rows)
            owners.append(np.full(len(rows), k))
            size += len(rows)
            if size >= BLOCK:
                yield np.concatenate(held), np.concatenate(owners)
                held, owners, size = [], [], 0
    if held:
        yield np.concatenate(held), np.concatenate(owners)


@dataclass
class PassageModel:
    """Gated attention over passages: weights of the encoder, the gate and the head."""

    weights: dict[str, np.ndarray]

    def attend(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encoding, focus, gate and attention logit of each passage."""
        w = self.weights
        encoded = np.tanh(x @ w["encode"] + w["bias"])
        focus, gate = np.tanh(encoded @ w["focus"]), sigmoid(encoded @ w["gate"])
        return encoded, focus, gate, (focus * gate) @ w["attend"]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Score of each text, from sums over blocks of passages."""
        w = self.weights
        # No logit is greater than this, so the powers stay below 1.
        most = np.abs(w["attend"]).sum()
        total, pooled = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN))
        for x, owner in _filled_blocks(texts):
            encoded, _, _, logits = self.attend(x)
            raised = np.exp(logits - most)
            np.add.at(total, owner, raised)
            np.add.at(pooled, owner, raised[:, None] * encoded)
        return sigmoid(pooled / total[:, None] @ w["head"] + w["base"])

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Run bags of passages; ``starts`` has the first row of each bag."""
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        encoded, focus, gate, logits = self.attend(x)
        raised = np.exp(logits - np.maximum.reduceat(logits, starts)[bag])
        attention = raised / np.add.reduceat(raised, starts)[bag]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        score = sigmoid(pooled @ w["head"] + w["base"])
        return {"bag": bag, "encoded": encoded, "focus": focus, "gate": gate, "attention": attention, "pooled": pooled, "score": score}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, starts)
        error = (f["score"] - labels) * importance
        pooled = error[:, None] * w["head"]
        attention = (pooled[f["bag"]] * f["encoded"]).sum(axis=1)
        mean = np.add.reduceat(f["attention"] * attention, starts)
        logits = f["attention"] * (attention - mean[f["bag"]])
        mixed = logits[:, None] * w["attend"]
        focus = mixed * f["gate"] * (1 - f["focus"] ** 2)
        gate = mixed * f["focus"] * f["gate"] * (1 - f["gate"])
        encoded = f["attention"][:, None] * pooled[f["bag"]] + focus @ w["focus"].T + gate @ w["gate"].T
        encoded *= 1 - f["encoded"] ** 2
        return {
            "encode": x.T @ encoded,
            "bias": encoded.sum(axis=0),
            "focus": f["encoded"].T @ focus,
            "gate": f["encoded"].T @ gate,
            "attend": (f["focus"] * f["gate"]).T @ logits,
            "head": f["pooled"].T @ error,
            "base": error.sum(),
        }


def fit_passage_model(bags: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> PassageModel:
    """Fit by Adam on all bags at once; both classes weigh the same in total."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    model = PassageModel({
        "encode": draw(FEATURES, HIDDEN), "bias": np.zeros(HIDDEN), "focus": draw(HIDDEN, HIDDEN),
        "gate": draw(HIDDEN, HIDDEN), "attend": draw(HIDDEN), "head": draw(HIDDEN), "base": np.float64(0),
    })
    if not bags:
        return model
    x, labels = np.concatenate(bags), np.asarray(labels, float)
    starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
    share = np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum())
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for name, g in model.gradients(x, starts, labels, 0.5 / share).items():
            g = g + DECAY * model.weights[name]
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.999 * second[name] + 0.001 * g * g
            move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
            model.weights[name] = model.weights[name] - RATE * move
    return model


def _passage_bytes():
    def encode(texts: list[str]) -> list:
        found = [passages(t).astype(np.float32) for t in texts]
        return [[len(f) for f in found], [f.tobytes() for f in found]]

    return encode


def train_quality_model(documents: DataFrame, labels: DataFrame, training: Column, per_label: int = SAMPLE_PER_LABEL) -> PassageModel:
    """Fit on at most ``per_label`` documents of each quality label.

    ``training`` is a condition on ``doc_id``.  Documents are taken whole, in an
    order drawn by hash, until their label has ``SAMPLE_PASSAGES``.  Without labelled documents the
    model is untrained and its scores mean nothing.
    """
    sample = labelled_sample(documents, labels, "quality", training, per_label)
    sample = saved(map_texts(sample, "size long, passages binary", _passage_bytes, at_a_time=32))
    drawn = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(drawn), F.lit(0))
    taken = sample.select("doc_id", before.alias("before")).where(F.col("before") < SAMPLE_PASSAGES)
    rows = sample.join(F.broadcast(taken.select("doc_id").distinct()), "doc_id", "left_semi").collect()
    rows.sort(key=lambda r: r.doc_id)
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES).astype(float) for r in rows]
    return fit_passage_model(bags, np.array([r.label for r in rows]))


def score_quality(documents: DataFrame, model: PassageModel) -> DataFrame:
    """Replace text by score, the model's belief (0 to 1) that the text is good.

    Other columns pass through.  Null and empty texts are one passage of zeros.
    """
    return map_texts(documents, "score double", lambda: lambda texts: [model.scores(texts)])


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all stored documents; a fifth of the ids is held out from training."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_quality(documents, train_quality_model(documents, labels, ~held_out(5, 0)))
    predicted = (F.col("score") >= GOOD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", predicted)
