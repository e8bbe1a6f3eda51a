"""Store tokenised documents compactly and read them back.

Token ids are ranked by how often they occur in the whole corpus, so the usual
ones become small numbers.  A number takes one to four bytes; its length is
kept apart from it, two bits per number, four to a control byte.  A reader
turns control bytes into lengths by one table lookup and gathers the numbers of
many documents at once.

A folder of token files holds two Parquet tables: ``vocabulary`` (rank, id) and
``tokens`` (part, doc_id, count, control, data), in ascending doc_id order
within and across parts.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from sessionflow.llm.common import map_texts, read_documents, saved
from sessionflow.settings import scratch_path

END = 2
# Words whose ids a Python worker remembers at most.
REMEMBERED = 500_000
# Rows that are packed or unpacked together.
ROWS = 1024

# Lengths of the four numbers that a control byte speaks of.
LENGTHS = np.array([[1 + (c >> 2 * k & 3) for k in range(4)] for c in range(256)], np.int64)

# What a tokenizer file must say for its runs to be cut out here.
_NORMAL = ["NFC", "Replace", "Lowercase"]
_SPLIT = ["Split", "ByteLevel"]
# Words of visible characters that normalisation leaves composed as they are.
_PLAIN = re.compile("[!-~\u00a1-\u024f]*")


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of ``data`` as one value per size."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number's length stands if every row starts a new control byte, and control bytes per row."""
    controls = -(-counts // 4)
    gaps = 4 * (np.cumsum(controls) - controls) - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(gaps, counts), controls


def pack(numbers: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of unsigned 32-bit numbers, ``counts`` of them in each row."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    ends = np.append(0, np.cumsum(extra + np.int64(1)))[np.append(0, np.cumsum(counts))]
    places, controls = _places(counts)
    fours = np.zeros((controls.sum(), 4), np.uint8)
    fours.ravel()[places] = extra
    control = np.bitwise_or.reduce(fours << np.array([0, 2, 4, 6], np.uint8), axis=1)
    return _binary(control, controls), _binary(data, np.diff(ends))


def unpack(counts: np.ndarray, control: pa.Array, data: pa.Array) -> np.ndarray:
    """The numbers of all rows, one row after the other."""
    lengths = LENGTHS[np.frombuffer(b"".join(control.to_pylist()), np.uint8)].ravel()[_places(counts)[0]]
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
    numbers = raw[starts].astype("<u4")
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        numbers[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return numbers


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, with their counts and all their numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            counts = part.column("count").to_numpy()
            yield part, counts, unpack(counts, part.column("control"), part.column("data"))


class WordTokenizer(dict):
    """Ids, as bytes, of every word met: a text's ids are those of its words between spaces.

    The tokenizer cuts words into runs (letters, single digits, marks) and
    encodes each by itself.  Plain words are cut here by the tokenizer's own
    pattern, and only runs not seen before go to its model.  Other words, those
    that hold a special token, and all words of a tokenizer that works
    differently are encoded by the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = self.tokenizer.model.tokenize
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        normal = (settings["normalizer"] or {}).get("normalizers", [])
        split = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.runs = None
        if [n["type"] for n in normal] == _NORMAL and [s["type"] for s in split] == _SPLIT and split[0]["invert"]:
            self.runs = regex.compile(split[0]["pattern"]["Regex"]).findall
        special = [re.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = re.compile("|".join(special) or "(?!)").search
        # The model spells bytes as characters: visible ones as themselves, the others from U+0100 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
        self.spelling = {b: 256 + k for k, b in enumerate(hidden)}

    def __missing__(self, word: str) -> bytes:
        if self.runs is None or not _PLAIN.fullmatch(word) or self.special(word):
            return self._keep(word, self.tokenizer.encode(word, add_special_tokens=False).ids)
        runs = self.runs(word.lower())
        parts = [self.get(run) or self._keep(run, self._of_run(run)) for run in runs]
        return parts[0] if runs == [word] else self._keep(word, b"".join(parts))

    def _of_run(self, run: str) -> list[int]:
        spelled = run.encode().decode("latin-1").translate(self.spelling)
        return [token.id for token in self.pieces(spelled)]

    def _keep(self, word: str, ids: list[int] | bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = ids if isinstance(ids, bytes) else array("I", ids).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit numbers."""
        if self.runs is not None:
            text = text.replace("\n", " ")
        return b"".join(map(self.__getitem__, text.split(" ")))


def words_of_worker(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words that its earlier tasks met.

    Tasks bring this module along by value, and its own variables end with them.
    """
    kept = vars(sys.modules.setdefault("sessionflow_worker", ModuleType("sessionflow_worker")))
    if path not in kept:
        kept[path] = WordTokenizer(path)
    return kept[path]


def token_counts(packed: DataFrame) -> DataFrame:
    """Occurrences of every number over all rows of packed numbers: id, count."""

    def run(batches):
        totals = np.zeros(0, np.int64)
        for _, _, numbers in _unpacked(batches):
            counts = np.bincount(numbers, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(totals[ids], pa.int64())], names=["id", "count"])

    counted = packed.select("count", "control", "data").mapInArrow(run, "id long, count long")
    return counted.groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end: int = END) -> None:
    """Tokenise every text, add the ``end`` id and write the files to ``path``.

    Takes doc_id and text; null counts as the empty text, which has the end id
    only.  ``tokenizer`` is the path of a tokenizer file, which is handed to
    all executors.  Texts are tokenised once, where they lie: their ids are
    stored, counted, and only then sorted by document.  The ranks that travel
    to the tasks are as many as the vocabulary has ids.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    last = array("I", [end]).tobytes()

    def start():
        words = words_of_worker(SparkFiles.get(name))

        def run(texts: list[str]) -> list:
            encoded = [words.encode(text) + last for text in texts]
            counts = np.array([len(ids) // 4 for ids in encoded])
            return [counts, *pack(np.frombuffer(b"".join(encoded), np.uint32), counts)]

        return run

    unsorted = scratch_path(spark, "token-ids")
    columns = "count long, control binary, data binary"
    map_texts(documents.select("doc_id", "text"), columns, start, at_a_time=ROWS).write.parquet(unsorted)
    packed = spark.read.parquet(unsorted)

    counts = {r.id: r["count"] for r in token_counts(packed).collect()}
    ids = sorted(counts, key=lambda i: (-counts[i], i))
    spark.createDataFrame(list(enumerate(ids)), "rank int, id long").coalesce(1).write.parquet(f"{path}/vocabulary")
    ranks = np.zeros(max(ids, default=0) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))

    def ranked(batches):
        for rows, counts, numbers in _unpacked(batches):
            arrays = [rows.column("doc_id"), rows.column("count"), *pack(ranks[numbers], counts)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "count", "control", "data"])

    ordered = packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(ranked, f"doc_id long, {columns}")
    rows.withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents from token files: part, doc_id, count, and ids as little-endian 32-bit numbers."""
    vocabulary = spark.read.parquet(f"{path}/vocabulary").collect()
    ids = np.zeros(len(vocabulary), "<u4")
    for r in vocabulary:
        ids[r.rank] = r.id

    def run(batches):
        for part, counts, numbers in _unpacked(batches):
            kept = [part.column(c) for c in ("part", "doc_id", "count")]
            found = _binary(ids[numbers], 4 * counts)
            yield pa.RecordBatch.from_arrays([*kept, found], names=["part", "doc_id", "count", "ids"])

    rows = spark.read.parquet(f"{path}/tokens").select("part", "doc_id", "count", "control", "data")
    return rows.mapInArrow(run, "part int, doc_id long, count long, ids binary")


def tokenised_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all stored documents as token files and describe what they hold.

    Returns, from the files, doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32.  The tokenizer defaults to the one in
    ``$TOKENIZER_DIR``; files go to a new folder under the shared checkpoint folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, folder), tokenizer, path)
    found = read_token_files(spark, path)
    found = saved(found.select("part", "doc_id", F.col("count").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    # One row per part: as many as the writing job had partitions.
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    running = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = found.withColumn("running", running).join(parts.select("part", before.alias("before")), "part")
    start = F.col("before") + F.col("running") - F.col("n_tokens")
    return placed.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
