"""Align the tokens of two tokenizers and count which ones go together.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte,
all tokens since the last such place form a group, and every first token of a group
is linked with every second one.  A pair of ids counts for as many documents as
link it; the pair with the highest count is the best partner of its first id.

Each task works on Arrow columns of many words at once: the token lists are
flattened, running totals of their lengths give the byte at which every token ends,
a hash join of both sides' ends finds the common ones, and grouping counts the links.
No token goes on after a word's end, so a text is put together from its words, and
usual words are aligned once.
Spark adds up the counts of all tasks.  Pairs found in many documents would make hot
keys, so the most frequent ones are looked up in a table of fixed size that every
task has, and only the rest are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sessionflow.llm.common import read_documents, saved
from sessionflow.settings import scratch_path

# Bytes of text that a task aligns at once, unless one text alone has more.
BYTES_AT_A_TIME = 1 << 20
# Links made at once within a batch, and pairs whose counts every task has.
LINKS_AT_A_TIME, FREQUENT_PAIRS = 1 << 22, 500_000
# Distinct pairs that a task counts before it passes the counts on.
PAIRS_HELD = 2_000_000
# Words that a task remembers at most, but for those of one batch.
WORDS_HELD = 300_000

# Before a single space or line break between two words.
_WORD_END = re.compile(r"(?<=\S)(?=[ \n]\S)")

_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_LINKS = "pairs array<long>, times array<long>"


def _byte_alphabet() -> dict[str, int]:
    """Characters that byte-level vocabularies write for bytes: themselves if visible, else from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _by_id(entries: dict[int, bytes]) -> pa.Array:
    return pa.array([entries.get(i, b"") for i in range(max(entries) + 1)], pa.large_binary())


class ByteTokens:
    """Byte-level tokenizer, which puts the space before a word into the word's first token."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text.
        self.tokenizer.encode_special_tokens = True
        alphabet = _byte_alphabet()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.bytes = _by_id({i: bytes(map(alphabet.__getitem__, token)) for token, i in vocabulary.items() if set(token) <= alphabet.keys()})

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class PieceTokens:
    """SentencePiece tokenizer with byte fallback."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        piece = lambda i: self.model.id_to_piece(i)
        self.bytes = _by_id({i: bytes([int(piece(i)[1:-1], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in ids})
        if any(b" " in p.lstrip(b" ") or b"\n" in p and p != b"\n" for p in self.bytes.to_pylist()):
            raise ValueError("a piece of this model goes on after a word's end")

    def encode(self, words: list[str]) -> list[list[int]]:
        # The model puts a space before each word; before a line break it is a piece of its own.
        spaced = [w[0] == " " for w in words]
        found = self.model.encode([w[1:] if s else w for w, s in zip(words, spaced, strict=True)], num_threads=1)
        return [ids if s else ids[1:] for ids, s in zip(found, spaced, strict=True)]


class _Side:
    """Tokens of many words in one row: ids, the word and the end byte of each."""

    group: np.ndarray

    def __init__(self, lists: list[list[int]], pieces: pa.Array):
        column = pa.array(lists, pa.large_list(pa.int64()))
        self.ids = pc.list_flatten(column)
        self.owner = pc.list_parent_indices(column).to_numpy()
        self.ends = np.cumsum(pc.binary_length(pieces).take(self.ids).to_numpy(), dtype=np.int64)
        self.counts = np.bincount(self.owner, minlength=len(lists))

    def spelled(self, pieces: pa.Array) -> list[memoryview]:
        """The joined bytes of every word's tokens."""
        return _joined(pieces.take(self.ids), self.counts)

    def grouped(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct ids of each group in order of groups: group, id, occurrences."""
        table = pa.table({"group": self.group, "id": self.ids, "n": np.ones(len(self.group), np.int64)})
        table = table.group_by(["group", "id"], use_threads=False).aggregate([("n", "sum")]).sort_by("group")
        return tuple(table.column(c).to_numpy() for c in ("group", "id", "n_sum"))


def _joined(strings: pa.Array, counts: np.ndarray) -> list[memoryview]:
    """Bytes of consecutive strings, joined ``counts`` at a time."""
    if not len(strings):
        return [memoryview(b"")] * len(counts)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    cuts = offsets[np.append(0, np.cumsum(counts))]
    data = memoryview(data or b"").cast("B")
    return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


class Aligner:
    """Aligns texts cut by a byte-level and by a piece tokenizer."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        self.a, self.b = ByteTokens(byte_tokenizer), PieceTokens(piece_tokenizer)
        self.most = max(len(self.a.bytes), len(self.b.bytes))
        # Every id in decimal before each of the marks that can follow it.
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.most)], pa.large_string())
        self.rows: dict[str, int] = {}
        self.words = self.align_words([])

    def align_words(self, words: list[str]) -> pa.Table:
        """How the tokens of each word, which begins with its space or line break, go together.

        ``kept`` tells whether both tokenizers keep the word byte for byte; one that
        is not kept has no tokens.  ``written`` has the groups as ``a1,a2|b1;a3|b2;``.
        """
        lists = [side.encode(words) if words else [] for side in (self.a, self.b)]
        a, b = _Side(lists[0], self.a.bytes), _Side(lists[1], self.b.bytes)
        spelled = zip(words, a.spelled(self.a.bytes), b.spelled(self.b.bytes), strict=True)
        kept = np.array([word.encode() == first == second for word, first, second in spelled], bool)
        if not kept.all():
            lists = [[ids if k else [] for ids, k in zip(side, kept, strict=True)] for side in lists]
            a, b = _Side(lists[0], self.a.bytes), _Side(lists[1], self.b.bytes)

        # Both sides now have the same bytes, so ends in the row of all words agree too.
        ends = [pa.table({"word": s.owner, "end": s.ends}) for s in (a, b)]
        common = ends[0].join(ends[1], ["word", "end"], join_type="inner", use_threads=False)
        cuts = np.sort(common.column("end").to_numpy())
        for side in (a, b):
            side.group = np.searchsorted(cuts, side.ends)
        owner = np.empty(len(cuts), np.int64)
        owner[a.group] = a.owner
        sizes = [np.bincount(s.group, minlength=len(cuts)) for s in (a, b)]
        pairs, times, lengths = self._links(a, b, owner, len(words))
        offsets = np.append(0, np.cumsum(lengths))
        return pa.table({
            "kept": kept, "n_a": a.counts, "n_b": b.counts, "n_groups": np.bincount(owner, minlength=len(words)),
            "n_links": np.bincount(owner, sizes[0] * sizes[1], len(words)).astype(np.int64),
            "written": pa.array(map(bytes, self._written(a, b)), pa.large_binary()),
            "pairs": pa.LargeListArray.from_arrays(offsets, pa.array(pairs)), "times": pa.LargeListArray.from_arrays(offsets, pa.array(times)),
        })

    def align(self, texts: list[str]) -> list:
        """Columns of ``_COUNTS`` and ``_LINKS`` for the texts."""
        if len(self.rows) > WORDS_HELD:
            self.rows.clear()
            self.words = self.words.slice(0, 0)
        held = [_WORD_END.split(f" {t}") if t else [] for t in texts]
        if new := list(set().union(*held).difference(self.rows)):
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.words = pa.concat_tables([self.words, self.align_words(new)]).combine_chunks()
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(held)), np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(h) for h in held])

        column = lambda name: self.words.column(name).combine_chunks()
        kept = np.ones(len(texts), bool)
        kept[owner[~column("kept").to_numpy(zero_copy_only=False)[rows]]] = False
        rows, owner = rows[kept[owner]], owner[kept[owner]]
        totals = [np.bincount(owner, column(c).to_numpy()[rows], len(texts)).astype(np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")]
        written = _joined(column("written").take(rows), np.bincount(owner, minlength=len(texts)))
        digests = [hashlib.sha256(w[:-1]).hexdigest() if len(w) else "" for w in written]

        pairs, times = (column(c).take(rows) for c in ("pairs", "times"))
        document = owner[pc.list_parent_indices(pairs).to_numpy()]
        links = _summed(pa.table({"owner": document, "pair": pc.list_flatten(pairs), "n": pc.list_flatten(times)})).sort_by("owner")
        offsets = np.append(0, np.cumsum(np.bincount(links.column("owner").to_numpy(), minlength=len(texts))))
        lists = [pa.LargeListArray.from_arrays(offsets, links.column(c).combine_chunks()) for c in ("pair", "n")]
        return [*totals, digests, *lists]

    @staticmethod
    def _links(a: _Side, b: _Side, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct id pairs of each word, how often it links them, and their number by word."""
        (group, first, n), (other, second, m) = a.grouped(), b.grouped()
        start = np.searchsorted(other, group)
        width = np.searchsorted(other, group, side="right") - start
        total = np.append(0, np.cumsum(width))
        parts = [pa.table({c: np.empty(0, np.int64) for c in ("owner", "pair", "n")})]
        at = 0
        while at < len(group):
            stop = max(at + 1, int(np.searchsorted(total, total[at] + LINKS_AT_A_TIME, side="right")) - 1)
            row = np.repeat(np.arange(at, stop), width[at:stop])
            match = start[row] + np.arange(len(row)) - (total[row] - total[at])
            parts.append(_summed(pa.table({"owner": owner[group[row]], "pair": first[row] << 32 | second[match], "n": n[row] * m[match]})))
            at = stop
        links = _summed(pa.concat_tables(parts)).sort_by("owner")
        return links.column("pair").to_numpy(), links.column("n").to_numpy(), np.bincount(links.column("owner").to_numpy(), minlength=words)

    def _written(self, a: _Side, b: _Side) -> list[memoryview]:
        """Each word's groups in decimal, every group with a mark at its end."""
        place = np.concatenate([2 * a.group, 2 * b.group + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a.ids.to_numpy(), b.ids.to_numpy()])[order]
        mark = np.zeros(len(ids), np.int64)
        last = np.append(place[1:] != place[:-1], True)[: len(ids)]
        mark[last] = 1 + place[last] % 2
        return _joined(self.written.take(pa.array(mark * self.most + ids)), a.counts + b.counts)


def _summed(links: pa.Table) -> pa.Table:
    """Links with equal owner and pair as one row."""
    return links.group_by(["owner", "pair"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["owner", "pair", "n"])


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``BYTES_AT_A_TIME`` of text, or of one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_A_TIME, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def align_documents(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Replace text by how the tokens of two tokenizers go together.

    New columns are ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups_sha256``,
    ``pairs`` (distinct linked ids, the first in the upper 32 bits) and ``times`` (links of each).
    Null and empty texts, and texts that either tokenizer does not keep byte for
    byte, have no tokens.  Other columns pass through, but for those that have
    the name of a new one.  Both files are sent to all executors.
    """
    added = StructType.fromDDL(f"{_COUNTS}, {_LINKS}")
    kept = [c for c in documents.columns if c not in (*added.names, "text")]
    for path in (byte_tokenizer, piece_tokenizer):
        documents.sparkSession.sparkContext.addFile(path)
    names = [os.path.basename(p) for p in (byte_tokenizer, piece_tokenizer)]
    schema = StructType([documents.schema[c] for c in kept] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*map(SparkFiles.get, names))
        for batch in batches:
            for part in _parts(batch):
                found = aligner.align([t or "" for t in part.column("text").to_pylist()])
                columns = [part.column(c) for c in kept] + [c if isinstance(c, pa.Array) else pa.array(c) for c in found]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return documents.select(*kept, "text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Documents that link each pair: pair, a, count, and whether no partner of ``a`` has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"pair": pa.array([], pa.int64()), "count": pa.array([], pa.int64())})
        for batch in batches:
            pairs = pc.list_flatten(batch.column("pairs"))
            new = pa.table({"pair": pairs, "count": np.ones(len(pairs), np.int64)})
            held = pa.concat_tables([held, new]).group_by("pair", use_threads=False).aggregate([("count", "sum")]).rename_columns(["pair", "count"])
            if len(held) > PAIRS_HELD:
                yield from held.to_batches()
                held = held.slice(0, 0)
        yield from held.to_batches()

    counts = aligned.select("pairs").mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = saved(counts.withColumn("a", F.shiftright("pair", 32)))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("pair", "a", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add ``n_best``, links to a best partner, and ``count_sum``, the counts of all links.

    ``row`` must tell the rows of ``aligned`` apart.  At most ``frequent`` counts are
    sent to the tasks; rarer pairs are joined, and most documents have few of them.
    """
    spark = aligned.sparkSession
    order = [F.desc("count"), F.col("pair")]
    usual = counts.orderBy(*order).limit(frequent).toPandas().sort_values("pair")
    sent = spark.sparkContext.broadcast(tuple(usual[c].to_numpy() for c in ("pair", "count", "best")))
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times")]
    schema = StructType(kept + StructType.fromDDL(f"n_best long, count_sum long, {_LINKS}").fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = sent.value
        for batch in batches:
            pairs, times = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("pairs", "times"))
            owner = pc.list_parent_indices(batch.column("pairs")).to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, weight in zip(sums, (best, count), strict=True):
                np.add.at(total, owner[hit], times[hit] * weight[at[hit]])
            offsets = np.append(0, np.cumsum(np.bincount(owner[~hit], minlength=batch.num_rows))).astype(np.int32)
            rare = [pa.ListArray.from_arrays(offsets, pa.array(v[~hit])) for v in (pairs, times)]
            columns = [batch.column(f.name) for f in kept] + [pa.array(s) for s in sums] + rare
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    partly = aligned.mapInArrow(run, schema)
    rare = partly.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rare = rare.join(counts, "pair").groupBy("row")
    rare = rare.agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more"))
    whole = partly.drop("pairs", "times").join(rare, "row", "left")
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return whole.select(*[f.name for f in kept], plus("n_best", "more_best"), plus("count_sum", "more"))


def aligned_documents(spark: SparkSession, folder: str, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """How two tokenizers cut all stored documents, and which of their ids go together.

    Returns doc_id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and
    ``groups_sha256``.  The tokenizers default to those in ``$TOKENIZER_DIR``.  Texts
    are tokenised once; the links are kept in a new folder under the shared checkpoint folder.
    """
    default = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    byte_tokenizer = byte_tokenizer or default("byte_bpe_50k.json")
    piece_tokenizer = piece_tokenizer or default("piece_bpe_32k.model")
    path = scratch_path(spark, "aligned-documents")
    documents = read_documents(spark, folder).select("doc_id", "text")
    aligned = align_documents(documents, byte_tokenizer, piece_tokenizer)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = saved(pair_counts(aligned))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return score_links(aligned, counts).select(*columns)
