"""Encode texts into subword pieces and back, many words at a time.

Reads SentencePiece model files of the BPE kind.  Such a model joins, again and
again, the two neighbouring pieces whose union has the best score.  The result
has a local test: a sequence of pieces is the encoding of a word exactly when
no joining step reaches across the border of any two neighbours.  So a Viterbi
pass finds it.  The state after each character is the last piece up to there,
and at most one piece length continues a permitted state.

Long words, such as text in scripts without spaces, are first cut between
characters that no piece holds side by side, which no joining step can cross.
Words of equal length advance together through numpy arrays.  The hash of every
substring ending at the current character is looked up among the sorted hashes
of all pieces, and the greatest permitted length is stored as backpointer.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sessionflow.llm.common import map_texts, read_documents

MARK = "▁"  # stands for a space in pieces
_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
# Leading hash bits by which most substrings are told from pieces before the search.
_SEEN, _SHIFT = 1 << 20, np.uint64(44)
# Slots for remembered verdicts on pairs of pieces; a newer pair takes over its slot.
_PAIRS, _PAIR_SHIFT = 1 << 20, np.uint64(44)
# Encoded words that a task keeps at most, but for those of one batch.
REMEMBERED = 300_000
# Characters from which on a word is cut before it is encoded.
LONG = 32
# Rank of what is no piece.
_NEVER = np.int64(1) << 40


def _codes(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class PieceTable:
    """The pieces of a model file, with what is needed to encode and decode."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(count)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(count)]
        self.ids_of = {self.names[i]: i for i in range(count) if not special[i]}
        self.bytes_ = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.raw = [b"" if special[i] else n.replace(MARK, " ").encode() for i, n in enumerate(self.names)]
        for value, i in enumerate(self.bytes_):
            self.raw[i] = bytes([value])
        # Rank of a piece: earlier is joined first.  Scores may tie only between runs of spaces.
        self.rank = np.full(count + 1, _NEVER)
        self.score = np.array([model.get_score(i) for i in range(count)])
        by_score = sorted(self.ids_of.values(), key=lambda i: (-self.score[i], len(self.names[i]), i))
        self.rank[by_score] = np.arange(1, len(by_score) + 1)
        self.unknown = count
        self.longest = max(map(len, self.ids_of))
        self.powers = np.array([pow(int(_FACTOR), k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        hashes = {self._hash(name): i for name, i in self.ids_of.items()}
        self.keys = np.array(sorted(hashes), np.uint64)
        self.found = np.array([hashes[int(k)] for k in self.keys])
        self.seen = np.zeros(_SEEN, bool)
        self.seen[self.keys >> _SHIFT] = True
        self.key_of = np.zeros(count + 1, np.uint64)
        self.size_of = np.ones(count + 1, np.int64)
        for name, i in self.ids_of.items():
            self.key_of[i], self.size_of[i] = self._hash(name), len(name)
        self.neighbours = np.unique(np.concatenate([self._neighbours(_codes(name)) for name in self.ids_of]))
        self.pairs = np.zeros(_PAIRS, np.int64)
        self.known: dict[str, list[int]] = {}
        self._split()

    def _hash(self, name: str) -> int:
        value = 0
        for code in name:
            value = (value * int(_FACTOR) + ord(code) + 1) % (1 << 64)
        return value

    @staticmethod
    def _neighbours(codes: np.ndarray) -> np.ndarray:
        return codes[:-1] << np.uint64(21) | codes[1:]

    def cut(self, word: str) -> list[str]:
        """The word in parts that are encoded independently of each other."""
        if len(word) < LONG:
            return [word]
        cuts = np.flatnonzero(~np.isin(self._neighbours(_codes(word)), self.neighbours)) + 1
        return [word[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(word)], strict=True)]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of substring hashes; ``unknown`` where there is no such piece."""
        ids = np.full(len(hashes), self.unknown)
        likely = np.flatnonzero(self.seen[hashes >> _SHIFT])
        probes = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
        ids[likely] = np.where(self.keys[at] == probes, self.found[at], self.unknown)
        return ids

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that pairs of pieces join to, or ``unknown``."""
        sizes = np.minimum(self.size_of[right], self.longest)
        known = (left != self.unknown) & (right != self.unknown)
        return np.where(known, self.lookup(self.key_of[left] * self.powers[sizes] + self.key_of[right]), self.unknown)

    def _split(self) -> None:
        """The two parts that each piece was last joined from; itself if none."""
        self.left, self.right = np.arange(len(self.rank)), np.arange(len(self.rank))
        for name, i in sorted(self.ids_of.items(), key=lambda x: self.rank[x[1]]):
            parts = list(name)
            while len(parts) > 2:
                ranks = [self.rank[self.ids_of.get(a + b, self.unknown)] for a, b in zip(parts, parts[1:], strict=False)]
                best = int(np.argmin(ranks))
                if ranks[best] >= self.rank[i]:
                    break
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            if len(parts) == 2 and all(p in self.ids_of for p in parts):
                self.left[i], self.right[i] = self.ids_of[parts[0]], self.ids_of[parts[1]]

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether joining leaves both pieces of each pair as they are; verdicts are remembered."""
        pairs = left * len(self.rank) + right + 1
        slots = (pairs.astype(np.uint64) * _FACTOR >> _PAIR_SHIFT).astype(np.int64)
        verdicts = self.pairs[slots]
        new = np.flatnonzero(verdicts >> 1 != pairs)
        if len(new):
            fresh = self._apart(left[new], right[new])
            verdicts[new] = self.pairs[slots[new]] = 2 * pairs[new] + fresh
        return (verdicts & 1).astype(bool)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The same, worked out for each pair.

        Walks back in time: the later joined of the two pieces at the border is
        taken apart, and a union across the border must not come before it.
        """
        result, rows = np.ones(len(left), bool), np.arange(len(left))
        a, b = left.copy(), right.copy()
        # A union counts if joined before `limit`; on equal rank the left one goes first.
        limit = np.full(len(left), 2 * _NEVER)
        while len(rows):
            across = 2 * self.rank[self.joined(a, b)]
            wrong = across < np.minimum(limit, 2 * _NEVER)
            result[rows[wrong]] = False
            whole_a, whole_b = self.left[a] == a, self.left[b] == b
            rank_a, rank_b = np.where(whole_a, 0, self.rank[a]), np.where(whole_b, 0, self.rank[b])
            first = rank_a > rank_b
            limit = np.where(first, 2 * rank_a, 2 * rank_b + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
            go = ~wrong & ~(whole_a & whole_b)
            rows, a, b, limit = rows[go], a[go], b[go], limit[go]
        return result

    def encode_equal(self, words: list[str]) -> list[list[int]]:
        """Encode words of one length; every character advances all of them."""
        size = len(words[0])
        codes = _codes("".join(words)).reshape(len(words), size)
        prefix = np.zeros((size + 1, len(words)), np.uint64)
        for i in range(size):
            prefix[i + 1] = prefix[i] * _FACTOR + codes[:, i] + np.uint64(1)
        last = np.full((size + 1, len(words)), self.unknown)
        back = np.ones((size + 1, len(words)), np.int64)
        for end in range(1, size + 1):
            for length in range(1, min(end, self.longest) + 1):
                piece = self.lookup(prefix[end] - prefix[end - length] * self.powers[length])
                rows = np.flatnonzero(piece != self.unknown)
                if end > length and len(rows):
                    rows = rows[self.apart(last[end - length, rows], piece[rows])]
                back[end, rows] = np.maximum(back[end, rows], length)
                last[end, rows] = piece[rows]
        return self._trace(words, last, back)

    def _trace(self, words: list[str], last: np.ndarray, back: np.ndarray) -> list[list[int]]:
        """Follow the backpointers of all words together, from their ends."""
        rows, end, steps = np.arange(len(words)), np.full(len(words), len(words[0])), []
        while end.any():
            steps.append(np.where(end > 0, last[end, rows], -1))
            end = end - np.where(end > 0, back[end, rows], 0)
        ids = np.stack(steps[::-1], axis=1).astype(np.int32)
        used = ids >= 0
        flat, ends = ids[used].tolist(), np.cumsum(used.sum(axis=1)).tolist()
        encoded = [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        for row in np.flatnonzero((ids == self.unknown).any(axis=1)):
            encoded[row] = self._with_bytes(words[row], encoded[row])
        return encoded

    def _with_bytes(self, word: str, ids: list[int]) -> list[int]:
        """Spell the characters that no piece covers as bytes."""
        spelled, at = [], 0
        for i in ids:
            if i == self.unknown:
                spelled += self.bytes_[list(word[at].encode("utf-8", "replace"))].tolist()
            else:
                spelled.append(i)
            at += int(self.size_of[i])
        return spelled

    def spaces(self, count: int) -> list[int]:
        """A run of spaces; of a long run, all but the end is the longest such piece."""
        longest = max(n for n in range(1, self.longest + 1) if MARK * n in self.ids_of)
        whole = max(0, count // longest - 3)
        return [self.ids_of[MARK * longest]] * whole + self._few_spaces(count - whole * longest)

    @lru_cache(maxsize=256)
    def _few_spaces(self, count: int) -> list[int]:
        parts = [1] * count
        while len(parts) > 1:
            unions = [self.ids_of.get(MARK * (a + b)) for a, b in zip(parts, parts[1:], strict=False)]
            scores = [-np.inf if i is None else self.score[i] for i in unions]
            best = int(np.argmax(scores))
            if unions[best] is None:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return [self.ids_of[MARK * n] for n in parts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text.  Distinct words are encoded once and remembered."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        held = [text.split(" ") if text else [] for text in texts]
        new = {word: self.cut(MARK + word) for word in set().union(*held).difference(self.known)}
        by_size: dict[int, list[str]] = {}
        for part in set(chain.from_iterable(new.values())):
            by_size.setdefault(len(part), []).append(part)
        ids = {}
        for parts in by_size.values():
            ids.update(zip(parts, self.encode_equal(parts), strict=True))
        for word, parts in new.items():
            self.known[word] = ids[parts[0]] if len(parts) == 1 else list(chain.from_iterable(map(ids.__getitem__, parts)))
        return [self._assembled(h) for h in held]

    def _assembled(self, words: list[str]) -> np.ndarray:
        parts = [self.known[w] for w in words]
        if "" in words:
            run, lone = 0, self.ids_of[MARK]
            for k, word in enumerate(words):
                if not word:
                    parts[k] = []
                    run += 1
                elif run:
                    free = int(parts[k][0] == lone)
                    parts[k] = self.spaces(run + free) + parts[k][free:]
                    run = 0
            parts.append(self.spaces(run))
        return np.fromiter(chain.from_iterable(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        raw = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return raw[1:].decode("utf-8", "replace") if raw[:1] == b" " else raw.decode("utf-8", "replace")


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """Replace text by n_pieces, pieces and restored; other columns pass.

    ``model`` is the path of a SentencePiece BPE model with byte pieces; the
    file is handed to all executors.  Decoding is checked at once: restored
    tells whether the pieces give back the text.  Null and empty texts have no
    pieces.
    """
    documents.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def start():
        table = PieceTable(SparkFiles.get(name))

        def run(texts: list[str]) -> list:
            encoded = table.encode(texts)
            restored = [table.decode(ids) == text for ids, text in zip(encoded, texts, strict=True)]
            return [[len(ids) for ids in encoded], encoded, restored]

        return run

    return map_texts(documents, "n_pieces long, pieces array<int>, restored boolean", start, at_a_time=2048)


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """All stored documents as piece ids.  The model defaults to the one in ``$TOKENIZER_DIR``."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_documents(spark, folder).select("doc_id", F.col("text")), model)
