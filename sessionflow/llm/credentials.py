"""Find credentials in texts: known shapes, and strings that look random.

Known shapes are assignments to names such as ``password``, access key ids and
long hexadecimal runs.  Further candidates are long runs of key characters.
Their encoding (hexadecimal, base32 or base64) gives the alphabet that random
data would use.  Three tests ask how far a run is from ordinary writing, and
false discoveries are held down over all candidates of a text, strictest for
the shortest.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import map_texts, read_documents

KINDS = ("assign", "access", "hex", "random")
_NAMED = r"(password|passwd|secret|token|api_?key)"
SHAPES = (
    ("assign", re.compile(_NAMED + r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
# Key characters, with ``=`` only as padding: in ``name=value`` each side is a run of its own.
_RUN = re.compile(r"(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]+(?:=+(?![A-Za-z0-9+/_=-]))?")
LEAST_RUN = 20
ENCODINGS = (("hex", 16, re.compile(r"[0-9a-f]+|[0-9A-F]+")), ("base32", 32, re.compile(r"[A-Z2-7]+=*")), ("base64", 64, re.compile(r"[A-Za-z0-9+/_-]+=*")))
FALSE_DISCOVERIES = 0.01

# Of ordinary writing: how often two letters are equal, how often a character differs
# in kind (capital, small, digit, mark) from the one before, but for a capital before a
# small letter, and how often a vowel stands next to a consonant.
_REPEAT, _TURN, _ALTERNATE = 0.065, 0.12, 0.6
_MARKS = re.compile(r"[+/_-]")
_VOWELS = frozenset("aeiouyAEIOUY")

Span = tuple[str, int, int]


def known_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each known shape that are long enough."""
    return [(kind, *m.span()) for kind, shape, part, least in SHAPES for m in shape.finditer(text) if len(m[part]) >= least]


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _kind(char: str) -> int:
    return char.isdigit() + 2 * char.isupper() + 3 * char.islower()


def _excess(count: int, n: int, rate: float) -> float:
    """Normal score of ``count`` events among ``n`` that happen at ``rate``."""
    return (count - n * rate) / math.sqrt(n * rate * (1 - rate)) if n else 0.0


def candidates(run: str) -> list[tuple[int, int]]:
    """The parts of a run to test, as offsets: the whole run, or what stands between its marks.

    Encodings use two of the four marks at most, each as often as any other
    character.  Where there are more kinds or clearly more marks, they separate
    words, as in paths, file names and numbered titles.
    """
    marks = [m.start() for m in _MARKS.finditer(run)]
    used = {run[m] for m in marks}
    if (used <= {"+", "/"} or used <= {"-", "_"}) and _excess(len(marks), len(run), 1 / 32) < 2:
        return [(0, len(run))]
    return [(a + 1, b) for a, b in zip([-1, *marks], [*marks, len(run)], strict=True) if b - a > LEAST_RUN]


def ordinary_writing(run: str) -> float:
    """Probability that ordinary writing looks as random as this run does.

    The uniformity test compares the chi-squared statistic over the encoding's
    alphabet with its value for letters of natural frequency.  The runs test
    counts changes between kinds of characters.  The serial test takes the
    correlation of neighbouring letters: in writing, vowels and consonants
    alternate more than chance has it.  Their normal scores are added.  Runs of
    one kind of character pass as ordinary.
    """
    run = run.rstrip("=")
    n = len(run)
    kinds = [_kind(c) for c in run]
    if len(set(kinds) - {0}) < 2:
        return 1.0
    size = next(size for _, size, shape in ENCODINGS if shape.fullmatch(run))
    expected = n / size
    chi = sum((k - expected) ** 2 / expected for k in Counter(run).values()) + (size - len(set(run))) * expected
    # Writing that keeps to a small alphabet repeats its letters more.
    repeat = max(_REPEAT, 2 / size)
    natural = (n - 1) * repeat * size + size - n
    uniform = (natural - chi) / math.sqrt(2 * (n - 1) / n * repeat * (1 - repeat)) / size
    pairs = list(zip(kinds, kinds[1:], strict=False))
    runs = _excess(sum(a != b and (a, b) != (2, 3) for a, b in pairs), n - 1, _TURN)
    letters = [(c in _VOWELS) != (d in _VOWELS) for c, d in zip(run, run[1:], strict=False) if c.isalpha() and d.isalpha()]
    serial = -_excess(sum(letters), len(letters), _ALTERNATE)
    return _upper_tail((uniform + runs + serial) / math.sqrt(3))


def discoveries(tested: list[tuple[float, int]], rate: float = FALSE_DISCOVERIES) -> list[bool]:
    """Which of (probability, length) stand out, by a weighted step-up procedure.

    A candidate's probability is divided by its length over the mean length, so
    a short run needs stronger evidence than a long one.
    """
    if not tested:
        return []
    mean = sum(n for _, n in tested) / len(tested)
    weighed = [p * mean / n for p, n in tested]
    limit = 0.0
    for rank, p in enumerate(sorted(weighed), 1):
        if p <= rate * rank / len(tested):
            limit = p
    return [p <= limit for p in weighed]


def random_spans(text: str, known: list[Span]) -> list[Span]:
    """Runs that look random and touch no known span."""
    spans, at, reach, free = sorted((a, b) for _, a, b in known), 0, 0, []
    for m in _RUN.finditer(text):
        # Both lists ascend: `reach` is the furthest end of all known spans that start before this run ends.
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][1])
            at += 1
        if reach <= m.start() and m.end() - m.start() >= LEAST_RUN:
            free += [(m.start() + a, m.start() + b) for a, b in candidates(m[0])]
    found = discoveries([(ordinary_writing(text[a:b]), b - a) for a, b in free])
    return [("random", a, b) for (a, b), secret in zip(free, found, strict=True) if secret]


def secret_spans(text: str) -> list[Span]:
    """All spans (kind, start, end) in code points, by start, then kind."""
    known = known_spans(text)
    return sorted(known + random_spans(text, known), key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Replace text by its spans; other columns pass.  Null and empty texts have none."""
    shape = "spans array<struct<kind: string, start: long, end: long>>"
    as_rows = lambda text: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(text)]
    return map_texts(documents, shape, lambda: lambda texts: [[as_rows(t) for t in texts]])


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every span, or run of overlapping spans, replaced by a mark."""
    parts, end = [], 0
    for _, start, stop in secret_spans(text):
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join(parts) + text[end:] if parts else text


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with secrets replaced in their texts; null texts become empty."""
    order = documents.columns
    return map_texts(documents, "text string", lambda: lambda texts: [[redact(t) for t in texts]]).select(order)


def _joined(spans: Column) -> Column:
    as_text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(as_text, ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all stored documents.

    Returns doc_id, the number of spans of each known shape, the SHA-256 of
    those spans written as ``kind:start:end``, and all spans written likewise.
    """
    found = find_secrets(read_documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )
