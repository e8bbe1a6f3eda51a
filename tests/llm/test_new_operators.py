"""Token alignment, licence notices and hard negatives against plain loops.

All texts, vectors and notices here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sessionflow.llm import alignment, hard_negatives, licenses, toxicity

DOCUMENTS = "doc_id long, text string, n_a string, places string, source string"
TEXTS = [
    None, "", " ", "one", "one", "one two  three\n\nfour", "a\n b \n c", "x" * 3000, "漢字仮名交文" * 50, "é ü\tß", "a▁b", "<0x41> <s> <|endoftext|>",
    "it's 1,000.50 — “quoted”…", "    deep\n        code()\n", "😀😀 ok", "\n", "a\x00b", "Ünïcödé " * 40,
]  # a text with the piece mark is not kept by the piece tokenizer


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice("abe st.\n,é1漢'-") for _ in range(150)) for _ in range(150)]
    spark.createDataFrame([(i, t, "x", "x", None) for i, t in enumerate(texts)], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def groups(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]):
    """Ids between the bytes at which tokens of both sides end."""
    found, mine, theirs, i, j, at, other = [], [], [], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at <= other and i < len(a):
            mine.append(a[i][0])
            at += len(a[i][1])
            i += 1
        else:
            theirs.append(b[j][0])
            other += len(b[j][1])
            j += 1
        if at == other and mine and theirs:
            found.append((mine, theirs))
            mine, theirs = [], []
    return found


@pytest.mark.parametrize("frequent", [0, 7, 10**6])
def test_alignment_matches_brute_force(spark, folder, texts, monkeypatch, frequent):
    monkeypatch.setattr(alignment.score_links, "__defaults__", (frequent,))
    where = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{where}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{where}/piece_bpe_32k.model")
    hidden = {c: i for i, c in enumerate(b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b >= 174))}
    byte = {chr(256 + hidden[b]) if b in hidden else chr(b): b for b in range(256)}
    spell = lambda piece: bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    links, cut = {}, {}
    for i, text in texts.items():
        a = [(t, bytes(byte[c] for c in first.id_to_token(t))) for t in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(t, spell(second.id_to_piece(t))) for t in second.encode(text or "")]
        if text and all(b"".join(s for _, s in side) == f" {text}".encode() for side in (a, b)):
            cut[i] = (len(a), len(b), groups(a, b))
            links[i] = Counter((x, y) for g, h in cut[i][2] for x in g for y in h)
    count = Counter(pair for mine in links.values() for pair in mine)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    assert len(cut) < len(texts) - 2 and links

    for row in alignment.aligned_documents(spark, folder).collect():
        if row.doc_id not in cut:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, found = cut[row.doc_id]
        mine = links[row.doc_id]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        assert tuple(row)[1:] == (
            n_a, n_b, len(found), sum(mine.values()), sum(n for p, n in mine.items() if count[p] == best[p[0]]),
            sum(n * count[p] for p, n in mine.items()), hashlib.sha256(written.encode()).hexdigest(),
        )


def test_licence_templates(spark):
    notice = licenses.TEMPLATES["mit"].replace('<<var;name="software">>', "Snorg and all that comes with it")
    plain = re.sub("<<[^>]*>>", "", notice)
    without = re.sub("<<beginOptional>>.*?<<endOptional>>", "", notice)
    texts = {
        "mit": [plain, without, plain.upper().replace(" ", "\n# "), f"x {plain} y"],
        "": [plain.replace("without restriction", "with no restriction"), plain.replace("copies", "copies never", 1), plain[:300], None, ""],
        "apache,apache-2.0": ["Licensed under the Apache License, Version 2.0.", "apache license apache\tLICENSE, licensed under the Apache-License version 2.0"],
        "gpl,gpl-3.0": ["under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"],
        "gpl": ["the GNU General Public License is version 3"],
        "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0"],
    }
    rows = [(i, t, label, "x", None) for i, (label, t) in enumerate((label, t) for label, many in texts.items() for t in many)]
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCUMENTS)).collect()
    for row in found:
        assert ",".join(sorted({p.label for p in row.places})) == row.n_a, rows[row.doc_id]
        assert row.n_words == len(licenses.words_of(rows[row.doc_id][1] or ""))
    for broken in ("<<beginOptional>>a", "a<<endOptional>>", "<<beginOptional>>a<<endOptional>>", ""):
        with pytest.raises(ValueError):
            licenses.Template(broken)


def test_licence_phrases_match_brute_force(spark, folder, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["MIT ", "license", " License", "mit-", "apache ", "general public ", "É", "\n", "x "]) for _ in range(60)) for _ in range(60)]
    spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in licenses.licensed_documents(spark, str(tmp_path)).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), [*texts, ""][row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        at = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        labels = ",".join(sorted({label for _, label in at}))
        assert tuple(row)[1:6] == (len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, labels)
        assert 0 <= row.score <= 1


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_A_TIME", 30)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) * 0.3) * rng.choice([0.2, 1.0]) for i in range(700)]
    vectors[50:90] = [vectors[50]] * 40  # many equal rows
    rows = [(i, v.tolist(), i % 5 if i % 3 else 0) for i, v in enumerate(vectors)]
    odd = [(700, None, 1), (710, [1.0] * 8, None), (720, [float("nan")] * 8, 1), (730, [float("inf")] + [0.0] * 7, 1), (740, [None] * 8, 1), (750, [3.0, 1.0], 2), (760, [], 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))

    usable = [(i, v, y) for i, v, y in rows + odd if i not in (700, 710, 720, 730, 740)]
    whole = np.array([np.floor(256 * np.pad(np.float32(v), (0, 8 - len(v))).astype(float)) for _, v, _ in usable]).astype(int)
    expected = []
    for a, (anchor, _, label) in enumerate(usable):
        if anchor % 10 == 0:
            order = sorted(range(len(usable)), key=lambda i: (-int(whole[i] @ whole[a]), usable[i][0]))
            score = {i: int(whole[i] @ whole[a]) for i in order}
            for p in [i for i in order if usable[i][2] == label and i != a][:5]:
                hard = [i for i in order if usable[i][2] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
                expected += [(anchor, usable[p][0], k, usable[n][0], score[p], score[n]) for k, n in enumerate(hard, 1)]
    assert found == sorted(expected) and len(found) > 100


def test_empty_tables_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.aligned_documents(spark, str(tmp_path)).collect() == []
    assert licenses.licensed_documents(spark, str(tmp_path)).collect() == []
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 2 == 0).collect() == []


def test_thousands_of_phrases_are_left_out(spark):
    phrases = [f"p{i}" if i % 2 else f"p{i} q{i}" for i in range(5000)]
    runs = spark.createDataFrame([("p1",), ("a p1 b",), ("p2",), ("a p2 q2",), ("p2 q3",), ("p11x b",)], "run string")
    assert {r.run for r in toxicity.without_phrases(runs, phrases).collect()} == {"p2", "p2 q3", "p11x b"}
