"""Token alignment against a plain reading of its rules, text by text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, deque

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import alignment
from shoplens.llm.alignment import align_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def byte_letters():
    """The letters that byte-level vocabularies write for bytes that cannot be shown."""
    shown = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 256 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain_groups(text, a, b, letters):
    """The groups of one text, from whole-text calls of both libraries."""
    if not text:
        return []
    coded = a.encode(" " + text, add_special_tokens=False)
    a_side = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in coded.ids]
    b_side = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
               else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    whole = (" " + text).encode()
    if b"".join(t for _, t in a_side) != whole or b"".join(t for _, t in b_side) != whole:
        return []
    groups, ends = [], [0, 0]
    left, right = deque(a_side), deque(b_side)
    while left or right:
        group = [], []
        while not group[0] or ends[0] != ends[1]:
            side = 0 if ends[0] <= ends[1] else 1
            i, token = (left, right)[side].popleft()
            group[side].append(i)
            ends[side] += len(token)
        groups.append(group)
    return groups


def check(spark, texts):
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = byte_letters()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a int, pairs string").repartition(3)
    got, pairs = align_tokens(docs, *FILES)
    got = {r.doc_id: r for r in got.collect()}
    groups = [plain_groups(t, a, b, letters) for t in texts]
    linked = [Counter((x, y) for g in doc for x in g[0] for y in g[1]) for doc in groups]
    counts = Counter(pair for doc in linked for pair in doc)
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    assert len(got) == len(texts)
    for i, (doc, links) in enumerate(zip(groups, linked)):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in doc)
        want = (i, sum(len(x) for x, _ in doc), sum(len(y) for _, y in doc), len(doc), sum(links.values()),
                sum(n for pair, n in links.items() if counts[pair] == most[pair[0]]),
                sum(n * counts[pair] for pair, n in links.items()),
                hashlib.sha256(written.encode()).hexdigest() if doc else "")
        assert tuple(got[i]) == want, texts[i] and texts[i][:80]
    assert {(r.a_id, r.b_id): r.n_docs for r in pairs.collect()} == counts


def test_alignment_equals_plain_reading(spark, monkeypatch):
    pick = random.Random(11)
    odd = [None, "", " ", "  ", "\n", "a", " a", "a ", "a\n b", "a \nb", "a\t b", "x▁y z", "z ▁ z", "<|endoftext|> a",
           "<s> </s> <0x41>", "é é ﬁ ａ", "日本語 テスト", "a b c", "a\u0085 b", "👩‍👩‍👧 👍🏽", "\x00 \x1c a", "=" * 500, " " * 500,
           "ab" * 4000, "don't DON'T we'll", "the the the", "the the the", "　x 　", "1234567 89", "x" * 31 + "  " + "é" * 9]
    letters = "aeiou stnr  \n\té日👍'1.,▁-"
    odd += ["".join(pick.choices(letters, k=pick.randrange(1, 120))) for _ in range(150)]
    check(spark, odd)
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 300)
    check(spark, odd[:40])


def test_alignment_of_stored_and_long_texts(spark, small_root):
    texts = [r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").orderBy("doc_id").limit(150).collect()]
    check(spark, texts + [" ".join(texts[:60]) * 6])


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    got, pairs = align_tokens(docs, *FILES)
    assert got.count() == 0 and pairs.count() == 0
    got, _ = align_tokens(spark.createDataFrame([(None, None), (7, "a"), (7, "a")], docs.schema), *FILES)
    assert sorted(tuple(r) for r in got.select(F.coalesce("doc_id", F.lit(0)), "n_a", "count_sum").collect()) == [
        (0, 0, 0), (7, 1, 2), (7, 1, 2)]


def test_every_stored_chunk_is_read_alone(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 300)
    docs = spark.createDataFrame([(i, "some words " * 30) for i in range(12)], "doc_id long, text string").coalesce(1)
    got, _ = align_tokens(docs, *FILES)
    files = got.inputFiles()
    assert len(files) == 12 and all(spark.read.parquet(file).count() == 1 for file in files)
    assert got.count() == 12
