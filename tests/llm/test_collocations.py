"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplens.llm import collocations
from shoplens.llm.collocations import _score, find_collocations


def plain_collocations(rows, min_count, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [40, 3_000_000])
def test_collocations_equal_plain_count(spark, monkeypatch, block):
    pick = random.Random(5)
    vocabulary = ["the", "The", "of", "É", "é", "new", "york", "city", "x y", "日本", "a\x00b", *(f"w{i}" for i in range(12))]
    rows = [(None, None), ("a b\tc", "new york " * 9), ("en", ""), ("en", " . ,\t\n"), ("", "new york city " * 400), ("en", "the the the the " * 30)]
    for i in range(300):
        text = " ".join(pick.choices(vocabulary, k=pick.randrange(1, 40)))
        rows.append((("en", "fr", None)[i % 3], text.replace("w1 ", "w1, ").replace("w2 ", "w2\r\n").replace("w3 ", "w3\t ")))
    rows += rows[40:60]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, first string").repartition(4)
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    got = find_collocations(docs, min_count=4, most=25)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 4, 25)


def test_collocations_of_stored_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert sorted(map(tuple, find_collocations(docs).collect())) == plain_collocations(rows, 10, 2000)


def test_collocations_of_an_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_are_exact_for_large_counts(spark):
    a, l, r = 899_999_999_999_997, 899_999_999_999_999, 999_999_999_999_998
    df = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert df.select(_score(df.a, df.l, df.r)).first()[0] == 1_000_000 * a * a // (l * r)
