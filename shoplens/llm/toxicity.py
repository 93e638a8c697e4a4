"""Toxicity scores from a weighted lexicon, matched after undoing disguises.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits in place of letters read as the letters they imitate, and everything else
becomes a space.  The lexicon holds words and beginnings of words, weighted by
how much more often toxic documents use them than others, and is matched in one
pass over the text with the Aho-Corasick algorithm.  Words inside an exception
phrase don't count.  A logistic curve turns the sum of weights, and its ratio to
the length of the text, into a score between 0 and 1.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labels import labelled_sample
from shoplens.session import ensure_checkpoint_dir

# Letters of other alphabets, and digits, that are read as the Latin letter below them.
LOOKALIKES = ("абвеіјкмнорѕтухԁɡαβεικνορτυχ0134578",
              "a6beijkmhopstyxdgabeiknoptuxoieastb")
# Harmless phrases with words that insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "soap scum", "class clown")

_FOLD = {c: " " for c in range(128) if not chr(c).isalpha()}
_FOLD |= {c: c - 0xFEE0 + 32 * (c < 0xFF41) for c in (*range(0xFF21, 0xFF3B), *range(0xFF41, 0xFF5B))}
_FOLD |= str.maketrans(*LOOKALIKES)


def fold(text: str) -> str:
    """The text in lower case with look-alikes resolved, padded with spaces."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms (a leading space anchors them at the start of a word) and the curve."""

    weights: dict[str, float]
    curve: tuple[float, ...]
    exceptions: tuple[str, ...] = EXCEPTIONS

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def features(self, texts) -> np.ndarray:
        """Per text: the logarithms of the matched weight and of its ratio to the length."""
        rows = []
        for text in texts:
            folded, best, opened, closed = fold(text or ""), {}, [], []
            if len(self._matcher):
                for end, (size, weight) in self._matcher.iter(folded):
                    start = end - size + 1
                    if weight is None:
                        opened.append(start)
                        closed.append(end)
                    else:
                        best[start] = max(weight, best.get(start, 0.0))
            # A word lies in an exception phrase if more of them have begun than ended there.
            opened.sort()
            total = sum(w for at, w in best.items() if bisect_right(opened, at) == bisect_right(closed, at))
            rows.append((total, len(folded) + 200))
        total, size = np.array(rows, float).reshape(-1, 2).T
        return np.column_stack([np.log1p(total), np.log1p(1000 * total / size)])

    def score(self, texts) -> np.ndarray:
        """Scores between 0 and 1; null and empty texts get the score of a text without matches."""
        x = self.features(texts)
        return 1 / (1 + np.exp(-(self.curve[0] + x @ np.array(self.curve[1:]))))

    def score_column(self, text_col: str = "text") -> Column:
        """The score of a text column."""
        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.score(texts))
        return toxicity(F.col(text_col))


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                   max_docs: int = 10_000) -> ToxicityModel:
    """Learn the lexicon and the curve from at most about ``max_docs`` labelled documents.

    A term enters the lexicon if toxic documents use it ten times as often and
    chance can't explain it (log-likelihood ratio of 30); all such terms are kept.  Without labels of both
    kinds the lexicon is empty and every text gets the same low score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, label_col, max_docs).checkpoint()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, (-5.0, 0.0, 0.0))
    used = (sample.mapInPandas(_count_terms, "term string, toxic long, clean long")
                  .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = (toxic + 1) / (toxic + clean + 2)
    rate = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    n = F.col("toxic") + F.col("clean")
    likelihood = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share))
                      + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share))))
                         .otherwise(0))
    terms = used.where("toxic > 0").withColumn("rate", rate).where((F.col("rate") > 10) & (likelihood > 30)).collect()
    model = ToxicityModel({r["term"]: float(np.log(r["rate"])) for r in terms}, (0.0, 0.0, 0.0))
    scored = sample.mapInPandas(lambda parts: (
        pd.DataFrame(np.column_stack([model.features(p["text"]), p["label"]]), columns=["a", "b", "label"])
        for p in parts), "a double, b double, label double").toPandas().to_numpy()
    return ToxicityModel(model.weights, _fit_curve(scored[:, :2], scored[:, 2]))


def _count_terms(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for first in range(0, len(part), 500):
            counts = (Counter(), Counter())
            for text, label in part.iloc[first:first + 500][["text", "label"]].itertuples(index=False):
                words = set(re.findall(r"\S{3,}", fold(text)))
                counts[label].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words
                                                                 for n in range(4, min(len(w), 9))})
            terms = list(counts[1])
            others = [t for t in counts[0] if t not in counts[1]]
            yield pd.DataFrame({"term": terms + others,
                                "toxic": [counts[1][t] for t in terms] + [0] * len(others),
                                "clean": [counts[0][t] for t in terms + others]})


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a small penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        penalty = np.diag([1e-3, 0.1, 0.1])
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ beta)
    return tuple(map(float, beta))
