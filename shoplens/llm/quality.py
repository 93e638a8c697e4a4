"""Quality scores from attention over the passages of a document.

A document is a bag of passages and only the whole bag has a label.  Every
passage is encoded from its shape (case, symbols, repeated words, lengths); a
gated attention network learns from the document labels how much each passage
matters, and scores the weighted mean of the encoded passages.  So a stretch of
junk in a long document counts although most passages are fine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labels import labelled_sample
from shoplens.llm.wordhash import hash_words, text_pieces

PASSAGE_WORDS = 60
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#$%&*+<>=@^_~{}[]\\/", b".,;:", b"\n",
            bytes(range(128, 256))]
_MEMBER = np.zeros((len(_CLASSES), 256), np.uint8)
for _row, _members in enumerate(_CLASSES):
    _MEMBER[_row, list(_members)] = 1


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the bounds of each text's passages; an empty text has one."""
    features, counts = [], []
    for _, data, bounds in text_pieces(texts):
        words, starts, word_bounds = hash_words(data, bounds)
        n_words = np.diff(word_bounds)
        n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
        place = np.arange(n_passages.sum()) - np.repeat(np.cumsum(n_passages) - n_passages, n_passages)
        first = np.repeat(word_bounds[:-1], n_passages) + place * PASSAGE_WORDS
        last = np.minimum(first + PASSAGE_WORDS, np.repeat(word_bounds[1:], n_passages))
        starts = np.append(starts, len(data))
        begin = starts[np.minimum(first, len(words))]
        end = np.minimum(starts[np.minimum(last, len(words))], np.repeat(bounds[1:], n_passages))
        size = np.maximum(end - begin, 1)
        n = np.maximum(last - first, 1)
        columns = [np.log1p(last - first), (end - begin) / n / 10]
        for member in _MEMBER:
            sums = np.concatenate(([0], np.cumsum(member[data], dtype=np.int64)))
            columns.append((sums[np.maximum(end, begin)] - sums[begin]) / size)
        for gap in (1, 2):
            same = np.zeros(len(words) + 1, np.int64)
            same[gap + 1:] = np.cumsum(words[gap:] == words[:-gap])
            columns.append((same[last] - same[np.minimum(first + gap, last)]) / n)
        features.append(np.column_stack(columns))
        counts.append(n_passages)
    counts = np.concatenate(counts) if counts else np.zeros(0, int)
    return (np.concatenate(features) if features else np.zeros((0, len(_CLASSES) + 4)),
            np.concatenate(([0], np.cumsum(counts))))


@dataclass(frozen=True)
class QualityModel:
    """A gated attention network over passages."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores between 0 and 1, higher for good texts; null counts as empty."""
        x, bounds = encode_passages(texts)
        if not len(texts):
            return np.zeros(0)
        return _forward(self.weights, (x - self.mean) / self.scale, bounds)["p"]

    def score_column(self, text_col: str = "text") -> Column:
        """The score of a text column."""
        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.score(pa.array(texts, pa.large_string())))
        return quality(F.col(text_col))


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_docs: int = 3_000,
                  hidden: int = 12, steps: int = 250, seed: int = 7) -> QualityModel:
    """Learn from at most about ``max_docs`` labelled documents; the same rows give the same model."""
    rows = labelled_sample(docs, labels, label_col, max_docs)
    parts = rows.mapInPandas(_encode_labelled, "digest long, label int, passages array<array<double>>").collect()
    parts.sort(key=lambda r: (r["digest"], r["label"]))
    width = len(_CLASSES) + 4
    x = np.array([p for r in parts for p in r["passages"]], float).reshape(-1, width)
    bounds = np.concatenate(([0], np.cumsum([len(r["passages"]) for r in parts], dtype=int)))
    y = np.array([r["label"] for r in parts], float)
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(width), np.ones(width))
    random = np.random.default_rng(seed)
    weights = {"encode": random.normal(0, 0.3, (width, hidden)), "bias": np.zeros(hidden),
               "look": random.normal(0, 0.3, (hidden, hidden)), "gate": random.normal(0, 0.3, (hidden, hidden)),
               "attend": random.normal(0, 0.3, hidden), "out": random.normal(0, 0.3, hidden),
               "offset": np.zeros(1)}
    x = (x - mean) / scale
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    for step in range(1, steps + 1 if len(y) else 1):
        for k, slope in _gradient(weights, x, bounds, y).items():
            m, v = moments[k]
            m[:] = 0.9 * m + 0.1 * slope
            v[:] = 0.999 * v + 0.001 * slope**2
            weights[k] -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def _encode_labelled(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        x, bounds = encode_passages(pa.array(part["text"], pa.large_string()))
        bags = [x[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        yield pd.DataFrame({"digest": pd.util.hash_array(part["text"].to_numpy(object)).view(np.int64),
                            "label": part["label"].to_numpy(), "passages": [list(b) for b in bags]})


def _forward(w: dict, x: np.ndarray, bounds: np.ndarray) -> dict:
    h = np.tanh(x @ w["encode"] + w["bias"])
    look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    energy = np.exp(np.clip((look * gate) @ w["attend"], -30, 30))
    sizes = np.diff(bounds)
    a = energy / np.repeat(np.add.reduceat(energy, bounds[:-1]), sizes)
    z = np.add.reduceat(a[:, None] * h, bounds[:-1])
    p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["offset"], -30, 30)))
    return {"h": h, "look": look, "gate": gate, "a": a, "z": z, "p": p, "sizes": sizes}


def _gradient(w: dict, x: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> dict:
    """Slopes of the mean log loss, with a small penalty on the weights."""
    f = _forward(w, x, bounds)
    h, look, gate, a = f["h"], f["look"], f["gate"], f["a"]
    error = (f["p"] - y) / len(y)
    dz = np.repeat(error[:, None] * w["out"], f["sizes"], axis=0)
    pull = (dz * h).sum(1)
    de = a * (pull - np.repeat(np.add.reduceat(a * pull, bounds[:-1]), f["sizes"]))
    dlook = de[:, None] * w["attend"] * gate * (1 - look**2)
    dgate = de[:, None] * w["attend"] * look * gate * (1 - gate)
    dh = (a[:, None] * dz + dlook @ w["look"].T + dgate @ w["gate"].T) * (1 - h**2)
    slopes = {"encode": x.T @ dh, "bias": dh.sum(0), "look": h.T @ dlook, "gate": h.T @ dgate,
              "attend": (look * gate).T @ de, "out": f["z"].T @ error, "offset": error.sum(keepdims=True)}
    return {k: slope + 1e-4 * w[k] for k, slope in slopes.items()}
