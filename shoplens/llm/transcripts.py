"""Turn raw chat transcripts into turns with roles, by a hidden Markov model.

Each line of a transcript is a step of the model.  Its hidden state says whose
turn the line belongs to and whether it opens the turn; what is seen of it is its
speaker marker (``User:``, ``### Assistant:``, ``Q:`` ...), whether it follows an
empty line, and its length.  All probabilities are counted on labelled lines, so
turns whose marker is missing are still told from what surrounds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

ROLES = ("system", "user", "assistant")
_MARKER = r"^[^\p{L}\p{N}]{0,6}([\p{L}]{1,12})(?:\|>|\]|\*\*)?\s{0,1}[:>|]{1,2}"
_PY_MARKER = re.compile(r"^(?:(?!\w)[\s\S]|_){0,6}([^\W\d_]{1,12})(?:\|>|\]|\*\*)?\s?[:>|]{1,2}[ \t]*")


@dataclass(frozen=True)
class TranscriptModel:
    """Log probabilities; state 2 * role is the first line of a turn, 2 * role + 1 a later one."""

    start: np.ndarray
    step: np.ndarray
    markers: dict[str, np.ndarray]
    unmarked: np.ndarray
    shape: np.ndarray

    def states(self, lines: list[str]) -> np.ndarray:
        """The likeliest state of each line (Viterbi); ties go to the earlier state."""
        seen = np.array([self._emission(line, i == 0 or not lines[i - 1].strip()) for i, line in enumerate(lines)])
        back = np.zeros(seen.shape, int)
        best = self.start + seen[0]
        for i in range(1, len(lines)):
            ways = best[:, None] + self.step
            back[i] = ways.argmax(0)
            best = ways.max(0) + seen[i]
        path = [int(best.argmax())]
        for i in range(len(lines) - 1, 0, -1):
            path.append(back[i][path[-1]])
        return np.array(path[::-1])

    def _emission(self, line: str, after_gap: bool) -> np.ndarray:
        marker = _PY_MARKER.match(line)
        name = self.markers.get(marker[1].lower(), self.unmarked) if marker else self.unmarked
        return name + self.shape[_shape_of(len(line), after_gap)]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """(role, text) of each turn, without known speaker markers; a blank transcript has none."""
        lines = text.split("\n")
        found: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines) if text.strip() else []):
            role = ROLES[state // 2]
            if state % 2 == 0 or not found or found[-1][0] != role:
                marker = _PY_MARKER.match(line)
                found.append((role, [line[marker.end():] if marker and marker[1].lower() in self.markers else line]))
            else:
                found[-1][1].append(line)
        return [(role, "\n".join(part).strip()) for role, part in found]


def _shape_of(length: int, after_gap: bool) -> int:
    return 2 * min(length // 100, 3) + after_gap


def train_transcripts(lines: DataFrame, min_marker_share: float = 0.001) -> TranscriptModel:
    """Count the model on labelled lines (conv_id, line, role, opens, text).

    ``line`` numbers the lines of a transcript and ``opens`` marks the first line
    of a turn.  Words that open fewer than ``min_marker_share`` of all turns, such as
    names, are read as text and not as markers.  Lines with another role are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("line")
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    text = F.coalesce("text", F.lit(""))
    previous = F.lag(text).over(order)
    rows = (lines.where(F.col("role").isin(*ROLES))
                 .select("conv_id", "line", (2 * role + F.when(F.col("opens"), 0).otherwise(1)).cast("int").alias("state"),
                         F.lower(F.regexp_extract(text, _MARKER, 1)).alias("marker"),
                         (2 * F.least(F.floor(F.length(text) / 100), F.lit(3))
                          + F.coalesce(F.trim(previous) == "", F.lit(True)).cast("int")).cast("int").alias("shape")))
    rows = rows.withColumn("before", F.lag("state").over(order))
    ensure_checkpoint_dir(lines.sparkSession)
    counts = rows.groupBy("before", "state", "marker", "shape").count().checkpoint()
    opening = counts.where("state % 2 = 0")
    turns = opening.agg(F.sum("count")).first()[0] or 0
    kept = opening.where("marker <> ''").groupBy("marker").agg(F.sum("count").alias("n")).where(F.col("n") >= min_marker_share * turns)
    steps = counts.groupBy("before", "state").agg(F.sum("count").alias("n")).collect()
    shapes = counts.groupBy("state", "shape").agg(F.sum("count").alias("n")).collect()
    named = counts.join(kept.select("marker"), "marker").groupBy("state", "marker").agg(F.sum("count").alias("n")).collect()

    states = 2 * len(ROLES)
    start, step, shape = np.full(states, 0.1), np.full((states, states), 0.1), np.full((8, states), 0.5)
    for r in steps:
        if r["before"] is None:
            start[r["state"]] += r["n"]
        else:
            step[r["before"], r["state"]] += r["n"]
    for r in shapes:
        shape[r["shape"], r["state"]] += r["n"]
    total = shape.sum(0)
    markers = {r["marker"]: np.full(states, 0.1) for r in named}
    for r in named:
        markers[r["marker"]][r["state"]] += r["n"]
    rest = np.maximum(total - sum(markers.values(), np.zeros(states)), 0.1)
    return TranscriptModel(np.log(start / start.sum()), np.log(step / step.sum(1, keepdims=True)),
                           {m: np.log(n / total) for m, n in markers.items()}, np.log(rest / total),
                           np.log(shape / total))


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel, id_col: str = "conv_id",
                      text_col: str = "text") -> DataFrame:
    """Return (conv_id, turns, rendered), one row per input row.

    ``turns`` is an array of (role, text) and ``rendered`` the conversation in one
    canonical form, ``<|role|>`` and the text on lines of their own.  Null and blank
    transcripts have no turns.  Other columns are ignored.
    """
    def parse(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            turns = [[{"role": r, "text": t} for r, t in model.turns(text or "")] for text in part["text"]]
            yield pd.DataFrame({"conv_id": part["conv_id"], "turns": turns})

    rows = transcripts.select(F.col(id_col).alias("conv_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    turns = rows.mapInPandas(parse, f"conv_id {id_type}, turns array<struct<role:string,text:string>>")
    return turns.withColumn("rendered", F.concat_ws("\n", F.transform(
        "turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"]))))
