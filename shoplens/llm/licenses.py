"""Find licence notices in texts by the Dice coefficient over word bigrams.

Passages are normalised to lower-case words and compared with licence templates:
twice the shared word bigrams over the bigrams of both.  Lines, sentences and
paragraphs are passages, and so is every run of words as long as a template,
which finds notices inside a longer sentence and texts of many paragraphs.

A passage can only reach the threshold if it holds most bigrams of the template
within a short distance.  All texts of a batch are searched for such places at
once, and only texts that have one are compared passage by passage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as "
    "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
    "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.")
_GNU_GRANT = _GNU_HEADER[:_GNU_HEADER.index(" This program is distributed")]
_GNU = {"GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
        "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
        "AGPL-3.0": ("Affero General Public License", "3")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Notices by which texts name their licence, and the usual file headers, by SPDX identifier.
NOTICES = {
    "MIT": ("Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                   "language governing permissions and limitations under the License."),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "MPL-2.0": ("This work is subject to the terms of the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "CC0-1.0": ("Released under CC0 1.0 Universal.",),
    **{name: (f"This work is licensed under the GNU {title}, version {version}.", _GNU_GRANT.format(title, version),
              _GNU_HEADER.format(title, version)) for name, (title, version) in _GNU.items()},
    **{f"CC-{code}-4.0": (f"Licensed under CC {code} 4.0.",
                          f"This work is licensed under a Creative Commons {title} 4.0 International License.")
       for code, title in _CREATIVE_COMMONS.items()},
}
# Titles of licence texts.  In the middle of a sentence they are mere mentions.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License Version 2.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    **{name: (f"GNU {title} version {version}", f"GNU {title} v{version}") for name, (title, version) in _GNU.items()},
    **{f"CC-{code}-4.0": (f"CC {code} 4.0", f"{title} 4.0 International", f"Creative Commons {title} 4.0 International",
                          f"Creative Commons {title} 4.0 International Public License")
       for code, title in _CREATIVE_COMMONS.items()},
}


def _templates() -> dict[str, tuple[str, ...]]:
    """The notices, the SPDX tag and, where it is stored, the whole text of each licence."""
    whole = {f.name.removesuffix(".txt"): (f.read_text("utf-8"),)
             for f in files("shoplens.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    return {name: (*texts, f"SPDX-License-Identifier: {name}", *whole.get(name, ())) for name, texts in NOTICES.items()}


TEMPLATES = _templates()
_RESULT = pa.list_(pa.struct([("license", pa.string()), ("score", pa.float64()), ("passage", pa.string())]))
_WORD = re.compile(r"\w+(?:\.\w+)*")
# What lies between lines, sentences and paragraphs.
_BREAKS = (re.compile(r"\n"), re.compile(r"(?<=[.!?])\s+|\n\s*\n"), re.compile(r"\n\s*\n"))
_PIECE = 256  # texts are searched together


class _Template(NamedTuple):
    name: str
    size: int  # in bigrams
    grams: dict[int, int]  # how often it has each bigram, by number
    anywhere: bool  # or only as a whole line, sentence or paragraph


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, tuple[str, ...]] = TEMPLATES, min_score: float = 0.8,
                  titles: Mapping[str, tuple[str, ...]] = TITLES) -> DataFrame:
    """Return (doc_id, licenses), one row per input row.

    ``licenses`` is an array of (license, score, passage) in order of the text: the
    passages that reach ``min_score`` with a template.  Of passages that overlap,
    the one that shares most bigrams with its template counts, then the higher
    score, then the name.  ``titles`` are only compared with whole lines,
    sentences and paragraphs.  A null or empty text has none.  Other columns are ignored.
    """
    finder = _Finder(templates, titles, min_score)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _PIECE):
                piece = batch.slice(first, _PIECE)
                found = finder.find([t or "" for t in piece.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found, _RESULT)],
                                                 ["doc_id", "licenses"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {id_type}, licenses array<struct<license:string,score:double,passage:string>>")


class _Finder:
    """Compares texts with templates; words and bigrams of the templates are numbered from 1."""

    def __init__(self, templates, titles, min_score: float):
        texts = [(name, _WORD.findall(_lower(text)), anywhere) for group, anywhere in ((templates, True), (titles, False))
                 for name, several in group.items() for text in several]
        self._words = {w: i for i, w in enumerate(sorted({w for _, words, _ in texts for w in words}), 1)}
        coded = [(name, self._codes(np.array([self._words[w] for w in words], np.int64)), anywhere)
                 for name, words, anywhere in texts if len(words) > 1]
        self._known = np.unique(np.concatenate([codes for _, codes, _ in coded] or [np.zeros(0, np.int64)]))
        self._templates = [_Template(name, len(codes), Counter((np.searchsorted(self._known, codes) + 1).tolist()), anywhere)
                           for name, codes, anywhere in coded]
        self._holds = np.zeros((len(self._templates), len(self._known) + 1), bool)
        for row, template in zip(self._holds, self._templates):
            row[list(template.grams)] = True
        self._min_score = min_score

    def _codes(self, words: np.ndarray) -> np.ndarray:
        return words[:-1] * (len(self._words) + 1) + words[1:]

    def find(self, texts: list[str]) -> list[list[dict]]:
        look = self._words.get
        numbers = [[look(w, 0) for w in _WORD.findall(_lower(t))] + [0] for t in texts]
        starts = np.cumsum([0, *map(len, numbers)])
        words = np.array([n for text in numbers for n in text], np.int64)
        both = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        grams = np.zeros(len(words), np.int64)
        if len(self._known) and len(both):
            codes = self._codes(words)[both]
            place = np.searchsorted(self._known, codes).clip(max=len(self._known) - 1)
            grams[both] = np.where(self._known[place] == codes, place + 1, 0)
        suspects = self._suspects(grams, starts)
        return [self._best(text, grams[starts[i]:max(starts[i], starts[i + 1] - 2)].tolist(), suspects[i])
                if i in suspects else [] for i, text in enumerate(texts)]

    def _suspects(self, grams: np.ndarray, starts: np.ndarray) -> dict[int, list[_Template]]:
        """The templates that each text may reach the threshold with, by the number of the text."""
        places = np.flatnonzero(grams)
        present, found = grams[places], defaultdict(list)
        for template, holds in zip(self._templates, self._holds):
            least = max(1, math.ceil(template.size * self._min_score / (2 - self._min_score) - 1e-9))
            at = places[holds[present]]
            if len(at) >= least:
                near = at[least - 1:] - at[:len(at) - least + 1] < template.size * (2 - self._min_score) / self._min_score
                for text in np.unique(np.searchsorted(starts, at[:len(near)][near], "right") - 1).tolist():
                    found[text].append(template)
        return found

    def _best(self, text: str, grams: list[int], templates: list[_Template]) -> list[dict]:
        """The passages of a text that match, none overlapping another."""
        spans = [m.span() for m in _WORD.finditer(_lower(text))]
        begins = [a for a, _ in spans]
        hits = []  # (-shared, -score, name, whether cut by length, first word, last word, start, end)
        for start, end in dict.fromkeys(_passages(text)):
            first, last = bisect_left(begins, start), bisect_left(begins, end) - 1
            size, own = last - first, None
            for t in templates:
                if size > 0 and 2 * min(size, t.size) >= self._min_score * (size + t.size):
                    own = own or Counter(grams[first:last])
                    shared = sum(min(n, t.grams.get(g, 0)) for g, n in own.items())
                    if 2 * shared >= self._min_score * (size + t.size):
                        hits.append((-shared, -2 * shared / (size + t.size), t.name, False, first, last, start, end))
        for t in templates:
            if t.anywhere:
                size = min(t.size, len(grams))
                for first, shared in enumerate(_shared(grams, t.grams, size)):
                    if 2 * shared >= self._min_score * (size + t.size):
                        hits.append((-shared, -2 * shared / (size + t.size), t.name, True, first, first + size,
                                     spans[first][0], spans[first + size][1]))
        taken, free = [], np.ones(len(spans), bool)
        for hit in sorted(hits, key=lambda hit: (*hit[:6], hit[7] - hit[6])):
            words = slice(hit[4], hit[5] + 1)
            if free[words].all():
                free[words] = False
                taken.append(hit)
        return [{"license": hit[2], "score": -hit[1], "passage": text[hit[6]:hit[7]]}
                for hit in sorted(taken, key=lambda hit: hit[4])]


def _lower(text: str) -> str:
    """Lower case of the same length; only this one letter would become two."""
    return text.replace("İ", "i").lower()


def _passages(text: str) -> Iterator[tuple[int, int]]:
    """Where the lines, sentences and paragraphs of a text start and end."""
    for breaks in _BREAKS:
        start = 0
        for found in breaks.finditer(text):
            yield start, found.start()
            start = found.end()
        yield start, len(text)


def _shared(grams: list[int], wanted: dict[int, int], size: int) -> Iterator[int]:
    """How many bigrams each run of ``size`` bigrams shares with a template."""
    have, shared = defaultdict(int), 0
    for i, gram in enumerate(grams):
        if gram in wanted:
            have[gram] += 1
            shared += have[gram] <= wanted[gram]
        if i >= size and (old := grams[i - size]) in wanted:
            shared -= have[old] <= wanted[old]
            have[old] -= 1
        if i >= size - 1:
            yield shared
