"""Cut texts at spaces that no byte-level or piece tokenizer merges across."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r"(?<=\S) (?=\S)")
# Every white space character but the space and the line feed.
_OTHER = re.findall(r"[^\S \n]", "".join(map(chr, range(0x3001))))
_BESIDE = ("  ", " \n", "\n ", *_OTHER)
_CUT_OR_LINE = re.compile(r"(?<=\S)(?: (?=\S)|(?=\n\S))")
# Texts with white space other than single spaces and line breaks between visible characters.
_WIDE = f"^[ \n]|[ \n]{{2}}|[ \n]\\z|[{''.join(_OTHER)}]"

# Signs that end a word, and the letter or digit before them.
_SIGNS = r"""([0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{17F}])([!"#$%&'),.:;?*]+)( |\n|\z)"""


def split_words(text: str) -> list[str]:
    """The parts of ``text`` between single spaces that have a visible character on both sides."""
    if text[:1] == " " or text[-1:] == " " or any(space in text for space in _BESIDE):
        return _CUT.split(text)
    return text.split(" ")


def word_runs(text: str, size: int = 1 << 20) -> Iterator[list[str]]:
    """The parts of ``split_words`` in lists that cover some ``size`` characters each."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield split_words(text[start:cut.start()])
        start = cut.end()
    yield split_words(text[start:])


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts, one after the other, and how many each text has.

    Texts are cut where ``split_words`` cuts, before single line breaks between visible characters,
    and mostly before signs that end a word.  A part that follows a space comes without it, one
    that opens a line with its break, and signs that follow a word with a vertical tab before them.
    """
    texts = texts.cast(pa.large_string())
    wide = pc.match_substring_regex(texts, _WIDE)
    plain = pc.replace_substring_regex(texts.filter(pc.invert(wide)), _SIGNS, "\\1 \v\\2\\3")
    plain = pc.split_pattern(pc.replace_substring(plain, "\n", " \n"), " ")
    others = [_CUT_OR_LINE.split(text) for text in texts.filter(wide).to_pylist()]
    parts = pa.concat_arrays([plain.flatten(), pa.array(list(chain.from_iterable(others)), pa.large_string())])
    wide = wide.to_numpy(zero_copy_only=False)
    sizes = np.zeros(len(texts), np.int64)
    sizes[~wide], sizes[wide] = pc.list_value_length(plain).to_numpy(), [len(words) for words in others]
    if others:
        order = np.argsort(wide, kind="stable")
        starts = np.zeros(len(texts), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        parts = parts.take(pa.array(range_places(starts, sizes)))
    return parts, sizes


def range_places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of ranges that begin at ``starts``, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
