"""Phrases of two and three words that occur together more often than their parts explain.

Counts of words and phrases are kept as streams sorted by their words, in one of two
orders: by first words (prefix order) or by last words (suffix order).  A phrase meets
the count of the phrase that it begins with in prefix order, and that of the phrase that
it ends with in suffix order, so both streams are merged in step by sort-merge joins.
Phrases are counted by length: only phrases whose shorter parts are frequent enough can
be frequent themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_k_per_key
from shoplens.session import ensure_checkpoint_dir

# Each task counts this many words at a time, which bounds its memory.
BLOCK_WORDS = 1_500_000
# Bits of the filter that tells which pairs of words may be frequent: 16 MB, whatever the input.
FILTER_BITS = 27
# Counted phrases travel as one text: the words with spaces between, a tab, and the language.
_COUNTS = "phrase string, n long"
# A-Z count as a-z, a tab as a space, and punctuation and line breaks end a piece of text.
_END = b"\xff"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * _END)


def _words(text: str) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size, with ``_END`` after each piece of text."""
    data, start = text.encode().translate(_LETTERS) + _END, 0
    while start < len(data):
        end = data.find(_END, min(start + (1 << 20), len(data) - 1)) + 1
        yield [w for w in data[start:end].replace(_END, b" \xff ").split(b" ") if w]
        start = end


class _Block:
    """Words of many texts, numbered, with the language of each."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__)
        self.numbers[_END]
        self.langs = defaultdict(count().__next__)
        self.size, self._words, self._lang_of = 0, [], []  # numbers, and (language, number of words)

    def add(self, lang: str, words: list[bytes]) -> None:
        self._words.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self._lang_of.append((self.langs[lang], len(words)))
        self.size += len(words)

    def sorted(self) -> tuple[np.ndarray, np.ndarray, list[bytes], list[str]]:
        """(word numbers, language numbers, words, languages), with numbers in the order of the words.

        The end of a piece sorts last: no word holds its byte.
        """
        words = list(self.numbers)
        order = sorted(range(len(words)), key=words.__getitem__)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        return (place[np.concatenate(self._words)], np.repeat(*np.array(self._lang_of, np.int64).T),
                [words[i] for i in order], list(self.langs))


def _rows(words: list[bytes], langs: list[str], lang: np.ndarray, parts: list[np.ndarray],
          n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counted phrases as rows of ``_COUNTS``."""
    names, langs = pa.array(words[:-1], pa.binary()).cast(pa.string()), pa.array(langs, pa.string())
    for i in range(0, len(n), 200_000):
        cut = slice(i, i + 200_000)
        phrase = pc.binary_join_element_wise(*[names.take(pa.array(p[cut])) for p in parts], " ")
        phrase = pc.binary_join_element_wise(phrase, langs.take(pa.array(lang[cut])), "\t")
        yield pa.RecordBatch.from_arrays([phrase, pa.array(n[cut])], ["phrase", "n"])


def _pair_place(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place of a pair of word hashes in the filter."""
    return (first >> np.uint64(7) ^ second) & np.uint64((1 << FILTER_BITS) - 1)


def _count_short(block: _Block) -> Iterator[pa.RecordBatch]:
    """Count the words and the pairs of neighbours of a block."""
    word, lang, words, langs = block.sorted()
    end, size = len(words) - 1, len(words)
    for length in (1, 2):
        inside = word != end if length == 1 else (word[:-1] != end) & (word[1:] != end)
        key = lang * size + word if length == 1 else (lang[1:] * size + word[:-1]) * size + word[1:]
        key, n = np.unique(key[inside], return_counts=True)
        yield from _rows(words, langs, key // size ** length, [key // size % size, key % size][2 - length:], n)


def _count_triples(block: _Block, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count the runs of three words of a block whose two pairs may both be frequent."""
    word, lang, words, langs = block.sorted()
    end, size = len(words) - 1, len(words)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, size)
    place = _pair_place(hashes[word[:-1]], hashes[word[1:]])
    likely = (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    likely &= (word[:-1] != end) & (word[1:] != end)
    at = np.flatnonzero(likely[:-1] & likely[1:])
    pairs, pair = np.unique((lang[at] * size + word[at]) * size + word[at + 1], return_inverse=True)
    key, n = np.unique(pair * size + word[at + 2], return_counts=True)
    first = pairs[key // size]
    yield from _rows(words, langs, first // size ** 2, [first // size % size, first % size, key % size], n)


def _counted(docs: DataFrame, count_block) -> DataFrame:
    """Count the phrases of all texts block by block and add up the blocks."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                for words in _words(text):
                    block.add(lang, words)
                    if block.size >= BLOCK_WORDS:
                        yield from count_block(block)
                        block = _Block()
        if block.size:
            yield from count_block(block)

    return docs.mapInArrow(blocks, _COUNTS).groupBy("phrase").agg(F.sum("n").alias("n"))


def _split(phrases: DataFrame, names: list[str]) -> DataFrame:
    """Counted phrases as (lang, one column for each word, n)."""
    end = F.instr("phrase", "\t")
    words = F.split(F.col("phrase").substr(F.lit(1), end - 1), " ")
    return phrases.select(F.col("phrase").substr(end + 1, F.length("phrase")).alias("lang"),
                          *[words[i].alias(name) for i, name in enumerate(names)], "n")


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """A filter of fixed size that every given pair of words passes, and few others."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (np.fromiter((xxhash.xxh3_64_intdigest(w.encode()) for w in batch.column(c).to_pylist()),
                                         np.uint64, len(batch)) for c in ("first", "last"))
            place = _pair_place(first, second)
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (place & np.uint64(63))).view(np.int64))], ["at", "bits"])

    # There are at most 2 ** (FILTER_BITS - 6) rows.
    rows = pairs.select("first", "last").mapInArrow(places, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    table = rows.toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, "<i8")
    bits[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return bits.view(np.uint8)


def _score(a: Column, left: Column, right: Column) -> Column:
    """A million times a * a / (left * right), rounded down, in exact arithmetic."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    top = (a * a).cast("decimal(30,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", top, left * right)


def find_collocations(docs: DataFrame, min_count: int = 10, covered_percent: int = 50, most: int = 2000,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of two and three words that hold together best, for every language.

    Returns (lang, rank, phrase, a, l, r, n, score), the first ``most`` phrases of each
    language.  A phrase occurs ``a`` times, at least ``min_count``; it is cut in two parts
    that occur ``l`` and ``r`` times, where it scores lowest, and ``n`` counts all words of
    the language.  The score is a million times a * a / (l * r).  A pair is left out when a
    frequent phrase of three words holds it in at least ``covered_percent`` of its cases.

    Words end at spaces and tabs, phrases also at punctuation and line breaks.  A-Z count
    as a-z.  A null text counts as empty and a null language as ``und``; repeated rows count
    each time, and an empty table has no phrases.  Counts are exact below 10 ** 15.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    # Every word is needed for the totals, but only frequent pairs.
    is_word = F.expr("instr(substring_index(phrase, '\\t', 1), ' ') = 0")
    short = _counted(docs, _count_short).where((F.col("n") >= min_count) | is_word).checkpoint()
    pairs, words = _split(short.where(~is_word), ["first", "last"]), _split(short.where(is_word), ["word"])
    frequent: Broadcast = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(pairs))
    triples = _counted(docs, lambda block: _count_triples(block, frequent.value)).where(F.col("n") >= min_count)
    triples = _split(triples, ["first", "middle", "last"]).checkpoint()

    def merged(phrases: DataFrame, counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Add the count of the part of each phrase that ``keys`` name, by merging both sorted streams."""
        counts = counts.toDF("lang", *keys, name).hint("merge")
        return phrases.join(counts, ["lang", *keys])

    # Prefix order brings each phrase to its first words, suffix order to its last ones.
    only_words = words.select("lang", "word", "n")
    two = merged(merged(pairs, only_words, ["first"], "l"), only_words, ["last"], "r")
    inside = (triples.select("lang", "first", F.col("middle").alias("last"), "n")
              .union(triples.select("lang", F.col("middle").alias("first"), "last", "n"))
              .groupBy("lang", "first", "last").agg(F.max("n").alias("longer")).hint("merge"))
    two = (two.join(inside, ["lang", "first", "last"], "left")
              .where(F.coalesce(F.col("longer") * 100 < F.col("n") * covered_percent, F.lit(True)))
              .select("lang", F.concat_ws(" ", "first", "last").alias("phrase"), F.col("n").alias("a"),
                      F.struct(_score(F.col("n"), F.col("l"), F.col("r")).alias("score"), F.lit(1).alias("k"), "l", "r").alias("cut")))
    three = merged(merged(triples, only_words, ["first"], "l1"), pairs, ["first", "middle"], "l2")
    three = merged(merged(three, only_words, ["last"], "r2"), pairs, ["middle", "last"], "r1")
    cuts = [F.struct(_score(F.col("n"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                     F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    three = three.select("lang", F.concat_ws(" ", "first", "middle", "last").alias("phrase"), F.col("n").alias("a"),
                         F.least(*cuts).alias("cut"))
    phrases = two.union(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # One language can hold most phrases, so its first ones are found in parts first.
    parts = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = top_k_per_key(top_k_per_key(parts, ["lang", "part"], order, most), ["lang"], order, most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    # At most ``most`` phrases of each language are left.
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
