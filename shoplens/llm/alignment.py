"""Align the tokens that two tokenizers cut the same texts into.

One tokenizer is a byte-level one, stored as a file of the tokenizers library (A),
the other a sentencepiece model (B).  Wherever a token of each ends at the same byte, both
lists of IDs are cut, and each group of A tokens between two cuts stands for the
same bytes as its group of B tokens.  The pairs of IDs that meet in a group are
counted over the corpus, which tells for every A token which B token it usually
corresponds to, as needed to carry embeddings or logits from one model to another.

Neither tokenizer merges across a single space between two visible characters, so
the distinct words of some thousand texts are aligned once, and the texts are put
together from words.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.spaces import word_runs
from shoplens.session import ensure_checkpoint_dir

# Documents are handled in chunks of this many characters, which bounds the memory of a task.
CHUNK_CHARS = 4 << 20
# This many words are tokenized in one call.
CALL_WORDS = 256
_CHUNK = ("chunk long, doc_ids array<long>, totals array<long>, digests array<string>, pairs array<long>, "
          "holders array<long>, bounds array<long>, steps binary, times binary")
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")
# The words, numbers, signs and spaces that byte-level tokenizers merge within.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer stored at ``path``, without its special tokens.

    It gives the IDs of the tokenizers library in a fifth of the time, as long as
    merged tokens are numbered in order of their merges; others are refused.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary, merges, letters = stored["model"]["vocab"], stored["model"]["merges"], _byte_level_letters()
    special = {token["content"] for token in stored["added_tokens"]}
    order = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    step = stored["pre_tokenizer"]
    if order != sorted(order) or step["type"] != "ByteLevel" or step["add_prefix_space"] or stored["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer with its merges in order")
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding(path, pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})


@dataclasses.dataclass
class AlignedWords:
    """The groups of many words, and the pairs of IDs linked in them, one word after the other."""

    groups: list[bytes]  # of each word, as "a1,a2|b1;a3|b2,b3;"
    totals: np.ndarray  # of each word: A tokens, B tokens, groups, links, 1 if its tokens don't spell it
    pairs: np.ndarray  # A ID << 32 | B ID
    times: np.ndarray  # how often the word links the pair
    bounds: np.ndarray  # where the pairs of each word begin, and the end


class TokenAligner:
    """Aligns words in a byte-level tokenizer (A) and a piece tokenizer (B)."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self._a = _byte_level_encoding(bytes_path)
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{pieces_path} has pieces that reach over several words")
        self._a_bytes = {i: t for t, i in self._a._mergeable_ranks.items()}
        self._b_bytes = dict(enumerate(bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                                       for i, p in enumerate(pieces)))
        ids = range(max(max(self._a_bytes), len(pieces)) + 1)
        self._written = {end: np.array([b"%d" % i + end for i in ids], object) for end in (b",", b"|", b";")}

    def align(self, words: list[str]) -> AlignedWords:
        """Align each word with a space before it."""
        apart = {i for i, w in enumerate(words) if not w or w.strip() != w or "▁" in w}
        plain = [i for i in range(len(words)) if i not in apart]
        calls = [plain[i:i + CALL_WORDS] for i in range(0, len(plain), CALL_WORDS)] + [[i] for i in apart]
        order, a, b, failed = [], [], [], []
        while calls:
            call = calls.pop()
            text = " ".join([words[i] for i in call])
            spelled = (" " + text).encode()
            a_ids, b_ids = self._a.encode_ordinary(" " + text), self._b.encode(text)
            if (b"".join(map(self._a_bytes.__getitem__, a_ids)) == spelled
                    and b"".join(map(self._b_bytes.__getitem__, b_ids)) == spelled):
                order += call
                a.append(a_ids)
                b.append(b_ids)
            elif len(call) == 1:
                failed += call
            else:
                calls += [call[:len(call) // 2], call[len(call) // 2:]]
        return self._aligned([len(words[i].encode()) + 1 for i in order], list(chain(*a)), list(chain(*b)),
                             np.array(order + failed, np.int64), len(words))

    def _aligned(self, sizes: list[int], a: list[int], b: list[int], order: np.ndarray, n_words: int) -> AlignedWords:
        """Cut both ID lists wherever tokens of both end, and expand the links of every slice."""
        a_ends = {end: i for i, end in enumerate(accumulate(map(len, map(self._a_bytes.__getitem__, a))), 1)}
        b_ends = {end: i for i, end in enumerate(accumulate(map(len, map(self._b_bytes.__getitem__, b))), 1)}
        cuts = sorted(a_ends.keys() & b_ends.keys())
        n = len(cuts)
        word = np.searchsorted(np.cumsum(sizes), cuts)
        a_to, b_to = (np.fromiter(map(ends.__getitem__, cuts), np.int64, n) for ends in (a_ends, b_ends))
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_sizes, b_sizes = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        a_group, b_group = np.repeat(np.arange(n), a_sizes), np.repeat(np.arange(n), b_sizes)

        written = np.concatenate([self._written[b","][a], self._written[b","][b]])
        written[a_to - 1] = self._written[b"|"][a[a_to - 1]]
        written[len(a) + b_to - 1] = self._written[b";"][b[b_to - 1]]
        place = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        token_word = np.concatenate([word[a_group], word[b_group]])[place]
        written = written[place].tolist()
        starts = np.searchsorted(token_word, np.arange(len(sizes) + 1)).tolist()

        # A group that repeats tokens links each distinct pair once, several times over.
        (a_key, a_times), (b_key, b_times) = (
            np.unique(group << 32 | ids, return_counts=True) for group, ids in ((a_group, a), (b_group, b)))
        m, k = np.bincount(a_key >> 32, minlength=n), np.bincount(b_key >> 32, minlength=n)
        links = m * k
        group = np.repeat(np.arange(n), links)
        at = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        x, y = (np.cumsum(m) - m)[group] + at // k[group], (np.cumsum(k) - k)[group] + at % k[group]
        totals = np.zeros((n_words, 5), np.int64)
        totals[:, 4] = 1
        count_in = lambda weights: np.bincount(word, weights, len(sizes)).astype(np.int64)
        totals[order[:len(sizes)]] = np.stack([count_in(a_sizes), count_in(b_sizes), count_in(None),
                                               count_in(a_sizes * b_sizes), np.zeros(len(sizes), np.int64)], axis=1)
        # Bring the words back into the order in which they came.
        groups = [b""] * n_words
        for i, first, last in zip(order.tolist(), starts, starts[1:]):
            groups[i] = b"".join(written[first:last])
        link_word = order[word[group]]
        back = np.argsort(link_word, kind="stable")
        pairs = (a_key[x] & 0xFFFFFFFF) << 32 | b_key[y] & 0xFFFFFFFF
        return AlignedWords(groups, totals, pairs[back], (a_times[x] * b_times[y])[back],
                            np.searchsorted(link_word[back], np.arange(n_words + 1)))


@cache
def _aligner(bytes_path: str, pieces_path: str) -> TokenAligner:
    """The aligner of this process."""
    return TokenAligner(bytes_path, pieces_path)


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of the weights of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights


class _Chunk:
    """The aligned documents of one chunk."""

    def __init__(self):
        self.doc_ids, self.hashes, self.totals, self.chars = [], [], [], 0
        self._waiting, self._chars_waiting, self._links = [], 0, []

    def add(self, aligner: TokenAligner, doc_id: int | None, text: str) -> None:
        doc = len(self.doc_ids)
        self.doc_ids.append(doc_id)
        self.hashes.append(None)
        self.totals.append(np.zeros(5, np.int64))
        for words in word_runs(text) if text else ():
            self._waiting.append((doc, words))
            self._chars_waiting += sum(map(len, words)) + len(words)
            if self._chars_waiting >= CHUNK_CHARS:
                self._count(aligner)
        self.chars += len(text) + 100

    def _count(self, aligner: TokenAligner) -> None:
        """Align all waiting words, and add up the totals and linked pairs of their documents."""
        if not self._waiting:
            return
        number = defaultdict(count().__next__)
        places = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for _, words in self._waiting]
        found = aligner.align(list(number))
        for (doc, _), at in zip(self._waiting, places):
            text = b"".join(map(found.groups.__getitem__, at.tolist()))[:-1]
            self.totals[doc] += found.totals[at].sum(axis=0)
            if self.hashes[doc] is None:
                self.hashes[doc] = hashlib.sha256(text)
            else:
                self.hashes[doc].update(b";" + text)
        pairs, pair_of = np.unique(found.pairs, return_inverse=True)
        at = np.concatenate(places)
        sizes = np.diff(found.bounds)[at]
        taken = np.arange(sizes.sum()) + np.repeat(found.bounds[at] - np.cumsum(sizes) + sizes, sizes)
        docs = np.repeat(np.repeat([doc for doc, _ in self._waiting], [len(at) for at in places]), sizes)
        keys, times = _summed(docs * len(pairs) + pair_of[taken], found.times[taken])
        self._links.append((keys // max(len(pairs), 1), pairs[keys % max(len(pairs), 1)], times))
        self._waiting, self._chars_waiting = [], 0

    def row(self, aligner: TokenAligner, number: int) -> pa.RecordBatch:
        """The chunk as one row; documents whose tokens don't spell their text keep no links."""
        self._count(aligner)
        totals = np.array(self.totals).reshape(-1, 5)
        failed = totals[:, 4] > 0
        totals[failed] = 0
        docs, pairs, times = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*self._links or [([],) * 3]))
        keep = ~failed[docs.astype(np.int64)]
        pairs, pair_of = np.unique(pairs[keep].astype(np.int64), return_inverse=True)
        keys, times = _summed(docs[keep].astype(np.int64) * len(pairs) + pair_of, times[keep].astype(np.int64))
        at = keys % max(len(pairs), 1)
        digests = ["" if bad or not h else h.hexdigest() for h, bad in zip(self.hashes, failed)]
        row = {"chunk": number, "doc_ids": self.doc_ids, "totals": totals[:, :4].ravel(), "digests": digests,
               "pairs": pairs, "holders": np.bincount(at, minlength=len(pairs)),
               "bounds": np.searchsorted(keys // max(len(pairs), 1), np.arange(len(failed) + 1)),
               # Steps from pair to pair are small numbers, which compress well.
               "steps": np.diff(at, prepend=0).astype("<i4").tobytes(), "times": times.astype("<i8").tobytes()}
        schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("totals", pa.list_(pa.int64())),
                            ("digests", pa.list_(pa.string())), ("pairs", pa.list_(pa.int64())),
                            ("holders", pa.list_(pa.int64())), ("bounds", pa.list_(pa.int64())),
                            ("steps", pa.binary()), ("times", pa.binary())])
        return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align every text in both tokenizers: (documents, pairs).

    ``bytes_path`` and ``pieces_path`` are tokenizer files that every executor can
    read.  Documents: (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256), where links are the pairs of an A and a B token that share a
    group, ``n_best`` those whose B token is the most frequent partner of their A
    token, ``count_sum`` adds up how many documents hold each link's pair, and the
    digest is that of all groups.  Pairs: (a_id, b_id, n_docs, is_best).

    Marks of special tokens inside a text count as plain text.  A text that is null or
    empty, or that the tokens of either side don't spell exactly, has no tokens: zeros
    and an empty digest.  Every row gives a row, also one with a repeated or null ID.

    Each task stores what it aligned below the checkpoint folder, with one entry for
    each distinct pair of a chunk of documents.  Only these entries are shuffled to be
    counted, and the counts come back to each chunk the same way.
    """
    spark = docs.sparkSession
    path = posixpath.join(ensure_checkpoint_dir(spark), f"aligned-{uuid.uuid4()}")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _aligner(bytes_path, pieces_path), _Chunk()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    chunk.add(aligner, doc_id, text)
                    if chunk.chars >= CHUNK_CHARS:
                        yield chunk.row(aligner, number)
                        chunk, number = _Chunk(), number + 1
        if chunk.doc_ids:
            yield chunk.row(aligner, number)

    # Parquet is written and read many rows at once, whatever their size.  A file for each
    # chunk keeps that to one chunk, however many a task aligns.
    rows.mapInArrow(aligned, _CHUNK).write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)
    stored = spark.read.schema(_CHUNK).parquet(path)
    entries = (stored.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("at", "entry"))
                     .select("chunk", "at", "entry.pairs", "entry.holders"))
    counts = entries.groupBy("pairs").agg(F.sum("holders").alias("n_docs"))
    a_id = F.shiftright("pairs", 32)
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("n_docs").alias("most"))
    counts = (counts.withColumn("a_id", a_id).join(most, "a_id")
                    .select("pairs", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best")))
    answers = entries.join(counts, "pairs").select(F.col("chunk").alias("of"), "at", "n_docs", "is_best")
    chunks = spark.read.schema(_CHUNK).parquet(path).drop("pairs", "holders")
    documents = chunks.groupBy("chunk").cogroup(answers.groupBy("of")).applyInArrow(_documents, _RESULT)
    pairs = counts.select(a_id.alias("a_id"), F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("b_id"), "n_docs", "is_best")
    return documents, pairs


def _documents(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """One row for each document of a chunk, from the counts of the chunk's pairs."""
    column = lambda name: np.array(chunk.column(name).combine_chunks().values)
    bounds = column("bounds")
    order = np.argsort(answers.column("at").to_numpy())
    n_docs = answers.column("n_docs").to_numpy()[order]
    is_best = np.array(answers.column("is_best"), dtype=bool)[order]
    steps, times = (chunk.column(name)[0].as_buffer() for name in ("steps", "times"))
    at, times = np.cumsum(np.frombuffer(steps, "<i4")), np.frombuffer(times, "<i8")
    added = lambda values: np.diff(np.r_[0, np.cumsum(values)][bounds])
    totals = column("totals").reshape(-1, 4)
    columns = [chunk.column("doc_ids").combine_chunks().values, *map(pa.array, totals.T),
               pa.array(added(times * is_best[at]).astype(np.int64)), pa.array(added(times * n_docs[at]).astype(np.int64)),
               chunk.column("digests").combine_chunks().values]
    return pa.Table.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
