"""Tokenize a corpus into compact blocks of token IDs, and read them back.

Documents are arranged by ID, and each task writes its documents in blocks of a
few million tokens.  Inside a block the token IDs are replaced by their rank in
order of frequency, so that common ones are small, and every rank is stored in
as few whole bytes as it needs.  The lengths stand apart in control bytes, four
to a byte, from which numpy finds all ranks of a block by table lookup.  Blocks
are rows of a Parquet table: each holds its documents' IDs and token counts, its
table of ranks, the control bytes and the data, and can be read on its own.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.spaces import range_places, split_lines

BLOCK_TOKENS = 2_000_000
# Texts in one call of the tokenizer, whose results take many times the memory of their IDs.
CALL_TEXTS = 256
_FIELDS = [("part", pa.int64()), ("block", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
           ("counts", pa.list_(pa.int64())), ("ranks", pa.binary()), ("control", pa.binary()), ("data", pa.binary())]
_BLOCKS = ("part long, block long, n_tokens long, doc_ids array<long>, counts array<long>, ranks binary, "
           "control binary, data binary")
# The four lengths that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranks, control, data) of an array of token IDs."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    present = present[np.argsort(-counts[present], kind="stable")]
    place = np.zeros(len(counts), np.uint32)
    place[present] = np.arange(len(present), dtype=np.uint32)
    ranks = place[ids]
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return present.astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def unpack_ids(ranks: bytes, control: bytes, data: bytes, n_tokens: int) -> np.ndarray:
    """The token IDs that ``pack_ids`` packed."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n_tokens]
    whole = np.zeros((n_tokens, 4), np.uint8)
    whole[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranks, "<u4")[whole.view("<u4").ravel()]


class WordTokenizer:
    """Encodes whole texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never merges across a single space or line break between two visible
    characters, nor a letter with the sign after it, so texts are cut there.  Every word gets
    a number, and the IDs of all numbered words lie one after the other, so that a text is
    looked up as a whole.  Beyond ``max_words`` only words that came repeatedly are kept, half
    as many at most, because most words of a large corpus never come again.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._line = self._encode(["\n"])[0]
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._apart = re.compile("|".join([r"\s", *added]))
        self._max_words = max_words
        self._numbers = defaultdict(count().__next__)
        self._ids, self._starts, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Number the most used words anew and drop the others."""
        kept = np.argsort(-self._uses, kind="stable")[:min(self._max_words // 2, np.count_nonzero(self._uses > 1))]
        words = list(self._numbers)
        self._numbers = defaultdict(count(len(kept)).__next__, {words[n]: i for i, n in enumerate(kept.tolist())})
        sizes = self._sizes[kept]
        self._ids = self._ids[range_places(self._starts[kept], sizes)]
        self._starts, self._sizes = np.cumsum(sizes) - sizes, sizes
        # Halved, so that words which stop coming are dropped in time.
        self._uses = self._uses[kept] // 2

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for i in range(0, len(texts), CALL_TEXTS)
                for e in self._tokenizer.encode_batch_fast(texts[i:i + CALL_TEXTS], add_special_tokens=False)]

    def encode(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The IDs of all texts, one after the other, and how many each text has."""
        parts, n_words = split_lines(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts)
        opens = np.cumsum(n_words) - n_words
        follows = np.ones(len(parts), bool)
        follows[opens] = False
        words = parts.filter(pa.array(follows)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self._numbers) > self._max_words:
            self._forget()
        known = len(self._numbers)
        numbers = np.fromiter(map(self._numbers.__getitem__, distinct), np.int64, len(distinct))
        self._learn(list(islice(reversed(self._numbers), len(self._numbers) - known))[::-1])
        at = numbers[words.indices.to_numpy()]
        uses = np.bincount(at, minlength=len(self._numbers))
        uses[:known] += self._uses
        self._uses = uses
        # The first word of a text has no space before it, so it is encoded on its own.
        firsts = self._encode(parts.take(pa.array(opens)).to_pylist())
        first_sizes = np.fromiter(map(len, firsts), np.int64, len(firsts))
        ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(firsts), np.uint32, first_sizes.sum())])
        starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(first_sizes) - first_sizes])
        sizes = np.concatenate([self._sizes, first_sizes])
        at = np.insert(at, opens - np.arange(len(texts)), len(self._sizes) + np.arange(len(texts)))
        each = sizes[at]
        return ids[range_places(starts[at], each)], np.add.reduceat(each, opens)

    def _learn(self, words: list[str]) -> None:
        """Encode words as ``split_lines`` cuts them; plain ones share a call, a line apart.

        White space and the tokenizer's added tokens, such as an end mark, would change how a line break is read.
        """
        opens_line = np.array([w[0] == "\n" for w in words], bool)
        plain = [i for i, w in enumerate(words) if "\n" not in w[1:]]
        groups = [plain[i:i + 24] for i in range(0, len(plain), 24)]
        plain = list(chain.from_iterable(
            [g for g in groups if not self._apart.search("".join([words[i].lstrip("\n\v") for i in g]))]))
        # A space and plain letters are one part for the tokenizer, so its merges can be applied at once.
        letters = [i for i in plain if words[i].isascii() and words[i].isalpha()]
        alone = sorted(set(range(len(words))).difference(plain))
        plain = sorted(set(plain).difference(letters))
        # Every word of a call ends with a line break, whose place tells the words apart, and one that
        # opens a line begins with the break before it.
        texts = [(" " + "\n ".join([words[i] for i in plain[at:at + 24]]) + "\n").replace(" \n", "").replace(" \v", "")
                 for at in range(0, len(plain), 24)]
        ids = np.array([*self._line, *chain.from_iterable(self._encode(texts))], np.uint32)
        ends = np.flatnonzero(ids == self._line[0])
        others = self._encode([(" " + words[i]).replace(" \n", "\n").replace(" \v", "") for i in alone])
        others += [[token.id for token in self._model.tokenize("Ġ" + words[i])] for i in letters]
        other_sizes = np.fromiter(map(len, others), np.int64, len(others))
        with_break = opens_line[np.array(plain, np.int64)]
        first = np.concatenate([ends[:-1] + 1 - with_break, len(ids) + np.cumsum(other_sizes) - other_sizes])
        size = np.concatenate([np.diff(ends) - 1 + with_break, other_sizes])
        back = np.argsort(np.array(plain + alone + letters, np.int64))
        self._starts = np.concatenate([self._starts, len(self._ids) + first[back]])
        self._sizes = np.concatenate([self._sizes, size[back]])
        self._ids = np.concatenate([self._ids, ids, np.fromiter(chain.from_iterable(others), np.uint32, other_sizes.sum())])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from task to task.

    Spark runs a task on every core, so threads of the tokenizer's own would only take memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token IDs of every text to a new table at ``path``, in ascending order of ID.

    ``tokenizer_path`` is a file of the tokenizers library that every executor can
    read.  ``end_id`` follows each document.  Null counts as empty.  Rows that
    repeat an ID are all written, in order of their texts; those without one come first.
    """
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
                .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        part, number, doc_ids, ids, counts, size = TaskContext.get().partitionId(), 0, [], [], [], 0
        for batch in batches:
            for first in range(0, len(batch), 512):
                piece = batch.slice(first, 512)
                found, lengths = tokenizer.encode(piece.column("text"))
                doc_ids += piece.column("doc_id").to_pylist()
                ids.append(np.insert(found, np.cumsum(lengths), end_id))
                counts += (lengths + 1).tolist()
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield _block(part, number, doc_ids, np.concatenate(ids), counts)
                    number, doc_ids, ids, counts, size = number + 1, [], [], [], 0
        if doc_ids:
            yield _block(part, number, doc_ids, np.concatenate(ids), counts)

    rows.mapInArrow(blocks, _BLOCKS).write.parquet(path)


def _block(part: int, number: int, doc_ids: list, ids: np.ndarray, counts: list[int]) -> pa.RecordBatch:
    row = [part, number, len(ids), doc_ids, counts, *pack_ids(ids)]
    return pa.RecordBatch.from_pylist([dict(zip([n for n, _ in _FIELDS], row))], schema=pa.schema(_FIELDS))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that ``write_tokens`` wrote: (doc_id, start, n_tokens, ids), one row per document.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    little-endian 32-bit integers.  The running count over blocks has one row for
    some two million tokens.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["ranks"], row["control"], row["data"], row["n_tokens"]).tobytes()
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                for i in range(0, len(ends), 1000):
                    part = slice(i, i + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["part"]] * len(ends[part])), pa.array([row["block"]] * len(ends[part])),
                         pa.array(row["doc_ids"][part], pa.int64()), pa.array(starts[part]),
                         pa.array(row["counts"][part], pa.int64()),
                         pa.array([ids[4 * a:4 * b] for a, b in zip(starts[part], ends[part])], pa.binary())],
                        ["part", "block", "doc_id", "at", "n_tokens", "ids"])

    rows = blocks.mapInArrow(documents, "part long, block long, doc_id long, at long, n_tokens long, ids binary")
    return (rows.join(F.broadcast(starts) if starts.count() <= 1_000_000 else starts, ["part", "block"])
                .select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids"))


