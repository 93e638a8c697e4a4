"""Find benchmark passages inside training documents.

A benchmark item is cut into windows of consecutive words; a document word is
hit when it lies inside any occurrence of a window.  A window can only occur
where its rarest word occurs, so that one word is the prefix that documents are
joined on: words are ordered by how often all documents use them.  A candidate
is dropped when the window would stick out of the document at either end, and
is otherwise compared word by word.  Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

# A word is a run of digits, letters and characters beyond ASCII; A-Z count as a-z.
_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text_col: str):
    """The words of a text column; null has none."""
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), _UPPER + _BREAKS, _LOWER + " " * len(_BREAKS))
    return F.array_remove(F.split(text, " "), "")


def _tokenized(rows: DataFrame, id_col, text_col: str, name: str) -> DataFrame:
    """(name, words) of every row.

    The array is passed through a generator, since Spark would otherwise split
    the text again wherever a later step refers to the array.
    """
    return rows.select(id_col.alias(name), F.explode_outer(F.array(words_of(text_col))).alias("words"))


def contaminated_words(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window_words: int = 10,
                       broadcast_windows: int = 200_000) -> DataFrame:
    """Count the words of each document that benchmark items share with it.

    Returns (doc_id, n_words, n_hit, item_ids), one row per distinct document ID:
    its words, those inside occurrences of windows of ``window_words`` words, and
    the sorted items (as strings) whose windows occur.  An item of fewer words is
    one window; an item without words or without an ID matches nothing.  Null
    texts have no words.  Documents that repeat an ID count together; those
    without an ID are reported under a null ID without hits.

    The windows are broadcast in blocks of at most ``broadcast_windows`` rows, so
    memory stays bounded; each further block scans the documents once more.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = _tokenized(docs, F.col(id_col), text_col, "doc_id")
    windows = _windows(_tokenized(benchmark, F.col(item_col).cast("string"), item_text_col, "item"), window_words)
    windows = _with_rarest_word(windows, words, broadcast_windows).checkpoint()
    blocks = -(-windows.count() // broadcast_windows) or 1

    placed = words.where("doc_id is not null").select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    size = F.size("window")
    found = reduce(DataFrame.union, [
        placed.join(F.broadcast(_block(windows, i, blocks)), "word")
              .where((start >= 0) & (start + size <= F.size("words")))
              .where(F.slice("words", start + 1, size) == F.col("window"))
              .select("doc_id", F.struct(start.alias("start"), (start + size).alias("end")).alias("span"), "items")
        for i in range(blocks)])
    # Adds up the spans in order, counting what reaches beyond the last end.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("hit"),
            F.greatest(done["end"], span["end"]).alias("end")))["hit"]
    hits = (found.groupBy("doc_id").agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
                 .select("doc_id", covered.cast("long").alias("n_hit"),
                         F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids")))
    counts = words.groupBy("doc_id").agg(F.sum(F.size("words")).cast("long").alias("n_words"))
    return counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows (window, items): the words, and the items they come from."""
    last = F.greatest(F.size("words") - window_words, F.lit(0)) + 1
    return (items.where("item is not null and size(words) > 0")
                 .select("item", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i:
                                                       F.slice("words", i, window_words))).alias("window"))
                 .groupBy("window").agg(F.collect_set("item").alias("items")))


def _with_rarest_word(windows: DataFrame, words: DataFrame, most: int) -> DataFrame:
    """Add the word of each window that the documents use least, and its place in the window."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct().checkpoint()
    blocks = -(-vocabulary.count() // most) or 1
    used = words.select(F.explode_outer("words").alias("word"))
    counts = reduce(DataFrame.union, [
        used.join(F.broadcast(_block(vocabulary, i, blocks)), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        for i in range(blocks)])
    places = (windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
                     .join(counts, "word", "left"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")
    return (places.groupBy("window").agg(rarest, F.first("items").alias("items"))
                  .where("rarest.n > 0")
                  .select("window", "items", "rarest.word", "rarest.offset"))


def _block(rows: DataFrame, i: int, blocks: int) -> DataFrame:
    return rows if blocks == 1 else rows.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == i)
