"""Near-duplicate documents: a grouped prefix join on word shingles.

Two documents are linked when their sets of word shingles overlap by a given
Jaccard similarity.  A similar pair must share a shingle among the rarest ones
of both documents (their prefixes), so only prefixes are joined.

1. Documents with equal sets count as one set from then on.
2. All shingles meet in hash buckets, packed many to a row, where the sets that
   hold each shingle are counted.  A shingle of one set only can link nothing, so
   it only uses up its set's prefix; most sets run out of prefix this way and
   leave the join.
3. Sets with equal prefix and size form a group.  Groups that share a prefix
   shingle are filtered by size and by the number of shared shingles they can
   still reach, then expanded to their members, which are verified exactly.

Links are followed in two rounds, so that a large family of near copies does not
yield all its pairs: first each set is compared with the most typical set that it
shares a prefix shingle with.  Then components that share a prefix shingle but
are not connected yet are compared, in blocks, until two of their sets match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.wordhash import hash_shingles, hash_words, mix, text_pieces
from shoplens.session import ensure_checkpoint_dir

# Shingles that meet in one bucket, on average: some 150 MB of memory.
BUCKET_SHINGLES = 2_000_000
# Sets of a large component are compared in blocks of about this many.
BLOCK_SETS = 128
_LOW_BITS = 40  # of a shingle's hash are sent to its bucket; the bucket number stands for others


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, min_percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``id_col`` is a long.  Returns (doc_id, n_shingles, component_id), one row per
    input row: the size of its shingle set and the smallest ID of its group.  Two
    documents are linked when 100 * shared shingles >= ``min_percent`` * all
    shingles of both.  Words lie between white space, and A-Z count as a-z.  A
    text of fewer than ``shingle_words`` words has one shingle.  Null, empty and
    blank texts have none and form groups of their own.  Rows without an ID
    neither link nor join a group.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = texts.mapInArrow(partial(_describe_sets, size=shingle_words),
                            "doc_id long, n_shingles long, set_id long").checkpoint()
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = int(total // BUCKET_SHINGLES) + 1
    suspects = (
        texts.where("doc_id is not null")
        .mapInArrow(partial(_deal_shingles, size=shingle_words, buckets=buckets), _PACKED)
        .groupBy("bucket").applyInPandas(lambda rows: _count_sets(rows, buckets), _PACKED)
        .groupBy("bucket").applyInPandas(
            lambda rows: _prefixes(rows, min_percent),
            "set_id long, n long, shared long, shingles array<long>, prefix array<long>")
        .checkpoint())
    components = _link(suspects, min_percent)

    whole = sets.where("doc_id is not null and n_shingles > 0")
    classes = (whole.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
                    .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .withColumn("component", F.coalesce("component", "set_id")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = classes.join(smallest, "component").select("set_id", "component_id")
    labelled = whole.join(found, "set_id").select("doc_id", "n_shingles", "component_id")
    return labelled.union(sets.where("doc_id is null or n_shingles = 0")
                              .select("doc_id", "n_shingles", "doc_id"))


def _link(suspects: DataFrame, min_percent: int) -> DataFrame:
    """Components (node, component) of the sets that are similar enough."""
    groups = (suspects.groupBy("n", "prefix").agg(F.min("set_id").alias("group"))
                      .select("group", "n", "prefix"))
    members = (suspects.join(groups, ["n", "prefix"])
                       .select("set_id", "group", "n", "shared").checkpoint())
    postings = groups.select("group", F.explode("prefix").alias("shingle"))

    # Round one: each set against the most typical one that it shares a prefix shingle with.
    typical = members.groupBy("group").agg(
        F.min(F.struct((F.col("n") - F.col("shared")).alias("alone"), F.col("set_id").alias("set_id"),
                       "n", "shared")).alias("best"))
    leaders = (postings.join(typical, "group").groupBy("shingle").agg(F.min("best").alias("best")))
    leaders = postings.join(leaders, "shingle").groupBy("group").agg(F.min("best").alias("best"))
    first = _verified(
        members.join(leaders, "group").where(F.col("set_id") != F.col("best.set_id"))
               .where(_reachable(F.col("n"), F.col("shared"), F.col("best.n"), F.col("best.shared"), min_percent))
               .select("set_id", F.col("best.set_id").alias("other_id")), suspects, min_percent).checkpoint()
    joined = connected_components(first.select(F.col("set_id").alias("src"), F.col("other_id").alias("dst")))

    # Round two: components that share a prefix shingle are linked if any two of their sets are.
    sets = (members.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
                   .withColumn("component", F.coalesce("component", "set_id")).checkpoint())
    sizes = sets.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    places = (groups.join(members.groupBy("group").agg(F.first("shared").alias("shared")), "group")
                    .select("group", F.posexplode("prefix").alias("at", "shingle"), "shared"))
    places = (places.join(sets.select("group", "component", "n").distinct(), "group")
                    .groupBy("shingle", "component", "n").agg(F.min(F.col("n") - F.col("shared") + F.col("at")).alias("at")))
    several = places.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    places = places.join(several.select("shingle"), "shingle")
    a, b = places.alias("a"), places.alias("b")
    left_over = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    pairs = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component"))
                    & (left_over * (100 + min_percent) >= (F.col("a.n") + F.col("b.n")) * min_percent))
              .select(F.col("a.component").alias("a"), F.col("b.component").alias("b")).distinct())
    side = lambda name: sizes.select(F.col("component").alias(name), F.struct("size", "component").alias(f"{name}_size"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.least("a_size", "b_size")["component"].alias("small"), F.greatest("a_size", "b_size")["component"].alias("large"))

    whole = (sets.join(suspects.select("set_id", "shingles"), "set_id").join(sizes, "component")
                 .select("component", F.struct("n", "shared", "shingles").alias("set"),
                         F.pmod(F.xxhash64("set_id"), F.ceil(F.col("size") / BLOCK_SETS)).alias("block")))
    blocks = (whole.join(pairs.select(F.col("large").alias("component")).distinct(), "component", "left_semi")
                   .groupBy("component", "block").agg(F.collect_list("set").alias("sets")))
    found = (pairs.join(whole.select(F.col("component").alias("small"), "set"), "small")
                  .join(blocks.select(F.col("component").alias("large"), "sets"), "large")
                  .where(F.exists("sets", lambda other: _similar(F.col("set"), other, min_percent)))
                  .select("small", "large"))
    return connected_components(first.select(F.col("set_id").alias("src"), F.col("other_id").alias("dst")).union(found))


def _similar(a, b, min_percent: int):
    total = (a["n"] + b["n"]) * min_percent
    overlap = F.size(F.array_intersect(a["shingles"], b["shingles"]))
    return F.when(F.least(a["shared"], b["shared"]) * (100 + min_percent) >= total,
                  overlap * (100 + min_percent) >= total).otherwise(False)


def _reachable(n, shared, other_n, other_shared, min_percent: int):
    """Whether two sets of these sizes can be similar, given how many shingles each shares with any set."""
    return F.least(shared, other_shared) * (100 + min_percent) >= (n + other_n) * min_percent


def _verified(pairs: DataFrame, suspects: DataFrame, min_percent: int) -> DataFrame:
    """Keep the pairs (set_id, other_id) that are similar, by their whole sets."""
    sets = suspects.select("set_id", "n", "shingles")
    others = suspects.select(F.col("set_id").alias("other_id"), F.col("n").alias("other_n"),
                             F.col("shingles").alias("other_shingles"))
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    return (pairs.join(sets, "set_id").join(others, "other_id")
                 .where(overlap * (100 + min_percent) >= (F.col("n") + F.col("other_n")) * min_percent)
                 .select("set_id", "other_id"))


# Many (set, shingle) pairs in one row: per set its ID, size and number of shingles here, then the
# shingles of all sets in turn.
_PACKED = "bucket long, sets binary, sizes binary, counts binary, shingles binary, spread binary"


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int):
    """Yield (record batch, first row, sorted distinct shingles of each row from there on)."""
    for batch in batches:
        for first, data, bounds in text_pieces(batch.column("text")):
            words, _, word_bounds = hash_words(data, bounds)
            shingles, ends = hash_shingles(words, word_bounds, size)
            yield batch, first, [_distinct(np.sort(shingles[a:b])) for a, b in zip(ends[:-1], ends[1:])]


def _distinct(ordered: np.ndarray) -> np.ndarray:
    if len(ordered) < 2:
        return ordered
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit fingerprint of each set."""
    sums = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
    sizes = np.array([len(s) for s in sets], np.uint64)
    return mix(sums * (sizes + sizes + np.uint64(1))).view(np.int64)


def _describe_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch, first, sets in _shingle_sets(batches, size):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").slice(first, len(sets)),
             pa.array([len(s) for s in sets], pa.int64()), pa.array(_set_ids(sets))],
            ["doc_id", "n_shingles", "set_id"])


def _pack(bucket: int, sets, sizes, counts, shingles, spread) -> dict:
    return {"bucket": bucket, "sets": np.asarray(sets, np.int64).tobytes(),
            "sizes": np.asarray(sizes, np.int64).tobytes(), "counts": np.asarray(counts, np.int32).tobytes(),
            "shingles": shingles.tobytes(), "spread": np.asarray(spread, np.int32).tobytes()}


def _deal_shingles(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Send every shingle to its bucket, five bytes each."""
    schema = pa.schema([("bucket", pa.int64()), *[(c, pa.binary()) for c in
                                                  ("sets", "sizes", "counts", "shingles", "spread")]])
    for _, _, sets in _shingle_sets(batches, size):
        ids, sizes = _set_ids(sets), np.array([len(s) for s in sets])
        if not sizes.sum():
            continue
        shingles = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), sizes)
        bucket = (shingles >> np.uint64(_LOW_BITS)).astype(np.int64) % buckets
        order = np.argsort(bucket.astype(np.int32), kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        low = shingles.view(np.uint8).reshape(-1, 8)[:, :_LOW_BITS // 8]
        rows = []
        for b in np.flatnonzero(np.diff(cuts)):
            here = order[cuts[b]:cuts[b + 1]]
            present, counts = np.unique(owners[here], return_counts=True)
            rows.append(_pack(int(b), ids[present], sizes[present], counts, low[here], []))
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _joined(frame: pd.DataFrame, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(frame[column]), kind)


def _count_sets(frame: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Count the sets that hold each shingle of a bucket; pass on those of several sets.

    They go to buckets of sets, with the number of sets that hold them.
    """
    bucket = int(frame["bucket"].iloc[0])
    low = _joined(frame, "shingles", np.uint8).reshape(-1, _LOW_BITS // 8)
    shingles = np.zeros((len(low), 8), np.uint8)
    shingles[:, :_LOW_BITS // 8] = low
    ids, where = np.unique(_joined(frame, "sets", np.int64), return_inverse=True)
    sizes = np.zeros(len(ids), np.int64)
    sizes[where] = _joined(frame, "sizes", np.int64)
    owners = np.repeat(where, _joined(frame, "counts", np.int32)).astype(np.uint64)
    shift = np.uint64(64 - _LOW_BITS)
    keys = _distinct(np.sort((shingles.view(np.uint64).ravel() << shift) | owners))
    shingles, owners = keys >> shift, (keys & np.uint64((1 << int(shift)) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    spread = np.diff(np.append(starts, len(shingles)))
    spread = np.repeat(spread, spread)
    several = spread > 1
    owners, spread = owners[several], spread[several]
    shingles = shingles[several] | np.uint64(bucket << _LOW_BITS)
    target = mix(ids.view(np.uint64)).astype(np.uint64) % np.uint64(buckets)
    order = np.lexsort((owners, target[owners]))
    owners, spread, shingles = owners[order], spread[order], shingles[order]
    cuts = np.searchsorted(target[owners], np.arange(buckets + 1, dtype=np.uint64))
    rows = []
    for b in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[b], cuts[b + 1])
        present, counts = np.unique(owners[part], return_counts=True)
        rows.append(_pack(int(b), ids[present], sizes[present], counts, shingles[part], spread[part]))
    return pd.DataFrame(rows, columns=["bucket", "sets", "sizes", "counts", "shingles", "spread"])


def _prefixes(frame: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """The sets that have prefix left for shingles of other sets, with those shingles, rarest first."""
    ids, where = np.unique(_joined(frame, "sets", np.int64), return_inverse=True)
    sizes = np.zeros(len(ids), np.int64)
    sizes[where] = _joined(frame, "sizes", np.int64)
    owners = np.repeat(where, _joined(frame, "counts", np.int32))
    shared = np.bincount(owners, minlength=len(ids))
    prefix = sizes - -(-min_percent * sizes // 100) + 1
    left = prefix - (sizes - shared)
    kept = left[owners] > 0
    owners = owners[kept]
    shingles, spread = _joined(frame, "shingles", np.int64)[kept], _joined(frame, "spread", np.int32)[kept]
    order = np.lexsort((shingles, spread, owners))
    owners, shingles = owners[order], shingles[order]
    present, starts = np.unique(owners, return_index=True)
    parts = np.split(shingles, starts[1:]) if len(present) else []
    return pd.DataFrame({"set_id": ids[present], "n": sizes[present], "shared": shared[present],
                         "shingles": parts, "prefix": [p[:left[i]] for i, p in zip(present, parts)]})
