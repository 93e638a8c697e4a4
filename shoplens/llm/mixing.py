"""Mix sources to target shares of words by entropy balancing.

Every source gets a target number of words.  Among all document rates that meet
the targets and stay within the allowed repeats, entropy balancing takes those
closest to one copy each.  They are exponential in the size of the document,
``exp(tilt * size)``, with one tilt for each source: the variable of the convex dual.
Newton's method finds all tilts at once; each step sums over the document sizes of
all sources in one distributed pass.  Rates are then rounded into copies so that the
words taken still meet the targets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

_WORD = r"[^\x20\x09-\x0D]+"
_BINS = 4096  # of drawing order, in which the words of each source are counted
_NEWTON_STEPS = 100
_PRECISION = 1e-6  # of the words that the rates promise, relative to the target
# A table of sources with up to this many rows is broadcast to the documents.
BROADCAST_SOURCES = 500_000


def count_words(text_col: str):
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total_share: float = 1.5, max_repeat: float = 2.0,
                   weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in order of their names, null last, get ``weights`` in turn, and share
    ``total_share`` times all words by weight.  No source gets more than
    ``max_repeat`` times its words; what is over goes to the others by weight.
    """
    cap = F.col("source_size") * F.lit(max_repeat)
    weighted = (sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                       .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                          (F.pmod("place", F.lit(len(weights))) + 1).cast("int")))
                       .withColumn("cap", cap))
    # From the source that reaches its cap first: the level if it and all later ones stay below theirs.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(total_share)
    filled = weighted.withColumn("level", (total - before) / rest)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(Window.partitionBy())
    return (filled.withColumn("common", level)
                  .select("source", "source_size",
                          F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target")))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeat: float = 2.0, **targets) -> DataFrame:
    """How to mix: (source, source_size, target, most, tilt, cutoff), one row per source.

    A document of ``size`` words has the rate ``exp(tilt * size)``, at most ``most``.  It is
    taken as often as the whole part says, and once more if its place in the drawing order, a
    random number divided by the rest of its rate, is at most ``cutoff``.  The order is cut
    where the words taken come nearest to the target.  ``targets`` are arguments of
    ``source_targets``.  An empty table gives an empty plan.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(source_col).alias("source"), document_hash(id_col, text_col).alias("hash"),
                        count_words(text_col).alias("size"))
    sized = sized.groupBy("source", "hash", "size").agg(F.sum("size").alias("words")).checkpoint()
    sizes = sized.groupBy("source", "size").agg(F.sum("words").alias("words")).checkpoint()
    sources = source_targets(sizes.groupBy("source").agg(F.sum("words").alias("source_size")),
                             max_repeat=max_repeat, **targets).withColumn("most", F.lit(float(max_repeat)))
    plan = solve_tilts(sizes, sources)

    whole = (_with_plan(sizes, plan).groupBy("source")
             .agg(F.sum(F.floor(_rate()) * F.col("words")).alias("whole")))
    plan = (plan.join(whole.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
                .withColumn("missing", F.col("target") - F.col("whole")).drop("whole").checkpoint())
    drawn = _with_plan(sized, plan).select("source", "words", "missing", _place().alias("place")).where("place is not null")
    # Places near 1 are where the order is cut, except in small sources.
    drawn = drawn.withColumn("bin", F.floor(F.least("place", F.lit(2.0)) * (_BINS // 2)))
    running = Window.partitionBy("source").orderBy("bin")
    bins = drawn.groupBy("source", "bin").agg(F.sum("words").alias("words"), F.first("missing").alias("missing"))
    cut = (bins.withColumn("after", F.sum("words").over(running)).withColumn("before", F.col("after") - F.col("words"))
               .where("before <= missing and after > missing").select("source", "bin", "before"))
    near = drawn.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.bin") == F.col("c.bin"))) \
        .select("d.source", "place", "words", "before", "missing", "c.bin")
    taken = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("place")) - F.col("words") / 2
    cutoff = (near.withColumn("take", taken <= F.col("missing")).groupBy(F.col("source").alias("of"))
                  .agg(F.max(F.when(F.col("take"), F.col("place"))).alias("last"), F.first("bin").alias("bin")))
    # Without a place to take in the bin that is cut, the order ends just before it.
    before_bin = F.col("bin") / (_BINS // 2) - 1e-12
    everything = F.when(F.col("missing") > 0, F.lit(math.inf)).otherwise(F.lit(-1.0))
    return (plan.join(cutoff, F.col("source").eqNullSafe(F.col("of")), "left")
                .select("source", "source_size", "target", "most", "tilt",
                        F.coalesce("last", before_bin, everything).alias("cutoff")).checkpoint())


def solve_tilts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``tilt`` to (source, source_size, target, most), so that the rates meet the targets.

    ``sizes`` holds (source, size, words): all words in documents of one size.  Steps that leave
    the range in which the solution lies are replaced by its middle.  Sums are exact decimals,
    so every run finds the same tilts.
    """
    ratio = F.try_divide("target", "source_size")
    free = (F.col("source_size") > 0) & (ratio < F.col("most") * (1 - 1e-9))
    # Documents have at least one word, so a rate of exp(tilt) for each word bounds the solution.
    state = sources.select("*", F.when(free, F.lit(0.0)).when(F.col("source_size") > 0, F.log("most")).otherwise(0.0).alias("tilt"),
                           F.when(free, F.least(F.log(ratio), F.lit(0.0))).alias("low"), F.log("most").alias("high"),
                           (~free).alias("met")).checkpoint()
    for _ in range(_NEWTON_STEPS):
        if state.where("not met").isEmpty():
            break
        exact = lambda words: F.sum(words.cast("decimal(38,6)")).cast("double")
        inner = F.exp(F.col("tilt") * F.col("size")) < F.col("most")
        sums = _with_plan(sizes, state.where("not met")).groupBy(F.col("source").alias("of")).agg(
            exact(F.col("words") * _rate()).alias("words"),
            exact(F.when(inner, F.col("words") * F.col("size") * _rate()).otherwise(0.0)).alias("slope"))
        state = state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
        gap = F.log(F.col("target") / F.greatest("words", F.lit(_PRECISION)))
        close = F.col("met") | (F.abs(gap) <= _PRECISION)
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") + F.try_divide(gap * F.col("words"), F.col("slope"))
        state = (state.withColumns({"met": close, "low": low, "high": high, "step": step})
                      .withColumn("tilt", F.when(F.col("met"), F.col("tilt"))
                                           .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                                           .otherwise((F.col("low") + F.col("high")) / 2))
                      .select("source", "source_size", "target", "most", "tilt", "low", "high", "met").checkpoint())
    return state.drop("low", "high", "met")


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Add ``mix``, a struct of copies, size, source_size and target, to every document.

    It replaces a column of that name.  Rows that repeat both ID and text are drawn together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("mix")
    place = F.struct(document_hash(id_col, text_col).alias("hash"), count_words(text_col).alias("size"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("source"), place.alias("own")).select("doc", "source", "own.*")
    copies = F.floor(_rate()) + F.coalesce(_place() <= F.col("cutoff"), F.lit(False)).cast("long")
    return _with_plan(rows, plan).select("doc.*", F.struct(copies.alias("copies"), "size", "source_size", "target").alias("mix"))


def document_hash(id_col: str, text_col: str):
    """A fixed number from 0 to 2**62 - 1 for each ID and text."""
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col, F.lit("mix")), 2)


def _rate():
    return F.least(F.col("most"), F.exp(F.col("tilt") * F.col("size")))


def _place():
    """A document's place in the drawing order: the likelier an extra copy, the earlier; null without a chance."""
    rest = _rate() - F.floor(_rate())
    return F.when(rest > 0, F.col("hash") / F.lit(2.0**62) / rest)


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``plan`` has for their source."""
    plan = plan.withColumnRenamed("source", "planned")
    few = plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col("planned"))).drop("planned")
