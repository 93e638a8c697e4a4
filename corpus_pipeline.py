"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes (spark, docs, root) and returns a DataFrame; ``docs`` holds what
the stage before it kept, and ``root`` is the folder of the stored tables.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.contamination import contaminated_words
from shoplens.llm.jobs import written_tokens
from shoplens.llm.mixing import mixing_plan, with_copies
from shoplens.llm.setjoin import near_duplicates
from shoplens.llm.toxicity import train_toxicity
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import table_path

# Rows to leave out are broadcast up to this number, some 50 MB.
BROADCAST_ROWS = 2_000_000


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Store ``docs`` below the checkpoint folder with a number for every row, as IDs can be missing or repeated.

    Returns the rows and the name of the number's column, which no other column has.
    """
    number = "row_number"
    while number in docs.columns:
        number += "_"
    path = posixpath.join(ensure_checkpoint_dir(docs.sparkSession), f"rows-{uuid.uuid4()}")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), number


def _without(rows: DataFrame, rejected: DataFrame, number: str) -> DataFrame:
    """The numbered rows that are not in ``rejected``, without their numbers."""
    rejected = rejected.select(number).checkpoint()
    few = rejected.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(rejected) if few else rejected, number, "left_anti").drop(number)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the toxicity model, trained on the stored labels, rejects."""
    model = train_toxicity(docs, spark.read.parquet(table_path(root, "labels")))
    return docs.where(model.score_column() < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each near-duplicate group, one with the smallest ID; a missing ID comes last."""
    rows, number = _numbered(docs)
    groups = near_duplicates(rows, id_col=number).select(F.col("doc_id").alias(number), "component_id")
    groups = groups.join(rows.select(number, "doc_id"), number).checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", number)).alias("first")
    kept = groups.groupBy("component_id").agg(first).select(f"first.{number}")
    return _without(rows, groups.join(kept, number, "left_anti"), number)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    rows, number = _numbered(docs)
    found = contaminated_words(rows, benchmark, id_col=number).where("n_hit > 0")
    return _without(rows, found.withColumnRenamed("doc_id", number), number)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of words."""
    # The whole row travels as one column, so that its columns can have any names.
    packed = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    mixed = with_copies(packed, mixing_plan(docs))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    return mixed.select("row", copies.alias("copy")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token IDs of all documents and list where each one lies."""
    return written_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token output", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents, writing what each one returns.

    The tables go to a new folder below the checkpoint folder.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = posixpath.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4()}")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
