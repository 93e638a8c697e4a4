"""Corpus jobs over the stored tables: one digest row per document or vector.

Each job reads its whole tables under ``<root>/<name>.parquet`` and derives the
digest columns from what the operator returns.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.alignment import align_tokens
from shoplens.llm.collocations import find_collocations
from shoplens.llm.contamination import contaminated_words
from shoplens.llm.lattice import similar_vectors
from shoplens.llm.licenses import find_licenses
from shoplens.llm.mixing import mixing_plan, with_copies
from shoplens.llm.quality import train_quality
from shoplens.llm.secrets import find_secrets
from shoplens.llm.setjoin import near_duplicates
from shoplens.llm.tokens import read_tokens, write_tokens
from shoplens.llm.toxicity import train_toxicity
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: (doc_id, n_shingles, component_id)."""
    return near_duplicates(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words in every document: counts, the items and a digest of their IDs."""
    found = contaminated_words(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def _fold_of(folds: int):
    """A fixed fold number of each document, from the checksum of its ID."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; one fold of five is never learned from."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = train_quality(docs, labels.where(_fold_of(5) != 0))
    scored = docs.select("doc_id", (_fold_of(5) == 0).alias("held_out"), model.score_column().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; one fold of four is never learned from."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = train_toxicity(docs, labels.where(_fold_of(4) != 2))
    scored = docs.select("doc_id", (_fold_of(4) == 2).alias("held_out"), model.score_column().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix to the default source weights takes."""
    docs = _table(spark, root, "documents")
    mixed = with_copies(docs, mixing_plan(docs)).select("doc_id", "mix")
    return mixed.select("doc_id", "mix.size", "mix.source_size", F.col("mix.target").cast("double").alias("target"),
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents to a new table and list from it where each one lies."""
    return written_tokens(_table(spark, root, "documents"))


def written_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as tokens below the checkpoint folder and describe what was written.

    The tokenizer is the 50,257-entry byte-level one in the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    path = posixpath.join(ensure_checkpoint_dir(spark), f"tokens-{uuid.uuid4()}")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all spans lie."""
    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return find_secrets(_table(spark, root, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every embedding; the one with the smallest ID is kept."""
    return similar_vectors(_table(spark, root, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names, with the passages and their scores."""
    return find_licenses(_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    The tokenizers are the 50,257-entry byte-level one and the 32,000-entry piece
    model in the folder TOKENIZER_DIR.
    """
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(_table(spark, root, "documents"), *files)[0]


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 most telling phrases of every language."""
    return find_collocations(_table(spark, root, "documents"))
