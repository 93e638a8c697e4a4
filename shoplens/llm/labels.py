"""Bounded samples of labelled documents for training text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int) -> DataFrame:
    """About ``max_docs`` labelled documents at most, as (text, label), chosen by a hash of the ID.

    Both tables have doc_id, one row per document.  The hash filter comes before
    the join, so only the sampled texts are shuffled.  Null labels are left out.
    """
    labels = labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull())
    share = max_docs / max(labels.count(), max_docs)
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000
    return (docs.where(chosen).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .join(labels.where(chosen).select("doc_id", F.col(label_col).cast("int").alias("label")), "doc_id")
                .select("text", "label"))
