"""Stages of the corpus pipeline on documents whose IDs are missing or repeated."""

from __future__ import annotations

import corpus_pipeline

TEXTS = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = TEXTS
    docs = documents(spark, [(7, a, "x"), (7, a, "x"), (3, a + " end", "x"), (5, b, "x"), (5, b, "x"), (5, c, "x"),
                             (None, c, "x"), (None, d, "x"), (None, d, "x"), (8, None, "x"), (None, "", "x")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [(3, a + " end", "x"), (5, b, "x"), (5, c, "x"), (None, d, "x"), (8, None, "x"), (None, "", "x")], key=repr)


def test_benchmark_passages_go_by_row(spark, scratch_dir):
    a, b, c, _ = TEXTS
    spark.createDataFrame([("1", a)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = documents(spark, [(1, a, "x"), (1, b, "x"), (None, f"so {a}", "x"), (None, c, "x")])
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir)
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, b, "x"), (None, c, "x")], key=repr)


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    """Made-up documents whose own columns are named like those that the stages use inside."""
    text = "one two three four five six seven eight nine ten eleven"
    rows = [(i, f"{text} {i // 2}", "s", i, i, i) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int, copy int, row_number int")
    spark.createDataFrame([("1", "a b")], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.mix_sources):
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns and kept.count() > 0
        assert all(r.mix == r.copy == r.row_number == r.doc_id for r in kept.collect())
