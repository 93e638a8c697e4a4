"""Physical layout of stored tables: clustered partitioned writes and key merges."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.operators.dimensions import merge_by_key
from shoplens.sources.tables import replace_table


def write_clustered(df: DataFrame, path: str, partition_col: str,
                    cluster_cols: list[str]) -> None:
    """Replace the table at ``path``, partitioned by ``partition_col`` and sorted by
    ``cluster_cols`` inside each date.

    Every file is sorted, so Parquet min/max statistics skip row groups on the
    cluster keys.  Rows with
    a NULL partition value go to the default NULL partition and are kept.
    """
    replace_table(df, path, partition_by=[partition_col], sort_by=cluster_cols)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


# Tables that take changes keep each set of changed rows in a folder of its own.
CHANGE_SET = "change_set"


def store_changes(rows: DataFrame, path: str, number: int) -> None:
    """Store ``rows`` as change set ``number`` of the table at ``path``.

    Other change sets stay untouched, so an interrupted write loses none of the
    earlier rows, and writing the same set again replaces it.
    """
    rows.write.mode("overwrite").parquet(posixpath.join(path, f"{CHANGE_SET}={number}"))


def _change_sets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    fields = [*schema.fields, StructField(CHANGE_SET, LongType())]
    return spark.read.schema(StructType(fields)).parquet(path)


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current rows of a table kept in change sets: for each key, those of its latest set."""
    others = [F.col(c) for c in schema.fieldNames() if c not in keys]
    latest = F.max_by(F.struct(*others), CHANGE_SET).alias("_latest")
    return (_change_sets(spark, path, schema).groupBy(*keys).agg(latest)
            .select(*keys, "_latest.*").select(*schema.fieldNames()))


def merge_into(spark: SparkSession, updates: DataFrame, path: str, key: str,
               schema: StructType, version_col: str | None = None) -> None:
    """Upsert ``updates`` into the table at ``path`` by ``key``; read it with :func:`latest_rows`.

    New keys are inserted and existing keys replaced; keys the updates lack keep
    their stored rows.  With a ``version_col`` an older update never replaces a
    newer stored row.  Only rows that change are written, as one more change set.
    """
    updates = updates.select(*schema.fieldNames())
    number = 0
    if table_exists(spark, path):
        last = _change_sets(spark, path, schema).agg(F.max(CHANGE_SET)).first()[0]
        number = 0 if last is None else last + 1
        current = latest_rows(spark, path, [key], schema)
        updates = merge_by_key(current, updates, key, version_col).exceptAll(current)
    store_changes(updates, path, number)


def declare_table(spark: SparkSession, name: str, schema: StructType, location: str,
                  partition_by: list[str]) -> None:
    """Declare a Parquet table (the DDL step, run once before ingest)."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    partitioning = f"PARTITIONED BY ({parts}) " if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"{partitioning}LOCATION '{location}'")


def require_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Fail unless table ``name`` exists with exactly ``schema``'s columns and types."""
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table {name} does not exist; declare it before ingesting")
    have = [(f.name, f.dataType) for f in spark.table(name).schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if sorted(have, key=str) != sorted(want, key=str):
        raise ValueError(f"table {name} has columns {have}, expected {want}")
