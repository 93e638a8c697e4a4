"""Reading and writing the stored Parquet tables.

Tables live under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files).  Reads use the declared schema, so no job pays for
schema inference, and column pruning plus filter pushdown reach the scan.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return posixpath.join(root, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and reorder ``df`` to the declared schema of table ``name``.

    Columns are matched by name; a missing column fails, and under ANSI mode
    so does a value that does not fit its declared type, instead of being
    written silently.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in TABLE_SCHEMAS[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def cluster_for_write(df: DataFrame, partition_by: list[str] | None,
                      sort_by: list[str] | None) -> DataFrame:
    """Gather the rows of each partition value, sorted inside each file.

    The rebalance hint lets adaptive execution split a large partition value over
    several tasks and give small ones to a shared task, by the bytes it measures.
    Sorted files let readers skip row groups on the sort keys.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    keys = (partition_by or []) + (sort_by or [])
    return df.sortWithinPartitions(*keys) if keys else df


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None,
                  observation: Observation | None = None) -> None:
    """Replace the whole table at ``path`` with ``df``.

    The overwrite is static: partitions that the new result lacks disappear,
    so a rolling table loses its expired dates.  An ``observation`` receives
    the written row count as ``rows`` during the write itself.
    """
    df = cluster_for_write(df, partition_by, sort_by)
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay untouched."""
    (cluster_for_write(df, partition_by, None).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def replace_dates(df: DataFrame, path: str, date_col: str, first: dt.date, last: dt.date) -> None:
    """Replace the date partitions from ``first`` to ``last`` of the table at ``path`` with ``df``.

    Dates without rows become empty.  A partition can't be overwritten with nothing, so each
    such date gets a single file without rows, and all other dates stay untouched.
    """
    dates = Observation()
    observed = df.observe(dates, F.collect_set(date_col).alias("dates"))
    overwrite_partitions(observed, path, [date_col])
    fresh = set(dates.get["dates"])
    stored = (df.sparkSession.read.schema(df.schema).parquet(path).select(date_col).distinct()
              .where(F.col(date_col).between(F.lit(first), F.lit(last))).collect())
    for (day,) in stored:
        if day not in fresh:
            df.drop(date_col).limit(0).write.mode("overwrite").parquet(posixpath.join(path, f"{date_col}={day.isoformat()}"))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path`` without touching earlier rows."""
    writer = cluster_for_write(df, partition_by, None).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back a table a job stored."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
