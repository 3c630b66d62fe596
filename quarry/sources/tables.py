"""Readers for the raw input tables, each given by a path.

Every reader declares what it selects, so Parquet scans read only the needed columns and
Catalyst can push filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer splits than there are cores.

    A large input arrives in many splits and is left alone, with no shuffle; a small input
    stored as one big row group would otherwise be analyzed by a single task.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """A generic text table ``(doc_id, text, source, ...)`` as documents ``(id, title, content)``.

    The title is made from the source and the id, as ``source/doc_id``.
    """
    docs = spread(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.concat_ws("/", F.col("source"), F.col("doc_id").cast("string")).alias("title"),
        F.col("text").alias("content"),
    )


def read_dump_files(spark: SparkSession, root: str) -> DataFrame:
    """The table of uploaded JSON dump files ``(file_id, path, body, size_bytes, uploaded_at)``."""
    return read_table(spark, root, "dump_files")


def read_xml_dump_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "xml_dump_files")


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "revisions")


def read_search_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_requests")


def read_judgments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "judgments")
