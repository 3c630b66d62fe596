"""Stored tables of the index and the result files, with declared schemas.

Everything is written with Spark's own writers, so paths may live on any Hadoop file system.
Overwrites go through Spark's commit protocol: a job that dies leaves no half-written table
visible under the committed files, and a rerun of the same deterministic job rewrites the same
rows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)
TOKENS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("words_clean", T.ArrayType(T.StringType())),
    ]
)
SCORES_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("score", T.DoubleType())])
FORMATS = ("parquet", "json")


def _check_format(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df`` as Parquet or JSON lines."""
    _check_format(fmt)
    df.write.mode("overwrite").format(fmt).save(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with its declared schema; columns come back by name, in schema order."""
    _check_format(fmt)
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def write_scores(top: DataFrame, path: str) -> None:
    """One JSON-lines file of ``{"id", "score"}`` objects in rank order, replacing the folder."""
    (
        top.coalesce(1)
        .sortWithinPartitions("rank")
        .select(F.col("id").cast("long"), F.col("score").cast("double"))
        .write.mode("overwrite")
        .json(path)
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The scores file read back in file order: ``(line, id, score)`` with 1-based lines."""
    raw = spark.read.text(path)
    # One file, one partition: the monotonically increasing id follows file order. The file
    # holds at most k lines, so numbering them in one window is bounded.
    lines = raw.select(F.monotonically_increasing_id().alias("_pos"), F.from_json("value", SCORES_SCHEMA).alias("j"))
    return lines.select(
        F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line"),
        F.col("j.id").alias("id"),
        F.col("j.score").alias("score"),
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and result tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system folder. Only a local
    session without that setting gets a fresh temporary folder, which is then also set as the
    checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of one job."""
    return f"{work_root(spark)}/quarry/{name}/{uuid.uuid4().hex}"
