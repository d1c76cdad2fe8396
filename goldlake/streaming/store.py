"""Tables written one micro-batch at a time, safe to replay.

``foreachBatch`` may run a batch again after a failure (the batch id is the
same).  Each batch is written to its own attempt folder
``<table>/batch_id=<n>/attempt=<uuid>``; Spark's commit protocol only adds
``_SUCCESS`` once the attempt's files are complete.  A batch that already has
a committed attempt is not written again, and readers take exactly one
committed attempt per batch, so a replayed or half-written batch never
duplicates or loses rows.  Nothing is ever deleted.

A table whose rows change is kept in parts, such as one per year.  A batch
writes the parts that it touches anew and whole, and readers take each part
from the newest batch that wrote it, so a batch costs what its parts hold.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """Batch id -> path of its first committed attempt."""
    fs, root = _fs(spark, table)
    out: dict[int, str] = {}
    if not fs.exists(root):
        return out
    for b in fs.listStatus(root):
        name = b.getPath().getName()
        if not (b.isDirectory() and name.startswith("batch_id=")):
            continue
        attempts = sorted(
            a.getPath().toString() for a in fs.listStatus(b.getPath())
            if a.isDirectory() and a.getPath().getName().startswith("attempt=")
            and fs.exists(a.getPath().suffix("/_SUCCESS"))
        )
        if attempts:
            out[int(name.split("=", 1)[1])] = attempts[0]
    return out


def write_batch(df: DataFrame, table: str, batch_id: int, parts: Iterable[str] = ()) -> None:
    """Write one micro-batch unless it is already committed, in folders by the ``parts`` columns if given."""
    spark = df.sparkSession
    if batch_id in committed_batches(spark, table):
        return
    df.write.partitionBy(*parts).parquet(f"{table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All committed batches (those with an id below ``before`` if given), with a ``batch_id`` column."""
    paths = [p for b, p in committed_batches(spark, table).items() if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    rows = spark.read.schema(schema).parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)/", 1).cast("long")
    return rows.select(*schema.fieldNames(), batch.alias("batch_id"))


def read_parts(spark: SparkSession, table: str, schema: T.StructType, only: Iterable[str] | None = None,
               before: int | None = None) -> DataFrame:
    """The current rows of a table written in folders by the column ``part`` (all parts, or ``only`` some)."""
    newest: dict[str, str] = {}
    for batch, folder in sorted(committed_batches(spark, table).items()):
        if before is None or batch < before:
            fs, root = _fs(spark, folder)
            found = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("part=")]
            newest |= {p.getName().split("=", 1)[1]: p.toString() for p in found}
    wanted = newest.keys() if only is None else newest.keys() & set(only)
    paths = [newest[part] for part in sorted(wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
